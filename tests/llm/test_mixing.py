from collections import Counter

import numpy as np
import pytest

from fleetfit.llm import domains, jobs
from fleetfit.llm.domains import compute_domain_posteriors, train_domain_model
from fleetfit.llm.mixing import apply_mixture, fit_mixture
from tests.llm.corpora import (
    SYLLABLES,
    to_multiset,
    documents,
    make_edge_case_rows,
    prose,
    with_clashing_columns,
)

DOMAINS = list(SYLLABLES)
# Many of these short texts have no discriminative word, so their posteriors span several domains.
ROWS = [
    (n, prose(n, 3 + n % 40, DOMAINS[n % 7 % 3]), DOMAINS[n % 7 % 3])
    for n in range(900)
]


@pytest.fixture(scope="module")
def docs(spark):
    return documents(spark, ROWS)


@pytest.fixture(scope="module")
def model(docs):
    labels_df = docs.where("doc_id < 450").selectExpr("doc_id", "lang AS domain")
    return train_domain_model(docs, labels_df, DOMAINS)


def tokens_by_domain(rates, column):
    return sum(
        row[column] * row.n_rows * row.n_tokens * np.array(row.posterior)
        for row in rates
    )


def test_classifier_is_accurate_on_unlabelled_documents(docs, model):
    rows = compute_domain_posteriors(docs.where("doc_id >= 450"), model).collect()
    correct = [
        DOMAINS[np.argmax(row.posterior)] == ROWS[row.row_key.doc_id][2] for row in rows
    ]
    assert np.mean(correct) > 0.9
    assert [sum(row.posterior) for row in rows] == pytest.approx([1] * 450)
    assert any(max(row.posterior) < 0.6 for row in rows)


def extract_features(text):
    words = text.split()
    diversity = np.log(len(set(words))) / np.log(len(words))
    return set(words) | {
        f"variety {bucket}" for bucket in range(int(10 * diversity), 10)
    }


def reference_log_odds(domain_texts, baseline_texts, total_features):
    """Return a per-word naive Bayes log-odds function for two domains, pooling uninformative words."""
    counts = [
        Counter(word for words in texts for word in words)
        for texts in (domain_texts, baseline_texts)
    ]
    sizes = np.array([len(domain_texts), len(baseline_texts)])
    smoothing = domains.SMOOTHING / total_features
    likelihoods = {}
    for word in counts[0] | counts[1]:
        observed = np.array([count[word] for count in counts])
        expected = observed.sum() * sizes / sizes.sum()
        if (
            2 * sum(n * np.log(n / e) for n, e in zip(observed, expected) if n)
            > domains.MIN_EVIDENCE
        ):
            likelihoods[word] = (
                observed / [count.total() for count in counts] + smoothing
            )
    pooled_likelihood = np.ones(2) - sum(likelihoods.values())
    return lambda word: np.log(np.divide(*likelihoods.get(word, pooled_likelihood)))


def test_posteriors_match_reference_naive_bayes_with_unmatched_labels(spark):
    session = spark.newSession()
    session.conf.set(domains.MAX_BROADCAST_WORDS.setting, 0)
    docs = documents(session, ROWS[:450])
    unmatched_df = session.range(1_000, 200_000).selectExpr("id", "'aa'")
    labels_df = docs.selectExpr("doc_id", "lang AS domain").union(unmatched_df)
    model = train_domain_model(docs, labels_df, DOMAINS, max_labelled=450)
    examples = [
        [extract_features(row[1]) for row in ROWS[:450] if row[2] == name]
        for name in DOMAINS
    ]
    total_features = sum(len(words) for texts in examples for words in texts)
    scorers = [
        reference_log_odds(texts, max(examples, key=len), total_features)
        for texts in examples
    ]
    for row in compute_domain_posteriors(
        documents(session, ROWS[450:]), model
    ).collect():
        words = extract_features(ROWS[row.row_key.doc_id][1])
        odds = [
            len(texts) * np.exp(sum(map(scorer, words)))
            for texts, scorer in zip(examples, scorers)
        ]
        assert row.posterior == pytest.approx(odds / sum(odds), abs=1e-3)


def test_training_ignores_duplicate_documents(spark, model):
    duplicates = [(-n, *ROWS[38][1:]) for n in range(1, 300)]
    docs = documents(spark, ROWS[:450] + duplicates)
    retrained = train_domain_model(
        docs, docs.selectExpr("doc_id", "lang AS domain"), DOMAINS
    )
    assert retrained.priors + retrained.per_word == pytest.approx(
        model.priors + model.per_word
    )


def test_classifier_identifies_domain_from_repetition_alone(spark):
    # Synthetic spam: ordinary words, each repeated many times.
    spam = [" ".join(sorted(prose(n, 12).split() * (10 + n))) for n in range(60)]
    rows = [(2 * n, text, "spam") for n, text in enumerate(spam)]
    rows += [(2 * n + 1, prose(n, 12), "prose") for n in range(60)]
    docs = documents(spark, rows)
    labels_df = docs.where("doc_id % 3 > 0").selectExpr("doc_id", "lang AS domain")
    model = train_domain_model(docs, labels_df, ["prose", "spam"])
    held_out = compute_domain_posteriors(docs.where("doc_id % 3 = 0"), model).collect()
    assert min(row.posterior[1 - row.row_key.doc_id % 2] for row in held_out) > 0.9


def test_quality_model_classifies_held_out_samples(spark, larger_sample_dir):
    docs = jobs.read_corpus_table(spark, larger_sample_dir)
    labels_df = jobs.read_corpus_table(spark, larger_sample_dir, "labels")
    held_out_df = labels_df.where("crc32(string(doc_id)) % 4 = 0")
    model = jobs.train_quality_model(
        docs.join(held_out_df, "doc_id", "anti"), larger_sample_dir
    )
    predictions_df = compute_domain_posteriors(
        docs.join(held_out_df, "doc_id", "semi"), model
    ).selectExpr(
        "row_key.doc_id",
        f"int(posterior[{model.domains.index('clean')}] > 0.5) AS passed",
    )
    ground_truth_df = held_out_df.selectExpr(
        "doc_id", "quality = 1 AND toxic = 0 AS clean"
    )
    pass_rates = dict(
        predictions_df.join(ground_truth_df, "doc_id")
        .groupBy("clean")
        .avg("passed")
        .collect()
    )
    assert pass_rates[True] > 0.99 and pass_rates[False] < 0.03


def test_expected_token_counts_match_targets(docs, model):
    mixture = fit_mixture(docs, model, {"aa": 1, "bb": 7, "cc": 2}, 30_000, max_rate=5)
    rates = mixture.rates.collect()
    assert all(0 <= row.rate <= 5 and abs(row.copies - row.rate) < 1 for row in rates)
    assert tokens_by_domain(rates, "rate") == pytest.approx(
        [3_000, 21_000, 6_000], rel=0.002
    )
    assert tokens_by_domain(rates, "copies") == pytest.approx(
        [3_000, 21_000, 6_000], rel=0.2
    )
    assert mixture.converged and mixture.expected == pytest.approx(
        mixture.targets, rel=0.002
    )
    expected_copies = Counter({(row.row_key.doc_id,): row.copies for row in rates})
    assert to_multiset(apply_mixture(docs, mixture), "doc_id") == expected_copies


@pytest.mark.filterwarnings("ignore:unfinished after 12 steps")
def test_infeasible_targets_yield_bounded_least_squares_optimum(docs, model):
    with pytest.warns(UserWarning, match="unfinished after 1 steps"):
        assert not fit_mixture(
            docs, model, {"bb": 9, "cc": 1}, 30_000, 2, max_steps=1
        ).converged
    mixture = fit_mixture(
        docs, model, {"bb": 9, "cc": 1}, 30_000, 2, tolerance=0, max_steps=12
    )
    rates = mixture.rates.collect()
    tokens = np.array([row.n_tokens * np.array(row.posterior) for row in rates])
    targets = np.array([0, 27_000, 3_000])
    optimum = np.ones(len(rates))
    for _ in range(60):
        for i, doc_tokens in enumerate(tokens):
            shares = doc_tokens / tokens.sum(axis=0)
            optimum[i] = np.clip(
                optimum[i]
                - shares @ (optimum @ tokens - targets) / (shares @ doc_tokens),
                0,
                2,
            )
    assert {0.0, 2.0} <= {row.rate for row in rates}
    assert tokens_by_domain(rates, "rate") == pytest.approx(optimum @ tokens, abs=30)


def test_scarce_minority_domain_does_not_downsample_majority(docs, model):
    skewed_df = docs.where("n_chars > 150 AND (lang = 'aa' OR doc_id = 36)")
    mixture = fit_mixture(skewed_df, model, {"aa": 8, "bb": 2})
    assert mixture.expected["aa"] == pytest.approx(mixture.targets["aa"], rel=0.05)
    assert mixture.expected["bb"] < 0.2 * mixture.targets["bb"]
    assert apply_mixture(skewed_df, mixture).count() > 0.9 * skewed_df.count()


def test_mixing_handles_edge_case_rows_and_labels(spark):
    docs = with_clashing_columns(documents(spark, make_edge_case_rows()))
    labels = [
        (5, "aa"),
        (5, "aa"),
        (7, "bb"),
        (20, "bb"),
        (None, "aa"),
        (9, None),
        (404, "cc"),
    ]
    labels_df = spark.createDataFrame(labels, "doc_id long, domain string")
    model = train_domain_model(docs, labels_df, DOMAINS)
    assert model.domains == ["aa", "bb"]
    mixture = fit_mixture(docs, model, {"aa": 1, "bb": 1, "cc": 1}, max_steps=3)
    rates = mixture.rates.collect()
    mixed_df = apply_mixture(docs, mixture)
    assert sum(row.n_rows for row in rates) == len(make_edge_case_rows())
    assert mixed_df.dtypes == docs.dtypes
    sampled_rows = to_multiset(mixed_df, "doc_id", "text")
    assert sampled_rows <= Counter(make_edge_case_rows())
    assert sampled_rows.total() == sum(row.n_rows * row.copies for row in rates)


@pytest.mark.parametrize("rows", [[], [(1, "some text"), (2, None)]])
def test_keeps_all_rows_without_training_examples(spark, rows):
    docs = documents(spark, rows)
    model = train_domain_model(
        docs, docs.selectExpr("doc_id", "lang AS domain"), DOMAINS
    )
    mixed_df = apply_mixture(docs, fit_mixture(docs, model, {"aa": 1}))
    assert to_multiset(mixed_df, "doc_id", "text") == Counter(rows)


def test_job_matches_target_domain_weights(spark, larger_sample_dir):
    rates_df = jobs.domain_mixing(spark, larger_sample_dir)
    names, weights = zip(*jobs.DOMAIN_WEIGHTS.items())
    share_exprs = (
        f"sum(rate * n_tokens * p_{name}) / sum(rate * n_tokens)" for name in names
    )
    assert tuple(rates_df.selectExpr(*share_exprs).first()) == pytest.approx(
        weights, abs=0.003
    )
