import math
import re
from collections import Counter
from zlib import crc32

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetfit.llm import jobs
from fleetfit.llm.batches import to_bytes
from fleetfit.llm.cross_parsing import count_phrases, build_suffix_automaton
from fleetfit.llm.language_id import (
    identify_languages,
    filter_by_language,
    train_language_profiles,
)
from tests.llm.corpora import (
    SYLLABLES,
    to_multiset,
    documents,
    make_edge_case_rows,
    prose,
    with_clashing_columns,
)


@pytest.fixture(scope="module")
def languages(spark):
    rows = [(n, prose(n, 80, lang), lang) for n in range(30) for lang in SYLLABLES]
    rows += [
        (None, "q", "tiny"),
        (1, None, "none"),
        (2, "12", "none"),
        (3, "unlabelled", None),
    ]
    return train_language_profiles(
        documents(spark, rows * 2), sample_texts=20, sample_bytes=6_000
    )


def count_phrases_brute_force(text, sample):
    count = start = 0
    while start < len(text):
        stop = start + 1
        while stop < len(text) and text[start : stop + 1] in sample:
            stop += 1
        count, start = count + 1, stop
    return count


@settings(deadline=None)
@given(
    st.text("ab ", min_size=1),
    st.lists(st.text("ab c"), min_size=1),
    st.integers(1, 400),
)
def test_automaton_phrase_counts_match_brute_force(sample, texts, repeats):
    texts = [text * repeats for text in texts]
    counts = count_phrases(
        *to_bytes(pa.array(texts)), [build_suffix_automaton(sample.encode())]
    )
    assert counts[:, 0].tolist() == [
        count_phrases_brute_force(text, sample) for text in texts
    ]


def test_job_accuracy_on_held_out_documents(spark, larger_sample_dir):
    ground_truth = spark.read.parquet(f"{larger_sample_dir}/documents.parquet")
    rows = (
        jobs.language_identification(spark, larger_sample_dir)
        .join(ground_truth, "doc_id")
        .collect()
    )
    assert len(rows) == ground_truth.count()
    assert all(
        row.held_out == (crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    is_correct = [row.lang_pred == row.lang for row in rows if row.held_out]
    assert sum(is_correct) / len(is_correct) > 0.97


def test_training_samples_are_size_limited_and_require_letters(languages):
    sizes = {language.name: language.sample_bytes for language in languages}
    assert sizes.pop("tiny") == 2 and list(sizes) == list(SYLLABLES)
    assert all(5_000 < size <= 6_000 for size in sizes.values())


def test_predictions_and_scores_match_unchunked_parse(spark):
    def normalize(text):
        return re.sub("[^a-z\x80-\U0010ffff]+", " ", text.lower()).encode()

    # Two labels share the same training text, so their costs always tie.
    samples = {lang: prose(1, 400, lang) for lang in SYLLABLES} | {
        "dd": prose(1, 400, "cc")
    }
    labelled = documents(spark, [(0, text, lang) for lang, text in samples.items()])
    texts = [
        samples["aa"],
        *(prose(2, 3_000, lang).title() for lang in SYLLABLES),
        "ka" * 9_001,
    ]
    docs = documents(spark, list(enumerate(texts)))
    for row in identify_languages(
        docs, train_language_profiles(labelled, 1, 1)
    ).collect():
        costs = sorted(
            (
                count_phrases_brute_force(normalize(row.text), sample)
                * (math.log2(len(sample)) + 8),
                lang,
            )
            for lang, sample in (
                (lang, b" " + normalize(text)) for lang, text in samples.items()
            )
        )
        assert row.lang_pred == costs[0][1] != "dd"
        assert row.score == pytest.approx(1 - costs[0][0] / costs[1][0])


def test_predictions_are_robust_to_boilerplate_in_training_data(spark):
    header = "Home | About us | Contact | Sign in " * 20
    langs = list(SYLLABLES) * 150
    rows = [(n, header + prose(n, 60, lang), lang) for n, lang in enumerate(langs)]
    eval_docs = documents(
        spark, [(n, prose(-n - 999, 60, lang), lang) for n, lang in enumerate(langs)]
    )
    predicted = identify_languages(
        eval_docs, train_language_profiles(documents(spark, rows))
    )
    assert predicted.where("lang_pred = lang AND score > 0.2").count() == len(langs)


def test_prediction_uses_full_text_and_ignores_case_and_label(spark, languages):
    rows = [(1, prose(70, 500) + " " + prose(71, 4_000, "bb"), "aa")]
    rows += [
        (2, prose(72, 9, "cc").upper(), "aa"),
        (3, prose(73, 9).replace(" ", "!! | "), None),
    ]
    predicted = identify_languages(documents(spark, rows), languages)
    assert set(to_multiset(predicted, "doc_id", "lang_pred")) == {
        (1, "bb"),
        (2, "cc"),
        (3, "aa"),
    }
    filtered = filter_by_language(
        documents(spark, rows), languages, wanted=["cc"], min_score=0.2
    )
    assert set(to_multiset(filtered, "doc_id")) == {(2,)}


def test_only_rows_without_letters_are_undetermined(spark, languages):
    docs = with_clashing_columns(documents(spark, make_edge_case_rows()))
    rows_with_letters = Counter(
        row for row in make_edge_case_rows() if any(map(str.isalpha, row[1] or ""))
    )
    predicted = identify_languages(docs, languages).collect()
    assert len(predicted) == len(make_edge_case_rows()) and all(
        0 <= row.score <= 1 for row in predicted
    )
    assert (
        Counter(row[:2] for row in predicted if row.lang_pred != "und")
        == rows_with_letters
    )
    for profiles in (languages, []):
        filtered = filter_by_language(docs, profiles)
        assert (
            filtered.dtypes == docs.dtypes
            and to_multiset(filtered, "doc_id", "text") == rows_with_letters
        )


def test_handles_empty_input_and_empty_profiles(spark, languages):
    assert train_language_profiles(documents(spark, [])) == []
    assert identify_languages(documents(spark, []), languages).collect() == []
    predicted = identify_languages(documents(spark, [(1, "text")]), [])
    assert set(to_multiset(predicted, "lang_pred", "score")) == {("und", 0.0)}
