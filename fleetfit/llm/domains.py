"""A naive Bayes domain classifier for documents, using only DataFrame operations.

Each domain is modelled relative to a baseline, the domain with the most examples. A word is
weighted only for domains where its frequency differs significantly from the baseline. Otherwise,
sampling noise from hundreds of words that indicate a third domain would outweigh the few that
distinguish two similar ones.

A text's features are its distinct words. These do not capture repetition, so a synthetic token is
added for each 0.1 by which its lexical diversity falls below 1. Diversity is Herdan's C,
log(distinct words) / log(total words), which varies little with length in ordinary prose.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    array_remove,
    broadcast,
    coalesce,
    col,
    concat,
    count_if,
    explode,
    expr,
    get,
    lit,
    log,
    lower,
    posexplode_outer,
    size,
    split,
    try_divide,
    when,
    xxhash64,
)

from fleetfit.llm.corpus import select_keyed_texts
from fleetfit.runtime import StrategyThreshold, materialize

# G-test threshold. A word equally common in two domains exceeds it about once in 100,000 times.
MIN_EVIDENCE = 20.0
SMOOTHING = 0.1
LEXICAL_DIVERSITY_BINS = 10
MAX_BROADCAST_WORDS = StrategyThreshold("spark.fleetfit.broadcastWords", 250_000)


class DomainModel(NamedTuple):
    """Per-domain log odds: a prior, a base weight per distinct word, and extra feature weights."""

    domains: list[str]
    priors: list[float]
    per_word: list[float]
    features: DataFrame | None


def train_domain_model(
    docs: DataFrame,
    labelled: DataFrame,
    domains: Sequence[str],
    max_labelled: int = 10_000,
) -> DomainModel:
    """Train a model of ``domains`` on up to ``max_labelled`` rows of ``doc_id`` and ``domain``.

    Labels with a null field, an unlisted domain or no matching document are ignored, and the rest
    are sampled by hash. Duplicate texts count once, as do repeated words within a text. Every
    discriminative word gets weights. Domains with no examples are omitted from the model.
    """
    labels = labelled.where(col("domain").isin(*domains)).select("doc_id", "domain")
    labels = labels.distinct().join(docs.select("doc_id").distinct(), "doc_id", "semi")
    labels = labels.orderBy(xxhash64("doc_id", "domain")).limit(max_labelled)
    examples = (
        docs.select("doc_id", "text").join(broadcast(labels), "doc_id").drop("doc_id")
    )
    examples = materialize(
        _extract_word_features(examples.distinct(), "domain").drop("n_tokens")
    )
    totals = sorted(
        examples.groupBy("domain").agg(F.count("*"), F.sum(size("words"))).collect()
    )
    if not totals:
        return DomainModel([], [], [], None)
    names, n_texts, n_words = zip(*totals)
    baseline = n_texts.index(max(n_texts))
    discriminative_words = materialize(
        _score_discriminative_words(examples, dict(zip(names, n_texts)), baseline)
    )
    smoothing_prob = SMOOTHING / max(sum(n_words), 1)
    word_probs = [
        col("counts")[k] / max(n, 1) + smoothing_prob for k, n in enumerate(n_words)
    ]
    significance_flags = [col("evidence")[k] > MIN_EVIDENCE for k in range(len(names))]

    def compute_residual_prob(prob: Column, is_significant: Column) -> Column:
        return (
            1
            + (F.count("*") + 1) * smoothing_prob
            - coalesce(F.sum(when(is_significant, prob)), lit(0))
        )

    ratios = (
        compute_residual_prob(prob, is_significant)
        / compute_residual_prob(word_probs[baseline], is_significant)
        for prob, is_significant in zip(word_probs, significance_flags)
    )
    base_weights = list(discriminative_words.agg(*map(log, ratios)).first())
    weights = (
        when(is_significant, log(prob / word_probs[baseline]) - base_weight).otherwise(
            0.0
        )
        for prob, is_significant, base_weight in zip(
            word_probs, significance_flags, base_weights
        )
    )
    features = discriminative_words.select("feature", array(*weights).alias("weights"))
    can_broadcast = discriminative_words.count() <= MAX_BROADCAST_WORDS.of(
        docs.sparkSession
    )
    return DomainModel(
        domains=list(names),
        priors=[math.log(count / sum(n_texts)) for count in n_texts],
        per_word=base_weights,
        features=broadcast(features) if can_broadcast else features,
    )


def compute_domain_posteriors(docs: DataFrame, model: DomainModel) -> DataFrame:
    """Return ``n_rows``, ``n_tokens`` and a per-domain ``posterior`` for each distinct ``row_key``.

    Tokens are whitespace-separated words. A null or blank text has none and gets the priors.
    """
    key_cols = ["doc_id", "text_hash"]
    words = _extract_word_features(
        select_keyed_texts(docs).select("row_key.*", "text"), *key_cols
    )
    words = words.select(
        *key_cols, "n_tokens", posexplode_outer("words").alias("place", "word")
    )
    if model.domains:
        words = words.join(model.features, expr("xxhash64(word) = feature"), "left")
    n_rows = count_if(coalesce("place", lit(0)) == 0)
    log_odds = (
        prior
        + (F.count("word") * base_weight + coalesce(F.sum(get("weights", k)), lit(0)))
        / n_rows
        for k, (prior, base_weight) in enumerate(zip(model.priors, model.per_word))
    )
    scored = words.groupBy(*key_cols, "n_tokens").agg(
        n_rows.alias("n_rows"), array(*log_odds).cast("array<double>").alias("log_odds")
    )
    odds_expr = "transform(log_odds, value -> exp(value - array_max(log_odds))) AS odds"
    return scored.selectExpr("*", odds_expr).selectExpr(
        "struct(doc_id, text_hash) AS row_key",
        "n_rows",
        "n_tokens",
        "transform(odds, own -> own / aggregate(odds, 0D, (total, x) -> total + x)) AS posterior",
    )


def _score_discriminative_words(
    examples: DataFrame, n_texts: dict[str, int], baseline: int
) -> DataFrame:
    """Return significant words with per-domain counts and G statistics against ``baseline``."""
    counts = col("counts")
    sizes = list(n_texts.values())

    def g_statistic(*pair: int) -> Column:
        pooled_rate = sum(counts[k] for k in pair) / sum(sizes[k] for k in pair)
        terms = (
            counts[k] * log(try_divide(counts[k], pooled_rate * sizes[k])) for k in pair
        )
        return 2 * sum(coalesce(term, lit(0.0)) for term in terms)

    return (
        examples.select("domain", explode("words").alias("word"))
        .groupBy(xxhash64("word").alias("feature"))
        .agg(
            array(*(count_if(col("domain") == name) for name in n_texts)).alias(
                "counts"
            )
        )
        .withColumn(
            "evidence", array(*(g_statistic(k, baseline) for k in range(len(sizes))))
        )
        .where(array_max("evidence") > MIN_EVIDENCE)
    )


def _extract_word_features(df: DataFrame, *keep_cols: str) -> DataFrame:
    """Select ``keep_cols``, ``n_tokens`` and the distinct ``words`` plus diversity tokens."""
    words = array_remove(split(lower(coalesce("text", lit(""))), r"\s+"), "")
    tokenized = df.select(*keep_cols, words.alias("words")).select(
        *keep_cols,
        size("words").alias("n_tokens"),
        array_distinct("words").alias("words"),
    )
    diversity = coalesce(try_divide(log(size("words")), log("n_tokens")), lit(1.0))
    # The space prevents synthetic tokens from colliding with real words.
    diversity_tokens = lit(
        [f"variety {bin_index}" for bin_index in range(LEXICAL_DIVERSITY_BINS)]
    )
    first_bin = (diversity * LEXICAL_DIVERSITY_BINS).cast("int") + 1
    return tokenized.withColumn(
        "words",
        concat("words", F.slice(diversity_tokens, first_bin, LEXICAL_DIVERSITY_BINS)),
    )
