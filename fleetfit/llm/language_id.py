"""Language identification: pick the language whose sample parses a text into the fewest phrases."""

from collections.abc import Collection
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    greatest,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    struct,
    when,
)

from fleetfit.llm import cross_parsing
from fleetfit.llm.batches import from_bytes, sliced_udf, to_struct_array
from fleetfit.runtime import materialize

UNDETERMINED = "und"
LETTER_PATTERN = r"\p{L}"
MAX_LANGUAGES = 256
MAX_SAMPLE_BYTES = 1_000_000


class LanguageProfile(NamedTuple):
    name: str
    sample_bytes: int
    automaton: np.ndarray


def train_language_profiles(
    labelled_docs: DataFrame, sample_texts: int = 200, sample_bytes: int = 100_000
) -> list[LanguageProfile]:
    """Build a suffix automaton per non-null ``lang`` from rows whose ``text`` contains a letter.

    Texts are never truncated. For each language, up to ``sample_texts`` distinct texts of at most
    1 MB are sampled by hash, and as many as fit in ``sample_bytes`` are used (at least one). Model
    size is bounded: an automaton takes at most 36 bytes per sample byte, and more than 256
    languages raises ``ValueError``.
    """
    if not 1 <= sample_texts <= sample_bytes <= MAX_SAMPLE_BYTES:
        raise ValueError(
            f"expected 1 <= sample_texts <= sample_bytes <= {MAX_SAMPLE_BYTES}"
        )
    is_eligible = (octet_length("text") <= MAX_SAMPLE_BYTES) & col("text").rlike(
        LETTER_PATTERN
    )
    eligible_docs = labelled_docs.where(
        col("lang").isNotNull() & is_eligible
    ).selectExpr("string(lang) AS lang", "text", "xxhash64(text) AS draw")
    # Sample the minimum hash per bucket to avoid shuffling a whole language to a single task.
    buckets = eligible_docs.groupBy("lang", pmod("draw", lit(sample_texts)))
    sampled_hashes = materialize(
        buckets.agg(F.min("draw").alias("draw")).select("lang", "draw")
    )
    if sampled_hashes.select("lang").distinct().count() > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    sample = eligible_docs.join(broadcast(sampled_hashes), ["lang", "draw"])
    sample = sample.select("lang", make_valid_utf8("text").alias("text")).distinct()
    text_bytes = octet_length("text") + 1
    cumulative_bytes = F.sum(text_bytes).over(
        Window.partitionBy("lang").orderBy(text_bytes, "text")
    )
    within_budget = cumulative_bytes <= greatest(text_bytes, lit(sample_bytes))
    sample = sample.withColumn("fits", within_budget).where("fits")

    def build_profile(group: pa.Table) -> pa.Table:
        normalized = from_bytes(
            *cross_parsing.normalize_texts(group["text"].combine_chunks())
        ).to_pylist()
        text = b" " + b" ".join(sorted(normalized))
        transitions = cross_parsing.build_suffix_automaton(text).tobytes()
        return pa.table(
            {"lang": group["lang"][:1], "size": [len(text)], "moves": [transitions]}
        )

    profiles_df = sample.groupBy("lang").applyInArrow(
        build_profile, "lang string, size long, moves binary"
    )
    return [
        LanguageProfile(name, size, np.frombuffer(transitions, np.int32).reshape(-1, 3))
        for name, size, transitions in sorted(profiles_df.collect())
    ]


def predict_language(
    spark: SparkSession, profiles: list[LanguageProfile], text_col: str = "text"
) -> Column:
    """Return a struct of ``lang_pred`` and ``score``, the margin over the runner-up (0 to 1).

    The full text is scored. Phrases are weighted by the bits needed to encode an offset into the
    sample, so larger samples have no advantage. Ties go to the first profile. Texts that are null
    or contain no letters get ``und`` with score 0, as do all texts if ``profiles`` is empty.
    """
    language_names = np.array([profile.name for profile in profiles], object)
    offset_bits = np.log2([profile.sample_bytes for profile in profiles])
    automata = spark.sparkContext.broadcast([profile.automaton for profile in profiles])

    def predict(texts: pa.Array) -> pa.Array:
        phrase_counts = cross_parsing.count_phrases(
            *cross_parsing.normalize_texts(texts), automata.value
        )
        costs = np.maximum(phrase_counts, 1) * (
            offset_bits + cross_parsing.PHRASE_OVERHEAD_BITS
        )
        sorted_costs = np.sort(
            np.column_stack([costs, np.full(len(texts), np.inf)]), axis=1
        )
        best_languages = pa.array(language_names[costs.argmin(axis=1)], pa.string())
        return to_struct_array(
            lang_pred=best_languages, score=1 - sorted_costs[:, 0] / sorted_costs[:, 1]
        )

    undetermined = struct(lit(UNDETERMINED).alias("lang_pred"), lit(0.0).alias("score"))
    if not profiles:
        return undetermined
    prediction = sliced_udf(predict, "lang_pred string, score double")(
        make_valid_utf8(text_col)
    )
    return when(col(text_col).rlike(LETTER_PATTERN), prediction).otherwise(undetermined)


def identify_languages(docs: DataFrame, profiles: list[LanguageProfile]) -> DataFrame:
    """Add ``lang_pred`` and ``score`` columns, overwriting them if they already exist."""
    prediction = predict_language(docs.sparkSession, profiles)
    return docs.withColumns({name: prediction[name] for name in ("lang_pred", "score")})


def filter_by_language(
    docs: DataFrame,
    profiles: list[LanguageProfile],
    wanted: Collection[str] | None = None,
    min_score: float = 0.0,
) -> DataFrame:
    """Filter to rows in a ``wanted`` language (default: any) that score at least ``min_score``.

    Texts with no letters are always dropped. If ``profiles`` is empty, all other rows are kept.
    """
    docs = docs.where(col("text").rlike(LETTER_PATTERN))
    if not profiles:
        return docs
    wanted = [profile.name for profile in profiles] if wanted is None else list(wanted)
    prediction = predict_language(docs.sparkSession, profiles)
    return docs.where(
        prediction["lang_pred"].isin(wanted) & (prediction["score"] >= min_score)
    )
