"""Corpus pipeline: language filtering, deduplication, domain mixing and SentencePiece encoding.

Each stage consumes the previous stage's output. All but the last return a subset of their input
rows unchanged, including any extra columns. All handle nulls, duplicate rows and empty input.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from fleetfit.llm import jobs
from fleetfit.llm.exact_duplicates import drop_exact_duplicates
from fleetfit.llm.fragments import resolve_tokenizer_path
from fleetfit.llm.language_id import filter_by_language, train_language_profiles
from fleetfit.llm.mixing import apply_mixture, fit_mixture
from fleetfit.llm.near_duplicates import drop_near_duplicates
from fleetfit.llm.sentencepiece_codec import encode_documents
from fleetfit.sources.store import Store

MIN_LANGUAGE_LEAD = 0.002


def language_id(
    spark: SparkSession,
    docs: DataFrame,
    sf_dir: str,
    wanted: Collection[str] | None = None,
) -> DataFrame:
    """Keep documents whose detected language is in ``wanted`` (default: any labelled language).

    Texts that are null, contain no letters or are nearly tied between two languages are dropped.
    """
    return filter_by_language(
        docs, train_language_profiles(docs), wanted, MIN_LANGUAGE_LEAD
    )


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts ignoring whitespace, keeping the longest, then the smallest id."""
    return drop_exact_duplicates(docs)


def simhash_near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id (nulls last) in each group of near-duplicates."""
    return drop_near_duplicates(docs, jobs.SHINGLE_WORDS, jobs.MAX_HAMMING_DISTANCE)


def domain_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample low-quality and toxic text to its weight. Keep all rows if none is labelled."""
    mixture = fit_mixture(
        docs, jobs.train_quality_model(docs, sf_dir), jobs.DOMAIN_WEIGHTS
    )
    return apply_mixture(docs, mixture)


def sentencepiece_encoding(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Add each document's token ids, parity check and decoded text. Null texts have no ids.

    Ids are set to null for rows that fail the parity check against the SentencePiece library.
    """
    encoded_df = encode_documents(
        docs, resolve_tokenizer_path(jobs.SENTENCEPIECE_MODEL_FILE)
    )
    return encoded_df.withColumn("ids", when(col("parity"), col("ids")))


STAGES = [
    ("language_id", language_id),
    ("exact_dedup", exact_dedup),
    ("simhash_near_dedup", simhash_near_dedup),
    ("domain_mixing", domain_mixing),
    ("sentencepiece_encoding", sentencepiece_encoding),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    out_dir: str | None = None,
    languages: Collection[str] | None = None,
) -> DataFrame:
    """Run all stages on the ``documents`` table, optionally filtering to ``languages``.

    Each result is published as a Parquet table named after its stage in the store at ``out_dir``
    (default: a new store in ``spark.checkpoint.dir``). Reruns resume at the first unfinished stage.
    """
    store = Store(spark, out_dir)
    docs = jobs.read_corpus_table(spark, sf_dir)
    settings = [str(sf_dir), None if languages is None else sorted(languages)]
    if store.marks.get("corpus_run", settings) != settings:
        raise ValueError(f"{out_dir} holds a run of other input or languages")
    for name, stage in STAGES:
        if not store.has(name):
            options = {"wanted": languages} if stage is language_id else {}
            with store.publish() as transaction:
                transaction.replace(name, stage(spark, docs, sf_dir, **options))
                transaction.marks["corpus_run"] = settings
        docs = store.table(name)
    return docs
