"""Apply per-document filtering and replication decisions to the original rows.

Most rows are unaffected. A Bloom filter of the affected keys lets them skip the shuffle, and only
the remaining candidates are shuffled, once, for an exact join. A saturated filter hurts
performance but not correctness.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, lit, struct, xxhash64

from fleetfit.llm.bloom import BlockedBloomFilter
from fleetfit.partitioning.joins import skew_join
from fleetfit.runtime import materialize

# Join keys whose fields differ in nullability would be implicitly cast, causing an extra shuffle.
_JOIN_KEY_EXPR = "CAST(row_key AS struct<doc_id: long, text_hash: long>) AS row_key"


def row_key() -> Column:
    """Build a composite key from ``doc_id`` and a hash that distinguishes texts sharing an id.

    Structs with null fields compare equal, so this also works as a join key for rows without an id.
    """
    return struct(
        col("doc_id").cast("long").alias("doc_id"), xxhash64("text").alias("text_hash")
    ).alias("row_key")


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select ``row_key`` and ``text``, replacing null texts with empty strings."""
    return docs.select(row_key(), coalesce("text", lit("")).alias("text"))


def select_keyed_rows(docs: DataFrame) -> DataFrame:
    """Select ``row_key`` and nest all columns in a ``row`` struct to avoid name collisions."""
    return docs.select(row_key(), struct("*").alias("row"))


def filter_and_deduplicate(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return one unchanged row of ``docs`` per ``row_key`` with at least one ``kept`` decision.

    ``decisions`` must have one row for each row of ``docs``.
    """
    keys = decisions.selectExpr(_JOIN_KEY_EXPR, "kept").groupBy("row_key")
    keys = keys.agg(bool_or("kept").alias("kept"), count("*").alias("n_rows"))
    affected_keys = materialize(keys.where("NOT kept OR n_rows > 1"))
    unaffected, candidates = _split_by_affected_keys(docs, affected_keys)
    tie_breaker = xxhash64(col("row").dropFields("text").cast("string"))
    row_number = F.row_number().over(Window.partitionBy("row_key").orderBy(tie_breaker))
    deduplicated = candidates.withColumn("copy", row_number).where("copy = 1")
    filtered = deduplicated.join(affected_keys.where("NOT kept"), "row_key", "anti")
    return unaffected.union(filtered.select("row")).select("row.*")


def replicate_rows(docs: DataFrame, counts: DataFrame) -> DataFrame:
    """Emit each row of ``docs`` ``copies`` times, or once if ``counts`` lacks its ``row_key``."""
    affected_keys = materialize(
        counts.where("copies <> 1").selectExpr(_JOIN_KEY_EXPR, "copies")
    )
    unaffected, candidates = _split_by_affected_keys(docs, affected_keys)
    explode_expr = "explode(array_repeat(0, coalesce(copies, 1)))"
    replicated = skew_join(candidates, affected_keys, ["row_key"]).selectExpr(
        "row", explode_expr
    )
    return unaffected.union(replicated.select("row")).select("row.*")


def _split_by_affected_keys(
    docs: DataFrame, affected_keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``docs`` into definitely unaffected rows and candidate rows with their keys."""
    keyed_rows = select_keyed_rows(docs).selectExpr(_JOIN_KEY_EXPR, "row")
    keyed_rows = BlockedBloomFilter.of(affected_keys, "row_key").probe(
        keyed_rows, "row_key", "suspect"
    )
    return keyed_rows.where("NOT suspect").select("row"), keyed_rows.where(
        "suspect"
    ).drop("suspect")
