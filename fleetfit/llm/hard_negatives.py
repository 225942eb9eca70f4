"""Mine training triplets whose negative scores just below the positive against the anchor.

A negative that outscores the positive is likely a mislabelled positive, and one far below it gives
no training signal. Negatives are therefore drawn from a window capped at the positive's score.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, monotonically_increasing_id

from fleetfit.functions.sql import with_column_exprs, to_aliased_columns
from fleetfit.llm.box_index import BoxIndex
from fleetfit.llm.vectors import SCORE_LIMIT, is_complete, quantize
from fleetfit.runtime import materialize


def mine_hard_negatives(
    embeddings: DataFrame,
    anchors: DataFrame,
    n_positives: int = 5,
    n_negatives: int = 5,
    percent: tuple[int, int] = (80, 100),
    scale: int = 256,
) -> DataFrame:
    """Find each anchor's top same-label positives, and the top different-label negatives for each.

    Both inputs have ``vec_id``, an integer ``label`` and an ``embedding``. A score is the exact
    inner product with the anchor after quantising components to ``floor(scale * x)``. A negative's
    score must lie within the ``percent`` range of its positive's score, so a positive that scores
    below zero has no negatives. The result has ``anchor_id``, ``positive_id``, a 1-based ``rank``,
    ``negative_id`` and both scores.

    Ties go to the smaller id, and rows with the anchor's own id are excluded. Duplicate rows are
    ranked separately, and duplicate anchors each get their own triplets. Rows with a null id, label
    or embedding, or a null or non-finite component, are dropped. Short embeddings are zero-padded,
    other columns are ignored, and empty input returns no triplets. The job fails if a positive's
    score overflows a long.
    """
    if min(n_positives, n_negatives) < 1 or not 0 <= percent[0] < percent[1] <= 100:
        raise ValueError(
            "counts must be positive, and percent a rising pair from 0 to 100"
        )
    index = BoxIndex(materialize(_prepare_embeddings(embeddings, scale)))
    anchors = materialize(
        _prepare_embeddings(anchors, scale).withColumn(
            "probe", monotonically_increasing_id()
        )
    )

    positive_probes = with_column_exprs(
        anchors, lows=f"array({-SCORE_LIMIT}L)", highs=f"array({SCORE_LIMIT}L)"
    )
    positives = index.search(positive_probes, 1, n_positives, same_label=True).where(
        "score >= 0"
    )
    positives = positives.groupBy("probe").agg(
        *to_aliased_columns(positives="collect_list(struct(vec_id, score))")
    )
    # Integer division on decimals: round the lower bound up and the upper bound down.
    bound_template = (
        "transform(positives, p -> (CAST(p.score AS decimal(19)) * {} + {}) DIV 100)"
    )
    bounds = {
        "lows": bound_template.format(percent[0], 99),
        "highs": bound_template.format(percent[1], 0),
    }
    negative_probes = materialize(
        with_column_exprs(anchors.join(positives, "probe"), **bounds)
    )

    negatives = index.search(
        negative_probes.drop("positives"), n_positives, n_negatives, same_label=False
    )
    anchor_positives = negative_probes.selectExpr(
        "probe", "vec_id AS anchor_id", "positives"
    )
    return negatives.join(anchor_positives, "probe").selectExpr(
        "anchor_id",
        "positives[window].vec_id AS positive_id",
        "rank",
        "vec_id AS negative_id",
        "positives[window].score AS positive_score",
        "score AS negative_score",
    )


def _prepare_embeddings(df: DataFrame, scale: int) -> DataFrame:
    long_cols = (col(name).cast("long") for name in ("vec_id", "label"))
    df = df.select(*long_cols, quantize("embedding", scale).alias("vector"))
    return df.dropna(subset=["vec_id", "label"]).where(is_complete("vector"))
