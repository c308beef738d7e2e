"""Mix sources to target weights using capped water-filling and seeded resampling.

Documents are never sorted or shuffled by source. A seeded hash assigns each to one of a fixed
number of buckets (the ``lot`` column), and the plan uses bucket sizes pre-aggregated map-side.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracklake.llm.frames import with_row_number, pack_columns, unpack_columns
from tracklake.operators.joins import lookup_join
from tracklake.scratch import broadcast_if_small, materialize, staged

SAMPLING_BUCKETS = 4096


def cyclic_weights(
    docs: DataFrame, cycle: Sequence[float], source: str = "source"
) -> DataFrame:
    """Assign each ``source`` a round-robin ``weight`` from ``cycle``, by code point, nulls last."""
    sources = docs.select(F.col(source).alias("source")).distinct()
    ranked = with_row_number(sources, [], F.asc_nulls_last("source"), "place")
    return ranked.select(
        "source", F.lit(list(cycle))[F.col("place") % len(cycle)].alias("weight")
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    size: Column,
    *,
    max_epochs: float = 3.0,
    budget_share: float = 1.0,
    seed: int = 0,
    id_column: str = "doc_id",
    source: str = "source",
) -> DataFrame:
    """Add ``source_size``, the source's ``target`` size and each row's number of ``copies``.

    The budget, ``budget_share`` of the total size, is allocated by the ``source`` and ``weight``
    columns of ``weights``. Targets are capped at ``max_epochs`` times the source size; the excess
    is redistributed by weight, or left unused if every source is capped. Each row gets one copy
    per full epoch. A seeded sample covers the fractional epoch, to within half a bucket of target.

    Null is treated as its own source. Sources with no positive weight or zero size get no copies,
    and duplicate weights are summed. Null and negative sizes count as 0. Duplicate rows all count;
    rows with the same source and id, including null, get the same number of copies. Output columns
    overwrite existing columns of the same name. Empty input returns an empty DataFrame.
    """
    if max_epochs <= 0 or budget_share < 0:
        raise ValueError(
            "max_epochs must be positive and budget_share must not be negative"
        )
    bucket = F.pmod(F.xxhash64(F.lit(seed), id_column), F.lit(SAMPLING_BUCKETS))
    rows = pack_columns(
        docs,
        source=F.col(source),
        lot=bucket,
        size=F.greatest(size.cast("long"), F.lit(0)),
    )
    with staged(
        rows.groupBy("source", "lot").agg(F.sum("size").alias("size"))
    ) as buckets:
        weighted = weights.filter("weight > 0").selectExpr(
            "source", "double(weight) AS weight"
        )
        sums = F.expr("sum(size) AS source_size"), F.expr(
            "coalesce(sum(weight), 0) AS weight"
        )
        totals = (
            buckets.unionByName(weighted, allowMissingColumns=True)
            .groupBy("source")
            .agg(*sums)
        )
        with staged(totals.filter("source_size IS NOT NULL")) as sources:
            plan = materialize(
                _compute_sampling_cutoffs(
                    buckets, water_fill(sources, budget_share, max_epochs)
                )
            )
    return unpack_columns(
        lookup_join(rows, broadcast_if_small(plan), ["source"], match_nulls=True),
        source_size=F.col("source_size"),
        target=F.col("target"),
        copies=F.expr("epochs + IF(lot <= last_lot, 1, 0)"),
    )


def mix(
    docs: DataFrame, weights: DataFrame, size: Column, **options: object
) -> DataFrame:
    """Return each row unchanged, once per copy that ``plan_mix`` assigns with these options."""
    id_column = options.pop("id_column", "doc_id")
    source = options.pop("source", "source")
    rows = pack_columns(docs, doc_id=F.col(id_column), source=F.col(source), size=size)
    planned = plan_mix(rows, weights, F.col("size"), **options)
    return unpack_columns(
        planned.select("row", F.explode(F.array_repeat(F.lit(0), "copies")))
    )


def water_fill(sources: DataFrame, budget_share: float, max_epochs: float) -> DataFrame:
    """Add each source's ``target`` size, computed from its ``source_size`` and ``weight``.

    A target is the weight times a common level, clamped to the cap. Each iteration raises the
    level to redistribute the excess from clamped sources, until no further source is clamped.
    """
    cap = F.col("source_size") * float(max_epochs)
    weight = F.col("weight")
    level, prev_n_clamped = 0.0, -1
    while True:
        is_clamped = weight * level > cap
        n_clamped, remaining_budget, unclamped_weight = sources.agg(
            F.count_if(is_clamped),
            F.sum("source_size") * float(budget_share)
            - F.sum(F.when(is_clamped, cap).otherwise(0)),
            F.sum(F.when(~is_clamped, weight)),
        ).first()
        if n_clamped == prev_n_clamped or not unclamped_weight:
            return sources.withColumn("target", F.least(weight * level, cap))
        level = max(level, remaining_budget / unclamped_weight)
        prev_n_clamped = n_clamped


def _compute_sampling_cutoffs(buckets: DataFrame, targets: DataFrame) -> DataFrame:
    """Return each source's full ``epochs`` and ``last_lot``, the last bucket with an extra copy."""
    cumulative_size = F.sum("size").over(Window.partitionBy("source").orderBy("lot"))
    midpoints = buckets.withColumn("middle", cumulative_size - F.col("size") / 2)
    epochs = F.expr("int(coalesce(floor(try_divide(target, source_size)), 0))")
    return (
        lookup_join(midpoints, targets, ["source"], match_nulls=True)
        .withColumn("epochs", epochs)
        .groupBy("source", "source_size", "target", "epochs")
        .agg(
            F.expr(
                "max(IF(middle < target - epochs * source_size, lot, -1)) AS last_lot"
            )
        )
    )
