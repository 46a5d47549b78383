"""Exact top-k and percentiles of groups that are too large to sort in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.operators.joins import lookup


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `k` rows of each group, numbered from 1 in `rank_col`.

    For `k` up to 1,000, Spark applies the limit on both sides of the shuffle, so a group's task
    receives at most `k` rows from each input partition.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= k)


def exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percents: Sequence[int],
    bucket_bits: int = 22,
) -> DataFrame:
    """Return the integer `value_col` at rank ceil(n * percent / 100) for each group and `percent`.

    A histogram with buckets of 2 ** `bucket_bits` consecutive values locates the bucket containing
    each rank. Per-value counts are then computed for those buckets only. Nulls are ignored.
    """
    bucketed = df.filter(F.col(value_col).isNotNull()).select(
        *keys, value_col, F.shiftright(value_col, bucket_bits).alias("_band")
    )

    running_window = Window.partitionBy(*keys).orderBy("_band")
    group_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    targets = F.array(
        *[
            F.struct(
                F.lit(percent).alias("percent"),
                F.expr(f"(_total * {percent} + 99) div 100 - _below").alias("position"),
            )
            for percent in percents
        ]
    )
    target_buckets = (
        bucketed.groupBy(*keys, "_band")
        .agg(F.count("*").alias("_rows"))
        .withColumn("_total", F.sum("_rows").over(group_window))
        .withColumn("_below", F.sum("_rows").over(running_window) - F.col("_rows"))
        .withColumn(
            "_targets",
            F.filter(targets, lambda t: t.position.between(1, F.col("_rows"))),
        )
        .filter(F.size("_targets") > 0)
        .select(*keys, "_band", "_targets")
    )

    candidates = lookup(bucketed, target_buckets, [*keys, "_band"], null_safe=True)
    cumulative_count = F.sum("_rows").over(
        Window.partitionBy(*keys, "_band").orderBy(value_col)
    )
    position = F.col("_target.position")
    return (
        candidates.groupBy(*keys, "_band", "_targets", value_col)
        .agg(F.count("*").alias("_rows"))
        .withColumn("_reached", cumulative_count)
        .withColumn("_target", F.explode("_targets"))
        .filter(
            position.between(F.col("_reached") - F.col("_rows") + 1, F.col("_reached"))
        )
        .select(*keys, "_target.percent", value_col)
    )
