"""Approximate aggregations using bounded-size sketches, where exact results are expensive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DateType, LongType, StringType

from footfall.functions.time import start_of_week, utc_day
from footfall.schemas import ADD_TO_CART, CHECKOUT, struct_of
from footfall.sources.table import PartitionColumn, Table

# Sketches have 2 ** 14 registers or entries, for a standard error of about 0.8%.
SKETCH_BITS = 14
_PAIR_JOIN_BLOCKS = 8


def user_sketch_table(spark: SparkSession, path: str) -> Table:
    """Open or create the table that stores `daily_user_sketches`."""
    schema = struct_of(
        event_day=DateType(),
        event_type=StringType(),
        events=LongType(),
        users=BinaryType(),
    )
    month_partition = PartitionColumn("month", "date", "trunc(event_day, 'month')")
    return Table.create(spark, path, schema, [month_partition], ["event_day"])


def daily_user_sketches(events: DataFrame) -> DataFrame:
    """Compute the exact event count and a HyperLogLog user sketch per day and event type."""
    # Hash user IDs first because the sketch ignores empty strings.
    user_sketch = F.hll_sketch_agg(F.xxhash64("user_id"), SKETCH_BITS)
    return (
        events.dropna(subset=["user_id", "event_time"])
        .groupBy(utc_day("event_time").alias("event_day"), "event_type")
        .agg(F.count("*").alias("events"), user_sketch.alias("users"))
    )


def unique_users(sketches: DataFrame) -> DataFrame:
    """Estimate daily, weekly and overall distinct users per event type from daily sketches."""
    period_starts = {
        "day": F.col("event_day"),
        "week": start_of_week(F.col("event_day")),
        "all": F.lit(None).cast("date"),
    }
    periods = [
        F.struct(F.lit(grain).alias("grain"), start.alias("period_start"))
        for grain, start in period_starts.items()
    ]
    return (
        sketches.select("*", F.inline(F.array(*periods)))
        .groupBy("grain", "period_start", "event_type")
        .agg(
            F.sum("events").alias("events"),
            F.hll_sketch_estimate(F.hll_union_agg("users")).alias("approx_users"),
        )
    )


def price_quantiles(events: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Compute exact min/max and approximate quantiles of cart and checkout prices per category."""
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    estimates = F.percentile_approx(
        "price", list(quantiles.values()), int(1 / rank_error)
    )
    return (
        events.filter(
            F.col("event_type").isin(ADD_TO_CART, CHECKOUT) & F.col("price").isNotNull()
        )
        .groupBy("event_type", "item_category")
        .agg(
            F.count("*").alias("prices"),
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
            *[estimates[index].alias(name) for index, name in enumerate(quantiles)],
        )
    )


def audience_overlap(events: DataFrame) -> DataFrame:
    """Estimate the audience union and intersection sizes for each pair of item categories.

    Each category is aggregated into one theta sketch, avoiding a user-level self-join. The output
    has one row per category pair, so sketches are joined in blocks to spread the work across tasks.
    """
    audiences = (
        events.dropna(subset=["user_id", "item_category"])
        .groupBy("item_category")
        .agg(F.theta_sketch_agg(F.xxhash64("user_id"), SKETCH_BITS).alias("users"))
        .withColumn(
            "own_block", F.pmod(F.hash("item_category"), F.lit(_PAIR_JOIN_BLOCKS))
        )
        .withColumn(
            "other_block", F.explode(F.sequence(F.lit(0), F.lit(_PAIR_JOIN_BLOCKS - 1)))
        )
    )
    left = audiences.toDF("category_a", "users_a", "block_a", "block_b")
    right = audiences.toDF("category_b", "users_b", "block_b", "block_a")
    union_size = F.theta_sketch_estimate(
        F.theta_union("users_a", "users_b", SKETCH_BITS)
    )
    overlap_size = F.theta_sketch_estimate(F.theta_intersection("users_a", "users_b"))
    return (
        left.join(right, ["block_a", "block_b"])
        .filter(F.col("category_a") < F.col("category_b"))
        .withColumns(
            {
                "approx_either": union_size,
                "approx_both": F.least(overlap_size, union_size),
            }
        )
        .select("category_a", "category_b", "approx_either", "approx_both")
    )
