"""Streaming heavy hitters: the most frequent values, tracked with a fixed number of counters.

Implements the mergeable Misra-Gries summary (Agarwal et al., 2012). With k counters, each batch's
exact counts are added, then every counter is decremented by the (k + 1)-th largest count.
Estimates never overcount, and undercount by at most 1 / (k + 1) of the total.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DataType

from footfall.operators.events import parse_messages
from footfall.operators.ranking import top_per_group
from footfall.sources.table import CommitMarker, Table
from footfall.streaming.runner import StreamRun, trim_history

DIMENSIONS = ("user_id", "ip_address", "page_url", "search_query")
MAX_COUNTERS = 500


def counter_table(spark: SparkSession, path: str) -> Table:
    """Get or create the table of counters per dimension.

    A row with a null item holds the remainder subtracted from the counters, so each dimension's
    rows sum to its exact total.
    """
    schema = DataType.fromDDL("dimension string, item string, events bigint")
    return Table.create(spark, path, schema)


def merge_counters(
    summary: DataFrame, events: DataFrame, counters: int = MAX_COUNTERS
) -> DataFrame:
    """Merge a batch of parsed events into `summary` and return the updated counters."""
    values = events.unpivot([], list(DIMENSIONS), "dimension", "item").dropna()
    counts = (
        summary.unionByName(values.withColumn("events", F.lit(1)))
        .groupBy("dimension", "item")
        .agg(F.sum("events").alias("events"))
    )
    # Rank the remainder row last instead of filtering it out, so both branches share a shuffle.
    order_by = [F.isnull("item"), F.desc("events"), "item"]
    decrement = F.max(F.when(F.col("place") > counters, F.col("events")).otherwise(0))
    top_counts = (
        top_per_group(counts, ["dimension"], order_by, counters + 1, "place")
        .filter(F.col("item").isNotNull())
        .withColumn(
            "events", F.col("events") - decrement.over(Window.partitionBy("dimension"))
        )
        .filter(F.col("events") > 0)
        .drop("place")
    )
    remainder = (
        counts.unionByName(top_counts.withColumn("events", -F.col("events")))
        .groupBy("dimension")
        .agg(F.sum("events").alias("events"))
    )
    return top_counts.unionByName(remainder, allowMissingColumns=True)


def start_counters(
    messages: DataFrame, table: Table, run: StreamRun, counters: int = MAX_COUNTERS
) -> StreamingQuery:
    """Start a stream that merges each batch into a `counter_table`."""

    def process_batch(batch: DataFrame, mark: CommitMarker) -> None:
        table.overwrite(merge_counters(table.read(), batch, counters), mark)
        trim_history(table)

    return run.start(
        parse_messages(messages, DIMENSIONS).select(*DIMENSIONS), process_batch
    )


def find_heavy_hitters(
    summary: DataFrame, min_share: float = 0.01, counters: int = MAX_COUNTERS
) -> DataFrame:
    """Return every item that accounts for at least `min_share` of its dimension's total.

    Items below the threshold may also be returned, but only within the summary's error bound.
    """
    error_bound = 1 / (counters + 1)
    if min_share <= error_bound:
        raise ValueError(
            f"{counters} counters cannot find every item with a share of {min_share}"
        )
    return (
        summary.withColumn(
            "total", F.sum("events").over(Window.partitionBy("dimension"))
        )
        .filter(
            F.col("item").isNotNull()
            & (F.col("events") >= (min_share - error_bound) * F.col("total"))
        )
        .select("dimension", "item", "total", F.col("events").alias("approx_events"))
    )
