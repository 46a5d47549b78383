"""Join helpers that handle key skew and reduce shuffling for selective joins."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Up to this size, shuffling a table is cheaper than any preprocessing that would avoid it.
SMALL_TABLE_BYTES = 64 << 20

# Maximum number of keys that `prefilter_by_keys` broadcasts, as 8-byte hashes.
BROADCAST_KEYS = 4_000_000


def lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    null_safe: bool = False,
) -> DataFrame:
    """Join `df` to `lookup_df`, which must have at most one row per key.

    Spark broadcasts the lookup table if its measured size is small. Otherwise adaptive query
    execution splits skewed partitions into multiple tasks, but only when both sides come directly
    from the join's own shuffle. A table just aggregated by the same keys would keep its
    partitioning and prevent this, so the hash of the keys is added as an extra join key.
    """
    right_keys = [f"_lookup_{key}" for key in keys]
    conditions = [
        (
            F.col(left).eqNullSafe(F.col(right))
            if null_safe
            else F.col(left) == F.col(right)
        )
        for left, right in zip(keys, right_keys)
    ]
    renamed = lookup_df.withColumnsRenamed(dict(zip(keys, right_keys)))
    return df.join(
        renamed, [*conditions, F.hash(*keys) == F.hash(*right_keys)], how
    ).drop(*right_keys)


def with_group_totals(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Join each group's aggregates to its rows; a window would put the whole group in one task."""
    return lookup(df, df.groupBy(*keys).agg(*aggregates), keys, null_safe=True)


def is_small(df: DataFrame) -> bool:
    """Check whether Spark's size estimate, normally the file size, is at most `SMALL_TABLE_BYTES`."""
    estimated_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return int(str(estimated_bytes)) <= SMALL_TABLE_BYTES


def prefilter_by_keys(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Drop most rows of a large `df` whose `key` does not appear in `keys_df`.

    Use this before joining the two, so that `df` is filtered as it is scanned instead of being
    shuffled in full. The keys are counted first; if there are too many to broadcast, `df` is
    returned unchanged. `keys_df` is evaluated twice.
    """
    if is_small(df):
        return df
    key_hashes = keys_df.select(F.xxhash64(key).alias("_wanted")).distinct()
    if key_hashes.count() > BROADCAST_KEYS:
        return df
    return df.join(
        F.broadcast(key_hashes), F.xxhash64(key) == F.col("_wanted"), "left_semi"
    )
