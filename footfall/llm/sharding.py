"""Shuffle rows uniformly at random into shards of exact sizes, using a single exchange.

Assigning each row to a random shard gives uneven shards, and sorting by a random key needs extra
passes to number the rows. This module follows Gustedt (2003) instead:

1. Sample how many rows each source partition sends to each target. This communication matrix is
   multivariate hypergeometric, with the source and target sizes as its marginals.
2. Permute each source partition and assign its rows to targets according to those counts.
3. Exchange the rows and permute each target again.

A source is a contiguous range of input rows and a target is a contiguous range of slots in one
shard, so no task has to hold a whole shard. Each task derives the matrix rows it needs from the
seed. The matrix is never materialized, and task retries are deterministic.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from footfall.llm.arrays import lengths_to_offsets, to_struct_array
from footfall.llm.batches import prepare_workers
from footfall.sources.scratch import materialize

SOURCE_ROWS = 1 << 15
TARGET_BYTES = 128 << 20


def draw_without_replacement(
    rng: np.random.Generator, counts: np.ndarray, sample_size: int
) -> np.ndarray:
    """Sample `sample_size` items without replacement and return the number drawn per category.

    `counts` gives the population of each category, which may be of any size. Items are sampled
    independently, and any surplus or shortfall is corrected the same way until the total matches.
    Every step treats all items symmetrically, so the result is exactly hypergeometric.
    """
    sampled = np.zeros_like(counts)
    while shortfall := sample_size - sampled.sum():
        pool = counts - sampled if shortfall > 0 else sampled
        sampled += np.sign(shortfall) * rng.binomial(pool, abs(shortfall) / pool.sum())
    return sampled


def _even_split(totals: np.ndarray, num_parts: int) -> np.ndarray:
    return (totals[..., None] + np.arange(num_parts)[::-1]) // num_parts


@dataclass(frozen=True)
class Exchange:
    """A shuffle plan that routes `rows` rows to `shards` shards of `parts` targets each."""

    rows: int
    shards: int
    parts: int
    source_rows: int
    seed: int

    def target_sizes(self) -> np.ndarray:
        """Return the row count of each target, indexed by shard and part."""
        return _even_split(_even_split(np.array(self.rows), self.shards), self.parts)

    def matrix_row(self, source: int) -> np.ndarray:
        """Compute how many rows `source` sends to each target by bisecting the range of sources."""
        counts = self.target_sizes().ravel()
        low = 0
        high = -(-self.rows // self.source_rows)
        while high - low > 1:
            middle = (low + high) // 2
            rng = np.random.default_rng([self.seed, low, high])
            lower_counts = draw_without_replacement(
                rng, counts, (middle - low) * self.source_rows
            )
            if source < middle:
                counts, high = lower_counts, middle
            else:
                counts, low = counts - lower_counts, middle
        return counts

    def targets(self, source: int) -> np.ndarray:
        """Return the target of each row in `source`."""
        counts = self.matrix_row(source)
        rng = np.random.default_rng([self.seed, source, source + 1])
        return rng.permutation(np.repeat(np.arange(len(counts)), counts))


def _route_rows(
    exchange: Exchange, file_hashes: np.ndarray, row_counts: np.ndarray
) -> Column:
    """Build the routing column from the input files' path hashes and row counts, in path order."""
    files_broadcast = SparkSession.active().sparkContext.broadcast(
        (file_hashes, lengths_to_offsets(row_counts))
    )

    @F.arrow_udf("position long, target long, shard int, first_slot long")
    def route_rows(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        (hashes, file_offsets), sizes = files_broadcast.value, exchange.target_sizes()
        hash_order = np.argsort(hashes)
        first_slots = (sizes.cumsum(axis=1) - sizes).ravel()
        get_targets = lru_cache(maxsize=2)(exchange.targets)
        for file_hash, row_idx in batches:
            file_idx = hash_order[
                np.searchsorted(hashes, file_hash.to_numpy(), sorter=hash_order)
            ]
            positions = file_offsets[file_idx] + row_idx.to_numpy()
            sources, targets = np.divmod(positions, exchange.source_rows)
            for source in np.unique(sources).tolist():
                targets[sources == source] = get_targets(source)[
                    targets[sources == source]
                ]
            yield to_struct_array(
                position=positions,
                target=targets,
                shard=(targets // exchange.parts).astype(np.int32),
                first_slot=first_slots[targets],
            )

    return route_rows(F.xxhash64("file"), "index")


def _shuffle_rows(
    source_df: DataFrame,
    num_shards: int,
    seed: int,
    source_rows: int,
    target_bytes: int,
) -> DataFrame:
    if num_shards < 1:
        raise ValueError(f"at least one shard is needed, got {num_shards}")
    prepare_workers(source_df.sparkSession)
    metadata = source_df.metadataColumn("_metadata")
    indexed_df = source_df.select(
        F.struct("*").alias("row"),
        metadata["file_path"].alias("file"),
        metadata["file_size"].alias("bytes"),
        metadata["row_index"].alias("index"),
    )
    # One row per input file, like Spark's own file listing. No data columns are read.
    files_df = (
        indexed_df.groupBy("file", "bytes")
        .count()
        .withColumn("name", F.xxhash64("file"))
    )
    _, file_sizes, row_counts, file_hashes = (
        col.to_numpy() for col in files_df.toArrow().sort_by("file").columns
    )
    num_parts = max(math.ceil(file_sizes.sum() / num_shards / target_bytes), 1)
    exchange = Exchange(int(row_counts.sum()), num_shards, num_parts, source_rows, seed)

    routed_df = indexed_df.select(
        "row", _route_rows(exchange, file_hashes, row_counts).alias("route")
    )
    window = Window.partitionBy("target").orderBy(
        F.xxhash64("position", F.lit(seed)), "position"
    )
    slot = F.col("first_slot") + F.row_number().over(window) - 1
    assigned_df = routed_df.select("row", "route.*").withColumn("slot", slot)
    row = (
        F.col("row").withField("shard", F.col("shard")).withField("slot", F.col("slot"))
    )
    return assigned_df.select(row.alias("row")).select("row.*")


def shard_files(
    spark: SparkSession,
    path: str,
    num_shards: int,
    seed: int = 0,
    source_rows: int = SOURCE_ROWS,
    target_bytes: int = TARGET_BYTES,
) -> DataFrame:
    """Read the Parquet files at `path` and assign each row a zero-based `shard` and `slot` in it.

    Slots are contiguous, shard row counts differ by at most one, and every permutation is equally
    likely. The same files and seed give the same result on any cluster. Assignment ignores column
    values, so nulls, long texts and duplicate rows are handled like any others. With fewer rows
    than shards, the last shards are empty. Existing `shard` and `slot` columns are overwritten.
    """
    return _shuffle_rows(
        spark.read.parquet(path), num_shards, seed, source_rows, target_bytes
    )


def shard_rows(df: DataFrame, num_shards: int, seed: int = 0) -> DataFrame:
    """Shard any DataFrame like `shard_files`, materializing it first for a stable row order."""
    return _shuffle_rows(materialize(df), num_shards, seed, SOURCE_ROWS, TARGET_BYTES)


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write Parquet to a new directory, partitioned by `shard` with each file sorted by `slot`."""
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
