"""Test the communication matrix and the shard shuffle built on it."""

from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from footfall.llm.sharding import (
    Exchange,
    draw_without_replacement,
    shard_files,
    shard_rows,
    write_shards,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, create_documents_df


def test_draws_are_hypergeometric():
    rng = np.random.default_rng(1)
    population = np.array([3, 0, 4])
    histogram = Counter(
        draw_without_replacement(rng, population, 3)[0] for _ in range(7000)
    )
    assert [histogram[count] / 200 for count in range(4)] == pytest.approx(
        [4, 18, 12, 1], abs=0.7
    )


@pytest.mark.parametrize(
    ("rows", "source_rows"), [(1003, 100), (5, 2), (3 * 10**10 + 7, 10**9)]
)
def test_matrix_marginals_match_source_and_target_sizes(rows, source_rows):
    exchange = Exchange(rows, shards=7, parts=3, source_rows=source_rows, seed=5)
    source_sizes = [
        min(source_rows, rows - start) for start in range(0, rows, source_rows)
    ]
    matrix = np.array(
        [exchange.matrix_row(source) for source in range(len(source_sizes))]
    )
    assert matrix.min() >= 0 and matrix.sum(axis=1).tolist() == source_sizes
    assert matrix.sum(axis=0).tolist() == exchange.target_sizes().ravel().tolist()


def test_shard_assignments_are_uniformly_distributed():
    exchanges = (
        Exchange(5, shards=2, parts=1, source_rows=2, seed=seed) for seed in range(2000)
    )
    histogram = Counter(
        tuple(np.concatenate([plan.targets(n) for n in range(3)])) for plan in exchanges
    )
    assert len(histogram) == 10
    assert sum((count - 200) ** 2 / 200 for count in histogram.values()) < 28


def test_slots_are_contiguous_shuffled_and_independent_of_partitioning(
    spark, tmp_path, settings
):
    path = str(tmp_path / "rows")
    spark.range(0, 2003, 1, 5).write.parquet(path)

    def run_shuffle(seed):
        sharded_df = shard_files(
            spark, path, 8, seed, source_rows=300, target_bytes=500
        )
        return np.array(sorted(sharded_df.collect()))

    ids, shards, slots = (baseline := run_shuffle(1)).T
    assert ids.tolist() == list(range(2003))
    for shard, size in enumerate([251] * 3 + [250] * 5):
        assert sorted(slots[shards == shard]) == list(range(size))
    assert np.abs(np.corrcoef(baseline.T)[0, 1:]).max() < 0.08
    settings(
        {"spark.sql.shuffle.partitions": "7", "spark.sql.files.maxPartitionBytes": "1k"}
    )
    assert (run_shuffle(1) == baseline).all() and (run_shuffle(2) != baseline).any()


def test_sharding_uses_single_shuffle(spark, tiny_dir):
    sharded_df = shard_files(spark, f"{tiny_dir}/documents.parquet", 4)
    assert (
        sharded_df._jdf.queryExecution().executedPlan().toString().count("Exchange")
        == 1
    )


def test_writes_all_edge_case_rows_in_slot_order(spark, tmp_path):
    texts = [*EDGE_CASE_TEXTS * 2, "long " * 400_000]
    extra_columns = {
        "shard": F.lit("old"),
        "row": F.lit(1),
        "_metadata": F.lit(2),
        "a.b": F.lit(3),
    }
    docs = create_documents_df(
        spark, texts, [None] + [1] * (len(texts) - 1)
    ).withColumns(extra_columns)
    write_shards(shard_rows(docs, 3), str(tmp_path / "shards"))
    tables = [
        pq.ParquetFile(path).read()
        for path in tmp_path.glob("shards/shard=*/*.parquet")
    ]
    assert sorted(table["slot"].to_pylist() for table in tables) == [
        [*range(n)] for n in (8, 8, 9)
    ]
    assert Counter(
        text for table in tables for text in table["text"].to_pylist()
    ) == Counter(texts)
    assert tables[0].column_names == [
        "doc_id",
        "text",
        "row",
        "_metadata",
        "a.b",
        "slot",
    ]
