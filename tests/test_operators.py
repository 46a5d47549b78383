"""Check that the skew-safe operators match their naive equivalents."""

import math
import random
from collections import Counter
from datetime import timedelta
from itertools import permutations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from footfall.operators.cooccurrence import top_cooccurring_items
from footfall.operators.intervals import merge_periods
from footfall.operators.joins import prefilter_by_keys, with_group_totals
from footfall.operators.ordered import (
    RunningAggregate,
    as_of_join,
    with_lag_or_lead,
    with_running_aggregates,
)
from footfall.operators.ranking import exact_percentiles, top_per_group
from tests.builders import at, collect_sorted_rows


@pytest.fixture(scope="module")
def numbered(spark):
    rng = random.Random(2)
    rows = [
        (
            rng.choice(["hot", "hot", "", None, f"k{position}"]),
            position,
            rng.choice([None, -1, 4, 9]),
        )
        for position in rng.sample(range(-500, 500), 120)
    ]
    return spark.createDataFrame(rows, "key string, place long, value long").cache()


def get_physical_plan(df):
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("slice_bits", [0, 5, 20])
@pytest.mark.parametrize("following", [False, True])
def test_lag_and_lead_match_window_functions(numbered, slice_bits, following):
    slice_col = F.shiftright("place", slice_bits)
    actual_df = with_lag_or_lead(
        numbered, ["key"], ["place"], {"near": "value"}, following, slice_col
    )
    window = Window.partitionBy("key").orderBy("place")
    expected_col = (F.lead if following else F.lag)("value").over(window)
    assert collect_sorted_rows(actual_df) == collect_sorted_rows(
        numbered.withColumn("near", expected_col)
    )


@pytest.mark.parametrize("slice_bits", [0, 5, 20])
def test_running_aggregates_match_window_functions(numbered, slice_bits):
    aggregates = {
        "total": RunningAggregate(F.sum, F.col("value")),
        "least_later": RunningAggregate(
            F.min, F.col("value"), ahead=True, inclusive=False
        ),
    }
    actual_df = with_running_aggregates(
        numbered, ["key"], ["place"], aggregates, F.shiftright("place", slice_bits)
    )
    window = Window.partitionBy("key").orderBy("place")
    following_window = window.rowsBetween(1, Window.unboundedFollowing)
    expected_df = numbered.select(
        "*", F.sum("value").over(window), F.min("value").over(following_window)
    )
    assert collect_sorted_rows(actual_df) == collect_sorted_rows(expected_df)


@pytest.mark.parametrize("ahead", [False, True])
@pytest.mark.parametrize("strict", [False, True])
def test_as_of_join_matches_nearest_timestamp(spark, ahead, strict):
    rng = random.Random(3)

    def make_random_rows(num_rows):
        times = [None, *[at(minutes=15 * step) for step in range(20)]]
        return [
            (rng.choice(["a", "a", "b", None]), rng.choice(times))
            for _ in range(num_rows)
        ]

    def find_nearest_time(key, time):
        times = [t for k, t in right_rows if key and time and t and k == key]
        candidates = [
            t
            for t in times
            if (t > time if ahead else t < time) or (t == time and not strict)
        ]
        return (min if ahead else max)(candidates, default=None)

    left_rows = make_random_rows(80)
    right_rows = make_random_rows(20)
    dfs = [
        spark.createDataFrame(rows, "key string, t timestamp")
        for rows in (left_rows, right_rows)
    ]
    actual_df = as_of_join(
        *dfs, ["key"], F.col("t"), F.col("t"), F.col("t"), ahead, strict
    )
    assert Counter(collect_sorted_rows(actual_df)) == Counter(
        (*row, find_nearest_time(*row)) for row in left_rows
    )


def test_merges_overlapping_periods_and_periods_within_max_gap(spark):
    bounds_seconds = [
        (0, 0),
        (60, 60),
        (120.000001, 900),
        (300, 310),
        (950, 950),
        (2000, 2000),
    ]
    periods_df = spark.createDataFrame(
        [("k", at(start), at(end), 1) for start, end in bounds_seconds],
        "key string, started_at timestamp, ended_at timestamp, pieces long",
    )
    assert collect_sorted_rows(
        merge_periods(periods_df, ["key"], timedelta(seconds=60), ["pieces"])
    ) == [
        ("k", 1, at(0), at(60), 2),
        ("k", 2, at(120.000001), at(950), 3),
        ("k", 3, at(2000), at(2000), 1),
    ]


@pytest.mark.parametrize("column", ["place", "value"])
@pytest.mark.parametrize("band_bits", [0, 4, 30])
def test_percentiles_are_exact(numbered, column, band_bits):
    percentiles = [1, 50, 99, 100]
    values_by_key = {}
    for key, value in collect_sorted_rows(
        numbered.dropna(subset=[column]), "key", column
    ):
        values_by_key.setdefault(key, []).append(value)
    expected = [
        (key, percentile, values[math.ceil(len(values) * percentile / 100) - 1])
        for key, values in values_by_key.items()
        for percentile in percentiles
    ]
    assert (
        collect_sorted_rows(
            exact_percentiles(numbered, ["key"], column, percentiles, band_bits)
        )
        == expected
    )


@pytest.mark.parametrize("chunk_items", [1, 4, 1000])
def test_top_cooccurring_items_are_exact_for_any_chunk_size(spark, chunk_items):
    rng = random.Random(4)
    items = ["", "\uffff", "😀", *[f"i{i}" for i in range(60)]]
    baskets = [
        items[:50],
        *(rng.sample(items, rng.choice([1, 2, 3, 4, 12])) for _ in range(40)),
    ]
    pair_counts = Counter(
        pair for basket in baskets for pair in permutations(basket, 2)
    )
    expected = []
    for item in items:
        ranked = sorted(
            (-count, other)
            for (first, other), count in pair_counts.items()
            if first == item
        )
        expected += [
            (item, other, -neg_count, rank)
            for rank, (neg_count, other) in enumerate(ranked[:3], 1)
        ]

    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    basket_items_df = spark.createDataFrame(rows, "basket long, item string")
    assert collect_sorted_rows(
        top_cooccurring_items(basket_items_df, 3, chunk_items)
    ) == sorted(expected)


def test_cooccurrence_handles_basket_with_billions_of_pairs(spark):
    basket_items_df = spark.range(60_000).select(
        F.lit("crawler").alias("basket"), F.format_string("%05d", "id").alias("item")
    )
    counts_df = top_cooccurring_items(basket_items_df, 2).groupBy("other").count()
    assert collect_sorted_rows(counts_df) == [
        ("00000", 59_999),
        ("00001", 59_999),
        ("00002", 2),
    ]


def test_group_totals_use_skew_join_for_hot_key(spark, settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "64",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        }
    )
    key_col = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id")).alias("key")
    skewed_df = spark.range(0, 60_000, numPartitions=8).select(
        key_col, F.xxhash64("id").alias("value")
    )
    assert "skew=true" in get_physical_plan(
        with_group_totals(skewed_df, ["key"], F.max("value"))
    )


@pytest.mark.parametrize("limit, rows_left", [(3, 3), (2, 1000)])
def test_prefilter_broadcasts_keys_only_within_limit(
    spark, settings, monkeypatch, limit, rows_left
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr("footfall.operators.joins.SMALL_TABLE_BYTES", 0)
    monkeypatch.setattr("footfall.operators.joins.BROADCAST_KEYS", limit)
    keys_df = spark.range(30).select((F.col("id") % 3).alias("id"))
    filtered_df = prefilter_by_keys(spark.range(1000), keys_df, "id")
    assert (
        filtered_df.count() == rows_left
        and "SortMergeJoin" not in get_physical_plan(filtered_df)
    )


def test_running_aggregates_spread_hot_key_across_partitions(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    skewed_df = spark.range(20_000).selectExpr(
        "'hot' AS key", "timestamp_seconds(60 * id) AS time"
    )
    numbered_df = with_running_aggregates(
        skewed_df, ["key"], ["time"], {"number": RunningAggregate(F.sum, F.lit(1))}
    )
    partition_stats = (
        numbered_df.groupBy(F.spark_partition_id())
        .agg(F.count("*"), F.max("number"))
        .collect()
    )
    assert max(count for _, count, _ in partition_stats) < 7_000
    assert max(row_number for _, _, row_number in partition_stats) == 20_000


def test_top_per_group_applies_limit_before_shuffle(numbered):
    plan = get_physical_plan(top_per_group(numbered, ["key"], ["place"], 2, "rank"))
    assert any(
        "WindowGroupLimit" in line and "Partial" in line for line in plan.splitlines()
    )
