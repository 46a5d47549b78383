"""Test that sketch and sample estimates are within their error bounds of the exact results."""

import math
from collections import defaultdict
from datetime import timedelta
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from footfall.analytics import audience, sketches
from footfall.functions.time import utc_day
from footfall.plans.behaviour import user_sample_extract
from footfall.sources.dataset import read_table
from tests.builders import collect_sorted_rows


@pytest.fixture(scope="module", params=["odd", "crowd"])
def events(request, spark, odd_dir):
    """Return edge-case events, or enough synthetic users to put the sketches in estimation mode."""
    if request.param == "odd":
        return read_table(spark, odd_dir, "lake_events")
    return spark.range(150_000).selectExpr(
        "string(pmod(hash(id), 100000)) AS user_id",
        "'checkout' AS event_type",
        "timestamp_seconds(5 * id) AS event_time",
        "string(id % 3) AS item_category",
        "pow(pmod(hash(id, 1), 100000), 2) / 100 AS price",
    )


def test_unique_users_from_daily_sketches(events):
    user_ids_by_group = defaultdict(list)
    valid_df = events.withColumn("day", utc_day("event_time")).dropna(
        subset=["user_id", "day"]
    )
    for day, event_type, user_id in collect_sorted_rows(
        valid_df, "day", "event_type", "user_id"
    ):
        for period in (
            ("day", day),
            ("week", day - timedelta(day.weekday())),
            ("all", None),
        ):
            user_ids_by_group[*period, event_type].append(user_id)
    actual = collect_sorted_rows(
        sketches.unique_users(sketches.daily_user_sketches(events))
    )
    assert len(actual) == len(user_ids_by_group)
    for *key, count, estimate in actual:
        assert count == len(user_ids_by_group[*key])
        assert estimate == pytest.approx(len(set(user_ids_by_group[*key])), rel=0.03)


def test_audience_overlap(events):
    audiences = defaultdict(set)
    for category, user_id in collect_sorted_rows(
        events.select("item_category", "user_id").dropna()
    ):
        audiences[category].add(user_id)
    actual = collect_sorted_rows(sketches.audience_overlap(events))
    assert [row[:2] for row in actual] == list(combinations(sorted(audiences), 2))
    for category_a, category_b, union_estimate, intersection_estimate in actual:
        union_size = len(audiences[category_a] | audiences[category_b])
        assert abs(union_estimate - union_size) <= 0.03 * union_size
        assert (
            abs(
                intersection_estimate
                - len(audiences[category_a] & audiences[category_b])
            )
            <= 0.03 * union_size
        )


def test_price_quantiles(events):
    prices_by_group = defaultdict(list)
    for *key, price in collect_sorted_rows(
        events.dropna(subset="price"), "event_type", "item_category", "price"
    ):
        prices_by_group[*key].append(price)
    for *key, count, min_price, max_price, p50, p90, p99 in collect_sorted_rows(
        sketches.price_quantiles(events)
    ):
        prices = prices_by_group[*key]
        assert (count, min_price, max_price) == (len(prices), prices[0], prices[-1])
        for quantile, estimate in {0.5: p50, 0.9: p90, 0.99: p99}.items():
            ranks = [rank for rank, price in enumerate(prices, 1) if price == estimate]
            assert (
                min(abs(rank - quantile * count) for rank in ranks) <= 0.002 * count + 1
            )


def test_user_samples_are_nested_and_have_expected_size(events):
    def sample_user_ids(fraction, seed=0):
        return set(
            collect_sorted_rows(
                audience.sample_users(events, fraction, seed), "user_id"
            )
        )

    all_users = sample_user_ids(1)
    sampled_users = sample_user_ids(0.1)
    assert all_users == set(
        collect_sorted_rows(events.dropna(subset="user_id"), "user_id")
    )
    assert sampled_users <= sample_user_ids(0.5) != sample_user_ids(0.5, seed=1)
    assert (
        abs(len(sampled_users) - 0.1 * len(all_users))
        <= 1.2 * math.sqrt(len(all_users)) + 1
    )


def test_sample_extract_contains_complete_user_histories(spark, odd_dir):
    events_by_user = read_table(spark, odd_dir, "lake_events").groupBy("user_id")
    user_stats_df = events_by_user.agg(
        F.count("*"), F.min("event_time"), F.max("event_time")
    )
    assert (
        set()
        < set(collect_sorted_rows(user_sample_extract(spark, odd_dir, 0.5)))
        < set(collect_sorted_rows(user_stats_df))
    )
