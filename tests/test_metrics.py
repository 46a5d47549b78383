"""Tests for metrics against hand-calculated expected values."""

from datetime import timedelta

import pytest

from footfall.metrics import archive, dashboard
from footfall.metrics.incidents import MemoryAlertRule, compute_service_availability
from footfall.metrics.series import (
    CPU_SECONDS,
    MEMORY_RSS,
    NETWORK_SENT,
    ContainerSelector,
    TimeGrid,
    compute_counter_rates,
    compute_gauge_values,
)
from tests.builders import (
    at,
    collect_sorted_rows,
    create_samples_df,
    make_metric_series,
)


def test_rate_handles_counter_reset_and_extrapolates_towards_window_bounds(spark):
    counter_df = create_samples_df(
        make_metric_series(CPU_SECONDS, {20: 10, 30: 20, 35: None, 40: 5, 50: 15}) * 2
    )
    rates = collect_sorted_rows(
        compute_counter_rates(counter_df), "step_time", "samples", "rate"
    )
    assert rates[0] == (at(60), 4, pytest.approx(25 * (5 + 30 + 10) / 30 / 300))
    assert rates[1:] == [
        (at(minutes=minute), 4, pytest.approx(25 * (5 + 30 + 5) / 30 / 300))
        for minute in range(2, 6)
    ]


def test_rate_window_has_inclusive_bounds_and_requires_two_samples(spark):
    counter_df = create_samples_df(
        make_metric_series(CPU_SECONDS, {-240: 0, 60: 30, 360.000001: 99})
    )
    assert collect_sorted_rows(
        compute_counter_rates(counter_df), "step_time", "rate"
    ) == [(at(60), pytest.approx(0.1))]


def test_stale_gauge_does_not_fall_back_to_older_sample(spark):
    gauge_df = create_samples_df(
        make_metric_series(MEMORY_RSS, {0: 1, 61: None, 150: 2})
    )
    grid = TimeGrid(look_back=timedelta(minutes=2))
    assert collect_sorted_rows(
        compute_gauge_values(gauge_df, grid), "step_time", "value"
    ) == [
        (at(0), 1),
        (at(60), 1),
        (at(180), 2),
        (at(240), 2),
    ]


def test_legends_match_full_names_and_zero_fill_gaps_except_for_network(spark):
    samples_df = create_samples_df(
        make_metric_series(MEMORY_RSS, {600: 22}, instance="a"),
        make_metric_series(MEMORY_RSS, {600: 1000}, instance="ab"),
        make_metric_series(MEMORY_RSS, {600: 1000}, instance="a", name="web\n"),
        make_metric_series(NETWORK_SENT, {300: 0, 600: 900}, instance="a"),
    )
    legends_df = dashboard.graph_legends(
        samples_df, ContainerSelector("a|c", "we."), timedelta(minutes=10)
    )
    assert collect_sorted_rows(legends_df) == [
        (MEMORY_RSS, "web", 2.0, 22.0),
        (NETWORK_SENT, "web", 3.0, 3.0),
    ]


def test_alert_spans_hours_and_gaps_until_usage_drops(spark):
    rule = MemoryAlertRule(limit_bytes=100)
    memory_df = create_samples_df(
        make_metric_series(MEMORY_RSS, {0: 81, 59: 82, 60: 80, 3590: 99, 20000: 90})
    )
    alerts_df = rule.alerts(rule.hourly_runs(memory_df))
    assert collect_sorted_rows(alerts_df) == [
        ("name=web", at(3590), "web", at(20000), 99.0, True)
    ]


def test_archiving_upserts_by_bucket(spark, tmp_path):
    table = archive.archive_table(spark, str(tmp_path))
    archive.archive_samples(
        table, create_samples_df(make_metric_series("up", {0: 1, 300: 1}))
    )
    archive.archive_samples(
        table, create_samples_df(make_metric_series("up", {300: 1, 599: 0}))
    )
    assert collect_sorted_rows(
        table.read(), "bucket_start", "samples", "mean_value", "last_value"
    ) == [
        (at(0), 1, 1.0, 1.0),
        (at(300), 2, 0.5, 0.0),
    ]


def test_time_grid_requires_lookback_to_be_multiple_of_step():
    with pytest.raises(ValueError):
        TimeGrid(step=timedelta(minutes=2))


def test_container_selector_does_not_change_selected_series(spark):
    points = {second: float(second) for second in range(0, 600, 10)}
    metrics = CPU_SECONDS, MEMORY_RSS, NETWORK_SENT
    samples_df = create_samples_df(
        *(
            make_metric_series(m, points, name=name)
            for m in metrics
            for name in ("db", "db_2")
        )
    )
    for graph_query in (
        dashboard.cpu_percent,
        dashboard.memory_usage,
        dashboard.network_traffic,
    ):
        selected_rows = collect_sorted_rows(
            graph_query(samples_df, ContainerSelector(name="db"))
        )
        assert (
            selected_rows
            == collect_sorted_rows(graph_query(samples_df).filter("name = 'db'"))
            != []
        )


def test_consecutive_failed_scrapes_count_as_one_outage(spark):
    scrapes = make_metric_series(
        "up", {0: 0.0, 10: 1.0, 20: 0.0, 30: None, 9000: 0.0}, job="broker"
    )
    result_df = compute_service_availability(create_samples_df(scrapes, scrapes))
    columns = "job", "scrapes", "availability", "outages", "is_up"
    assert collect_sorted_rows(result_df, *columns) == [("broker", 4, 0.25, 2, False)]
