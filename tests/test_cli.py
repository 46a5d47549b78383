"""End-to-end CLI tests, from event publishing to table maintenance."""

import json
import shutil
import subprocess
import sys

import pyarrow.parquet as pq
import pytest

from footfall.cli import main
from footfall.metrics.series import MEMORY_RSS
from footfall.schemas import PROFILE_CHANGE
from footfall.sources.dataset import read_table
from footfall.sources.stores import serving_table, user_table
from footfall.sources.table import Table
from tests.builders import (
    arrow_table,
    at,
    make_profile_change,
    collect_sorted_rows,
    create_samples_df,
    make_metric_series,
    create_serving_df,
)


@pytest.fixture
def run(spark, capsys, tmp_path, odd_dir):
    """Return a CLI runner that expands @name to a temp path and %name to a dataset table path."""

    def expand_path(arg):
        paths_by_prefix = {
            "@": f"{tmp_path}/{arg[1:]}",
            "%": f"{odd_dir}/{arg[1:]}.parquet",
        }
        return paths_by_prefix.get(arg[0], arg)

    def run_command(command_line, *extra_args):
        assert main([*map(expand_path, command_line.split()), *extra_args]) == 0
        return capsys.readouterr().out

    return run_command


def test_pipeline_end_to_end(spark, run, odd_dir):
    event_count = read_table(spark, odd_dir, "outbox_events").count()
    load_result = json.loads(
        run("load-users --input %user_signups --table @users --invalid @invalid")
    )
    store_args = "--topic @topic --users @users --lake @lake"
    for _ in range(2):
        run("publish --input %outbox_events --topic @topic")
        run(
            f"ingest {store_args} --serving @serving --checkpoint @progress --start earliest --once"
        )

    counts = json.loads(run("health --users @users --serving @serving"))
    assert (
        counts["users"] == load_result["inserted"]
        and 0 < counts["serving"] < 2 * event_count
    )
    assert (
        json.loads(run("compact-serving --table @serving"))["rows"] == counts["serving"]
    )
    assert json.loads(run("compact-lake --lake @lake"))["rows"] == 2 * event_count
    assert json.loads(run("expire --table @lake --keep 1")) == {"unneeded": []}
    assert json.loads(run(f"backfill {store_args}")) == {"inserted": 0}
    assert json.loads(run("repair-serving --table @serving --lake @lake")) == {
        "appended": 0
    }
    assert json.loads(run("fill-profiles --lake @lake --users @users")) == {
        "folders": 0
    }
    assert json.loads(run("rollup --lake @lake --table @summary"))["days"] > 0
    assert "page_view" in run("report event-summary --serving @serving")
    assert "page_view" in run("lake-summary --lake @lake")
    statement = "SELECT count(*) FROM lake_events"
    assert str(2 * event_count) in run("sql --lake @lake --users @users", statement)
    assert json.loads(run("retention --table @lake --days 1"))["removed"]
    assert (
        len(json.loads(run("erase --input %profile_changes --tables @users @serving")))
        == 2
    )


@pytest.mark.parametrize(
    "command",
    [
        "follow traffic --users @users --topic @topic --checkpoint @ck --start earliest --once",
        "follow unique-events --topic @topic --checkpoint @ck --start earliest --once",
        "follow-users --input @profile_changes --checkpoint @ck --once",
        "follow-alerts --input @metric_samples --checkpoint @ck --once",
        "archive-metrics --input @metric_samples",
        "load-serving --users @users --topic @topic",
        "quarantine --topic @topic",
    ],
)
def test_job_populates_output_table(spark, run, odd_dir, tmp_path, command):
    for name in ("topic_messages", "profile_changes", "metric_samples"):
        input_dir = tmp_path / name.removesuffix("_messages")
        input_dir.mkdir()
        shutil.copy(f"{odd_dir}/{name}.parquet", input_dir)
    user_table(spark, str(tmp_path / "users"))
    run(f"{command} --table @result")
    assert Table(spark, str(tmp_path / "result")).read().count() > 0


def test_imported_tables_support_time_travel(spark, run, odd_dir):
    def count_lake_rows(*time_travel_args):
        output = run(
            "sql --lake @lake --users %user_profiles",
            *time_travel_args,
            "SELECT count(*) FROM lake_events",
        )
        return int(output.splitlines()[3].strip("| "))

    for _ in range(2):
        run("import lake_events --input %lake_events --table @lake")
    store_args = "--users %user_profiles --lake @lake --serving @serving"
    run(
        f"ingest --topic %topic_messages {store_args} --checkpoint @ck --start earliest --once"
    )
    imported_count, ingested_count = (
        read_table(spark, odd_dir, n).count() for n in ("lake_events", "topic_messages")
    )
    assert [entry["version"] for entry in json.loads(run("history --table @lake"))] == [
        0,
        1,
        2,
    ]
    assert (count_lake_rows(), count_lake_rows("--version=1")) == (
        imported_count + ingested_count,
        imported_count,
    )
    assert 0 < count_lake_rows("--as-of=2026-03-10") < imported_count


def test_results_can_be_written_as_parquet(spark, run, odd_dir, tmp_path):
    run(f"plan report_funnel {odd_dir} --output @funnel")
    run("dashboard --input %metric_samples --container cache --output @legends")
    assert spark.read.parquet(str(tmp_path / "funnel")).count() == 3
    legends_df = spark.read.parquet(str(tmp_path / "legends"))
    assert {row.name for row in legends_df.collect()} == {"cache"}


def test_plan_results_match_for_live_tables_and_exports(run, odd_dir, tmp_path):
    for name in ("serving_events", "user_profiles"):
        run(f"import {name} --input %{name} --table @{name}")
    for plan in ("health_row_counts {}", "report_funnel {} --set steps=search,click"):
        output = run(f"plan {plan.format(tmp_path)}")
        assert output == run(f"plan {plan.format(odd_dir)}")
    assert "search" in output and "checkout" not in output
    run("follow-counts --store @serving_events --table @counts --checkpoint @ck --once")
    assert "page_view" in run("show --table @counts")


def test_report_filters_by_utc_date_range(spark, run, tmp_path):
    serving_df = create_serving_df(
        *({"event_time": t} for t in (at(-1), at(), at(-1, days=1), at(days=1)))
    )
    serving_table(spark, str(tmp_path / "serving")).append(serving_df)
    serving_df.write.parquet(str(tmp_path / "export.parquet"))
    date_args = "--first-day 2026-03-02 --last-day 2026-03-02"
    for source in ("@serving", "@export.parquet"):
        assert "|page_view |2 " in run(
            f"report event-counts --serving {source} {date_args}"
        )
        assert "|page_view |3 " in run(
            f"lake-summary --lake {source} --during 2026-03-02/"
        )


def test_ingest_writes_to_catalog_table(spark, run):
    store_args = "--users %user_profiles --lake catalog:shop.fed --serving @serving"
    run(
        f"ingest --topic %topic_messages {store_args} --checkpoint @ck --start earliest --once"
    )
    assert "page_view" in run("lake-summary --lake catalog:shop.fed")


def test_erase_fails_when_files_from_another_run_contain_user(run, tmp_path, request):
    run("import user_profiles --input %user_profiles --table @users")
    changes_path = tmp_path / "changes.parquet"
    pq.write_table(
        arrow_table(PROFILE_CHANGE, [make_profile_change(1, "ann", is_deleted=True)]),
        changes_path,
    )
    erase_args = [
        "-m",
        "footfall",
        "erase",
        "--input",
        changes_path,
        "--tables",
        tmp_path / "users",
    ]
    options = {"capture_output": True, "text": True, "timeout": 300}
    result = subprocess.run(
        [sys.executable, *erase_args], cwd=request.config.rootpath, **options
    )
    assert result.returncode == 1
    assert f"erase again:\n{tmp_path}/users/data/write=append" in result.stderr


def test_dashboard_supports_historical_end_time(spark, run, tmp_path):
    create_samples_df(
        make_metric_series(MEMORY_RSS, {0: 1.0, 60: 2.0, 120: 3.0})
    ).write.parquet(str(tmp_path / "in"))
    run("dashboard --input @in --panel lines --end 2026-03-02T00:01:30 --output @lines")
    lines_df = spark.read.parquet(str(tmp_path / "lines"))
    assert collect_sorted_rows(lines_df, "step_time", "value") == [
        (at(), 1.0),
        (at(60), 2.0),
    ]


def test_lists_plans_and_validates_parameters(run, capsys, odd_dir):
    assert "user_sessions(gap)\n    Each user's visits" in run("plans")
    for setting, expected_error in [
        ("pause=1h", "no parameter pause"),
        ("gap=1", "a duration ends"),
    ]:
        assert main(["plan", "user_sessions", odd_dir, "--set", setting]) == 1
        assert expected_error in capsys.readouterr().err


@pytest.mark.parametrize("panel", ["lines", "uptime", "pickers"])
def test_renders_each_dashboard_panel(run, panel):
    assert run(
        f"dashboard --input %metric_samples --panel {panel} --range 90m"
    ).startswith("+-")


def test_missing_table_reports_error_and_exits_nonzero(spark, capsys, tmp_path):
    assert main(["lake-summary", "--lake", str(tmp_path)]) == 1
    assert "there is no table at" in capsys.readouterr().err
