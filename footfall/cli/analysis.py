"""Query and reporting commands that do not modify platform tables."""

import inspect
from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame

from footfall.analytics import adhoc, funnels, reports
from footfall.cli.options import (
    LAKE_PATH_OR_CATALOG,
    FIRST_DAY,
    INPUT,
    LAST_DAY,
    OUTPUT,
    SERVING,
    TABLE,
    USERS,
    Commands,
    duration,
    instant,
    option,
    table_or_database_options,
    time_range,
)
from footfall.cli.settings import Settings
from footfall.functions.time import utc_day
from footfall.maintenance.cleanup import get_parts_at_version
from footfall.maintenance.lake import as_of
from footfall.metrics import dashboard
from footfall.metrics.series import DASHBOARD_RANGE, ContainerSelector
from footfall.plans.catalog import PLANS, Plan
from footfall.sources.stores import TimeRange, filter_parts_by_days
from footfall.sources.topic import StartingOffsets

SERVING_REPORTS = {
    "event-summary": reports.event_summary,
    "event-counts": reports.event_counts,
    "geo-device": reports.geo_device,
    "premium-spend": reports.premium_spend,
    "time-series": reports.time_series,
    "funnel": funnels.funnel,
}

# Each panel function takes the samples, a container selector, the time range and its end time.
DASHBOARD_PANELS = {
    "legends": dashboard.graph_legends,
    "lines": dashboard.graph_lines,
    "uptime": lambda samples, selector, _, end: dashboard.uptime_table(
        samples, selector, end=end
    ),
    "pickers": lambda samples, *_, end: dashboard.get_filter_options(samples),
}

# Parsers for `--set` values, keyed by the plan parameter's type annotation.
_PARAMETER_TYPES = {
    str: str,
    StartingOffsets: str,
    int: int,
    float: float,
    timedelta: duration,
    TimeRange: time_range,
    datetime: instant,
    datetime | None: instant,
    date | None: date.fromisoformat,
    Sequence[str]: lambda text: text.split(","),
    Sequence[int]: lambda text: [int(item) for item in text.split(",")],
}

_DURING = option(
    "--during", "only event times from START up to END, as START/END", type=time_range
)
_RANGE = FIRST_DAY | LAST_DAY | _DURING
_AS_OF = option("--as-of", "see only rows processed by this time", type=instant)
_TIME_TRAVEL_OPTIONS = _AS_OF | option(
    "--version", "read this version of the lake", type=int
)

commands = Commands()


def _resolve_time_range(given: Settings) -> TimeRange:
    if given.during and (given.first_day or given.last_day):
        raise ValueError("give either --during or a range of days")
    return given.during or TimeRange.of_days(given.first_day, given.last_day)


def _read_lake(given: Settings) -> DataFrame:
    """Read the lake with `event_date` for the selected range, honoring `--version`/`--as-of`."""
    event_range = _resolve_time_range(given)
    if given.version is None and (
        given.catalog_lake(given.lake) or given.is_export(given.lake)
    ):
        events = given.read(given.lake, event_range).withColumn(
            "event_date", utc_day("event_time")
        )
    else:
        lake = given.open(given.lake)
        parts = (
            lake.current().parts
            if given.version is None
            else get_parts_at_version(lake, given.version)
        )
        scanned = lake.scan(filter_parts_by_days(parts, *event_range.days())).filter(
            event_range.holds()
        )
        events = scanned.drop("write", "type_key", "data_file", "row_in_file")
    return as_of(events, given.as_of) if given.as_of else events


def _get_parameter_types(plan: Plan) -> dict[str, object]:
    """Return the type of each plan parameter that can be overridden with `--set`."""
    return {
        name: parameter.annotation
        for name, parameter in inspect.signature(plan).parameters.items()
        if parameter.default is not parameter.empty
        and parameter.annotation in _PARAMETER_TYPES
    }


@commands.add(
    "report",
    option("name", "which report", choices=SERVING_REPORTS),
    SERVING | _RANGE | OUTPUT,
)
def _report(given: Settings) -> DataFrame:
    """Run a dashboard report on the serving table."""
    return SERVING_REPORTS[given.name](given.read_serving(_resolve_time_range(given)))


@commands.add(
    "lake-summary", LAKE_PATH_OR_CATALOG, _RANGE, _TIME_TRAVEL_OPTIONS, OUTPUT
)
def _lake_summary(given: Settings) -> DataFrame:
    """Summarize the lake by event type."""
    return reports.lake_summary(_read_lake(given))


@commands.add(
    "sql",
    option("statement", "one query"),
    LAKE_PATH_OR_CATALOG | _RANGE | _TIME_TRAVEL_OPTIONS | USERS | OUTPUT,
    table_or_database_options("serving", "serving_events", needed=False),
)
def _sql(given: Settings) -> DataFrame:
    """Run a read-only SQL query on lake_events, user_profiles and, optionally, serving_events."""
    tables = {"lake_events": _read_lake(given), "user_profiles": given.read_users()}
    if given.serving:
        tables["serving_events"] = given.read_serving(_resolve_time_range(given))
    return adhoc.run_query(given.spark, given.statement, tables)


@commands.add("show", TABLE, OUTPUT)
def _show(given: Settings) -> DataFrame:
    """Show or export the current rows of any table, including streaming output tables."""
    return given.read(given.table)


@commands.add(
    "dashboard",
    INPUT | OUTPUT,
    option(
        "--panel",
        "which part of the dashboard",
        choices=DASHBOARD_PANELS,
        default="legends",
    ),
    option("--host", "regular expression for the hosts", default=".*"),
    option("--container", "regular expression for the container names", default=".*"),
    option("--range", "time range, such as 6h", type=duration, default=DASHBOARD_RANGE),
    option("--end", "end of that range; by default the newest sample", type=instant),
)
def _dashboard(given: Settings) -> DataFrame:
    """Compute a container dashboard panel from metric samples."""
    selector = ContainerSelector(given.host, given.container)
    return DASHBOARD_PANELS[given.panel](
        given.read_input(), selector, given.range, end=given.end
    )


@commands.add("plans")
def _plans(given: Settings) -> str:
    """List the built-in plans with their parameters and descriptions."""
    return "\n".join(
        f"{name}({', '.join(_get_parameter_types(plan))})\n    {plan.__doc__.splitlines()[0]}"
        for name, plan in PLANS.items()
    )


@commands.add(
    "plan",
    option("name", "one of those that `plans` lists", choices=PLANS, metavar="name"),
    option("data_dir", "a warehouse folder, or a folder of exports"),
    option(
        "--set", "NAME=VALUE for a parameter of the plan", action="append", default=[]
    ),
    OUTPUT,
)
def _plan(given: Settings) -> DataFrame:
    """Run a built-in plan on a folder of tables."""
    plan, overrides = PLANS[given.name], {}
    parameter_types = _get_parameter_types(plan)
    for name, _, raw_value in (setting.partition("=") for setting in given.set):
        if name not in parameter_types:
            raise ValueError(f"{given.name} has no parameter {name}")
        overrides[name] = _PARAMETER_TYPES[parameter_types[name]](raw_value)
    return plan(given.spark, given.data_dir, **overrides)
