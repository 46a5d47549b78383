"""Commands that publish events and run streaming jobs."""

from datetime import timedelta

from footfall.cli.options import (
    LAKE_PATH_OR_CATALOG,
    INPUT,
    SERVING,
    TABLE,
    TOPIC,
    USERS,
    Commands,
    option,
    required_option,
    table_or_database_options,
)
from footfall.cli.settings import Settings
from footfall.maintenance.loads import quarantine_table
from footfall.operators.events import encode_events
from footfall.schemas import METRIC_SAMPLE, PROFILE_CHANGE
from footfall.sources import stores
from footfall.sources.files import Location
from footfall.sources.topic import stream_files
from footfall.streaming import (
    alerts,
    heavy_hitters,
    ingest,
    matching,
    per_user,
    progress,
    totals,
)
from footfall.streaming.runner import StreamRun

# Maps each job to its start function, output table factory and optional side table factory.
STREAMING_JOBS = {
    "sessions": (per_user.start_sessions, per_user.session_table),
    "funnel": (
        per_user.start_funnel_stages,
        per_user.funnel_table,
        per_user.funnel_evidence_table,
    ),
    "traffic": (totals.start_sliding_traffic, totals.traffic_table),
    "revenue": (
        totals.start_hourly_revenue,
        totals.revenue_table,
        totals.corrections_table,
    ),
    "unique-events": (
        matching.start_deduplication,
        matching.message_table,
        matching.message_table,
    ),
    "cart-matches": (matching.start_cart_matching, matching.match_table),
    "heavy-hitters": (heavy_hitters.start_counters, heavy_hitters.counter_table),
}

_RUN_OPTIONS = (
    required_option("--checkpoint", "shared folder in which progress is recorded")
    | option("--interval", "seconds between batches", type=float, default=60)
    | option("--once", "stop when nothing is left to read", action="store_true")
)
_START = option(
    "--start",
    "where a new checkpoint begins",
    choices=["latest", "earliest"],
    default="latest",
)

commands = Commands()


def _build_stream_run(given: Settings) -> StreamRun:
    return StreamRun(
        given.checkpoint, None if given.once else timedelta(seconds=given.interval)
    )


def _build_sinks(given: Settings) -> dict[str, ingest.Sink]:
    spark = given.spark
    if lake := given.catalog_lake(given.lake, given.lake_format):
        sinks = {"lake": ingest.catalog_sink(lake, f"{given.checkpoint}/lake_receipts")}
    else:
        sinks = {"lake": ingest.lake_sink(stores.lake_table(spark, given.lake))}
    if table := given.database_of("serving"):
        sinks["serving"] = ingest.database_sink(table, f"{given.checkpoint}/receipts")
    else:
        sinks["serving"] = ingest.serving_sink(
            stores.serving_table(spark, given.serving)
        )
    if given.quarantine:
        sinks["quarantine"] = ingest.quarantine_sink(
            quarantine_table(spark, given.quarantine)
        )
    return sinks


@commands.add("publish", INPUT, TOPIC)
def _publish(given: Settings) -> None:
    """Publish client events as JSON messages keyed by user."""
    given.open_topic().publish(encode_events(given.read_input()))


@commands.add(
    "ingest",
    TOPIC | USERS | LAKE_PATH_OR_CATALOG | SERVING | _RUN_OPTIONS | _START,
    option(
        "--lake-format", "format in which a catalog table is created", default="parquet"
    ),
    option(
        "--quarantine",
        "path of a table for the messages that the serving table refuses",
    ),
    option("--progress-log", "path of a table in which to log every batch"),
)
def _ingest(given: Settings) -> None:
    """Stream the topic, enriched with user profiles, into the lake and the serving table."""
    topic, monitor = given.open_topic(), None
    if given.progress_log:
        log_table = progress.progress_table(given.spark, given.progress_log)
        monitor = progress.progress_monitor(
            log_table, lambda: topic.offsets_due(given.checkpoint)
        )
    messages = topic.subscribe(given.checkpoint, given.start)
    query = ingest.start_ingest(
        messages,
        given.user_reader(),
        _build_sinks(given),
        _build_stream_run(given),
        monitor,
    )
    query.awaitTermination()


@commands.add(
    "follow",
    option("name", "what to keep current", choices=STREAMING_JOBS),
    TOPIC | TABLE | _RUN_OPTIONS | _START,
    table_or_database_options("users", "users", needed=False),
)
def _follow(given: Settings) -> None:
    """Stream the topic into a derived table, such as sessions, funnel stages or traffic."""
    start_query, *table_factories = STREAMING_JOBS[given.name]
    job_args = []
    if start_query is totals.start_sliding_traffic:
        if not given.users:
            raise ValueError("traffic per country needs --users")
        job_args.append(given.user_reader())
    paths = given.table, f"{given.table.rstrip('/')}_side"
    job_args += [
        factory(given.spark, path) for factory, path in zip(table_factories, paths)
    ]
    messages = given.open_topic().subscribe(given.checkpoint, given.start)
    start_query(messages, *job_args, _build_stream_run(given)).awaitTermination()


@commands.add(
    "follow-counts",
    required_option("--store", "path of an event table"),
    TABLE,
    _RUN_OPTIONS,
)
def _follow_counts(given: Settings) -> None:
    """Incrementally update event counts by type from the lake or serving table."""
    source_table = given.open(given.store)
    count_table = totals.event_count_table(given.spark, given.table)
    totals.start_store_counts(
        source_table, count_table, _build_stream_run(given)
    ).awaitTermination()


@commands.add("follow-users", INPUT, TABLE, _RUN_OPTIONS)
def _follow_users(given: Settings) -> None:
    """Stream a change feed from a folder and apply it to the user table."""
    changes = stream_files(Location(given.spark, given.input), PROFILE_CHANGE)
    table = stores.user_table(given.spark, given.table)
    per_user.start_change_feed(
        changes, table, _build_stream_run(given)
    ).awaitTermination()


@commands.add("follow-alerts", INPUT, TABLE, _RUN_OPTIONS)
def _follow_alerts(given: Settings) -> None:
    """Stream metric samples from a folder and update the memory alert table."""
    samples = stream_files(Location(given.spark, given.input), METRIC_SAMPLE)
    table = alerts.alert_table(given.spark, given.table)
    alerts.start_memory_alerts(
        samples, table, _build_stream_run(given)
    ).awaitTermination()
