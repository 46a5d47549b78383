"""User profile history and point-in-time enrichment from a user snapshot and its CDC feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.operators.joins import lookup
from footfall.operators.ordered import (
    RunningAggregate,
    as_of_join,
    with_lag_or_lead,
    with_running_aggregates,
)
from footfall.schemas import PROFILE_COLUMNS, USER
from footfall.sources.scratch import materialize

_STATE_COLUMNS = tuple(name for name in USER.names if name != "user_id")
_CHANGE_BUCKET_BITS = 16


def profile_history(users: DataFrame, changes: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each user, with a `version` and validity period per state.

    Changes are applied in `change_id` order, and no-op changes are ignored. A delete closes the
    current version without opening a new one. Snapshot rows have a null `valid_from`.
    """
    state = F.struct(*_STATE_COLUMNS)
    change_states = changes.distinct().select(
        "user_id",
        "change_id",
        F.col("changed_at").alias("valid_from"),
        F.when(~F.col("is_deleted"), state).alias("state"),
    )
    states = change_states.unionByName(
        users.select("user_id", state.alias("state")), allowMissingColumns=True
    )
    # Snapshot rows have a null change id, so they sort first.
    bucket = F.coalesce(F.shiftright("change_id", _CHANGE_BUCKET_BITS), F.lit(-(2**62)))
    effective_states = materialize(
        with_lag_or_lead(
            states, ["user_id"], ["change_id"], {"before": "state"}, slices=bucket
        )
        .filter(~F.col("state").eqNullSafe(F.col("before")))
        .drop("before")
    )
    user_exists = F.col("state").isNotNull()
    aggregates = {
        "version": RunningAggregate(F.sum, user_exists.cast("long")),
        "next": RunningAggregate(
            F.min, F.struct("change_id", "valid_from"), ahead=True, inclusive=False
        ),
    }
    return (
        with_running_aggregates(
            effective_states, ["user_id"], ["change_id"], aggregates, bucket
        )
        .filter(user_exists)
        .select(
            "user_id",
            "state.*",
            F.col("version").cast("int"),
            "valid_from",
            F.col("next.valid_from").alias("valid_to"),
            F.col("next").isNull().alias("is_current"),
        )
    )


def enrich_as_of(events: DataFrame, users: DataFrame, changes: DataFrame) -> DataFrame:
    """Enrich events with the user's profile as of event time, so that backfills are reproducible.

    Uses the change with the highest id at or before the event time and adds its `change_id`. Falls
    back to the snapshot profile if there is no such change. `events` is scanned multiple times.
    """
    profile_after = F.when(~F.col("is_deleted"), F.struct(*PROFILE_COLUMNS))
    change = F.struct("change_id", profile_after.alias("to"))
    join_keys = ["user_id", "event_time"]
    changed_users = changes.select("user_id").distinct()
    event_keys = lookup(
        events.select(join_keys).dropna(), changed_users, ["user_id"], "left_semi"
    )
    matched_changes = as_of_join(
        event_keys.distinct(),
        changes,
        ["user_id"],
        F.col("event_time"),
        F.col("changed_at"),
        change,
    )
    with_changes = lookup(events, matched_changes.dropna(), join_keys, "left")
    is_unchanged = F.col("matched").isNull()
    profile_exprs = [
        F.when(is_unchanged, F.col(name))
        .otherwise(F.col(f"matched.to.{name}"))
        .alias(name)
        for name in PROFILE_COLUMNS
    ]
    joined = lookup(
        with_changes, users.select("user_id", *PROFILE_COLUMNS), ["user_id"], "left"
    )
    return joined.select(*events.columns, "matched.change_id", *profile_exprs)
