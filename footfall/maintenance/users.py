"""User table maintenance: signup inserts, change data capture and erasure of deleted accounts."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StringType, StructType

from footfall.maintenance.cleanup import expire_versions
from footfall.maintenance.merge import replace_keys
from footfall.operators.joins import lookup, prefilter_by_keys
from footfall.schemas import SIGNUP, USER_TEXT_LIMITS, struct_of
from footfall.sources.scratch import materialized
from footfall.sources.stores import key_buckets
from footfall.sources.table import CommitMarker, Table, TableError


def _signup_validation_errors() -> Column:
    """Return the comma-separated names of required signup columns that are null or too long."""
    errors = [
        F.when(F.col(name).isNull() | (F.length(name) > limit), name)
        for name, limit in USER_TEXT_LIMITS.items()
    ]
    return F.concat_ws(",", *errors)


def _deduplicate_by_user(
    df: DataFrame, order_col: str, first: bool = False
) -> DataFrame:
    """Keep each user's row with the highest `order_col`, or the lowest if `first` is set."""
    other_cols = [name for name in df.columns if name not in ("user_id", order_col)]
    selected_row = (F.min if first else F.max)(F.struct(order_col, *other_cols))
    return (
        df.groupBy("user_id").agg(selected_row.alias("row")).select("user_id", "row.*")
    )


def invalid_signup_table(spark: SparkSession, path: str) -> Table:
    """Get or create the table of rejected signups, with their validation errors in `faults`."""
    return Table.create(
        spark, path, StructType([*SIGNUP, *struct_of(faults=StringType())])
    )


def insert_new_users(
    users: Table,
    signups: DataFrame,
    quarantine: Table,
    loaded_at: datetime | None = None,
) -> DataFrame:
    """Insert the first valid signup of each user not yet in the table and return the new rows.

    A null `is_premium` defaults to false, and a null `signup_timestamp` to `loaded_at` (the current
    time if omitted). Invalid signups are appended to `quarantine` unless they are already there.
    """
    validated = signups.withColumn("faults", _signup_validation_errors())
    is_valid = F.col("faults") == ""
    quarantine.append(
        validated.filter(~is_valid).join(quarantine.read(), "signup_id", "left_anti")
    )
    load_time = F.current_timestamp() if loaded_at is None else F.lit(loaded_at)
    existing_ids = prefilter_by_keys(users.read().select("user_id"), signups, "user_id")
    new_users = (
        _deduplicate_by_user(
            validated.filter(is_valid).drop("faults"), "signup_id", first=True
        )
        .join(existing_ids, "user_id", "left_anti")
        .withColumn("signup_timestamp", F.coalesce("signup_timestamp", load_time))
        .fillna(False, ["is_premium"])
    )
    return users.read(users.append(new_users))


def _user_digest() -> Column:
    return F.unhex(F.sha2("user_id", 256))


def applied_changes_table(users: Table) -> Table:
    """Get or create the table of each changed user's `last_change_id`, under the user table's path.

    Users are identified only by a hash of their id, so entries can be retained after a user is
    deleted or erased.
    """
    schema = struct_of(user_digest=BinaryType(), last_change_id=LongType())
    buckets = key_buckets(users.spark, "user_digest")
    return Table.create(users.spark, f"{users.path}/applied_changes", schema, [buckets])


def apply_changes(
    users: Table, changes: DataFrame, marker: CommitMarker | None = None
) -> None:
    """Apply a change feed batch of upserts and deletes, using each user's highest change id.

    Only the buckets of changed users are rewritten. A change that is older than the last applied
    one is ignored, so it cannot restore a user who was deleted or erased.
    """
    applied_changes = applied_changes_table(users)
    if applied_changes.has(marker):
        return
    changes = changes.withColumn("user_digest", _user_digest())
    last_applied = applied_changes.read(applied_changes.parts_touched_by(changes))
    latest = _deduplicate_by_user(changes, "change_id")
    is_newer = F.col("last_change_id").isNull() | (
        F.col("change_id") > F.col("last_change_id")
    )
    with materialized(
        latest.join(last_applied, "user_digest", "left").filter(is_newer)
    ) as pending:
        replace_keys(
            users, pending, pending.filter(~F.col("is_deleted")), ["user_id"], marker
        )
        change_ids = pending.withColumn("last_change_id", F.col("change_id"))
        replace_keys(applied_changes, change_ids, change_ids, ["user_digest"], marker)


def with_last_change(users: Table) -> DataFrame:
    """Return the users with their `last_change_id`, which is null if no change was applied."""
    users_with_digest = users.read().withColumn("user_digest", _user_digest())
    last_applied = applied_changes_table(users).read()
    return users_with_digest.join(last_applied, "user_digest", "left").drop(
        "user_digest"
    )


def get_deleted_user_ids(changes: DataFrame) -> DataFrame:
    """Return the ids of users whose latest change is a delete."""
    latest = changes.groupBy("user_id").agg(
        F.max_by("is_deleted", "change_id").alias("is_deleted")
    )
    return latest.filter("is_deleted").select("user_id")


@dataclass(frozen=True)
class ErasureResult:
    """The result of erasing users from a table.

    `folders_to_purge` were written by earlier runs and still contain erased rows. No table version
    references them, but the erasure is not complete until they are deleted from storage.
    """

    rows_removed: int
    users_removed: int
    folders_to_purge: list[str]


def erase_users(table: Table, user_ids: DataFrame) -> ErasureResult:
    """Delete all rows for `user_ids`, which must be distinct, from a table and its history.

    Only folders that contain matching rows are rewritten. Every file still on disk is then scanned
    for remaining matches, whether or not a table version references it.
    """

    def filter_to_erased_users(df: DataFrame) -> DataFrame:
        return lookup(df, user_ids, ["user_id"], "left_semi")

    affected_parts = table.parts_holding(filter_to_erased_users(table.scan()))
    affected_df = table.read(affected_parts)
    row_count, user_count = (
        filter_to_erased_users(affected_df)
        .agg(F.count("*"), F.count_distinct("user_id"))
        .first()
    )
    if affected_parts:
        table.replace(
            affected_parts,
            lookup(affected_df, user_ids, ["user_id"], "left_anti"),
            "erase",
        )
    expire_versions(table, keep=1)

    remaining_parts = table.parts_holding(
        filter_to_erased_users(table.scan(table.parts_on_disk()))
    )
    if not set(remaining_parts).isdisjoint(table.current().parts):
        raise TableError(
            f"{table.path} got rows of erased users meanwhile; run the erasure again"
        )
    return ErasureResult(
        row_count,
        user_count,
        [folder.path for folder in table.folders_of(remaining_parts)],
    )
