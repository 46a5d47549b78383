"""Merge and upsert rows by key. Only the partitions affected by the incoming rows are rewritten.

The table's partition values must be determined by the merge keys.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.operators.joins import lookup
from footfall.sources.scratch import materialized
from footfall.sources.table import CommitMarker, Table


def merge(
    table: Table,
    updates_df: DataFrame,
    merge_fn: Callable[[DataFrame], DataFrame],
    marker: CommitMarker | None = None,
) -> None:
    """Rewrite the partitions affected by `updates_df`, applying `merge_fn` to their existing rows.

    `updates_df` is evaluated to find those partitions, unless the table is empty.
    """
    if table.has(marker):
        return
    parts = table.parts_touched_by(updates_df)
    table.replace(parts, merge_fn(table.read(parts)), "merge", marker)


def replace_keys(
    table: Table,
    changed_keys_df: DataFrame,
    updates_df: DataFrame,
    keys: Sequence[str],
    marker: CommitMarker | None = None,
) -> None:
    """Delete rows whose `keys` are in `changed_keys_df` (read twice) and insert `updates_df`."""

    def apply_updates(existing_df: DataFrame) -> DataFrame:
        unchanged_df = lookup(
            existing_df,
            changed_keys_df.select(*keys),
            keys,
            "left_anti",
            null_safe=True,
        )
        return (
            unchanged_df.union(updates_df.select(existing_df.columns))
            if table.current().parts
            else updates_df
        )

    merge(table, changed_keys_df, apply_updates, marker)


def read_rows_by_key(table: Table, keys_df: DataFrame, key: str) -> DataFrame:
    """Return the table rows whose `key` is in `keys_df`, which is read twice."""
    existing_df = table.read(table.parts_touched_by(keys_df))
    return lookup(existing_df, keys_df.select(key).distinct(), [key], "left_semi")


def upsert(table: Table, updates_df: DataFrame, keys: Sequence[str]) -> None:
    """Insert `updates_df`, which must be unique on `keys`, replacing any rows with the same keys."""
    if not table.current().parts:
        table.append(updates_df)
        return
    with materialized(updates_df) as materialized_df:
        replace_keys(table, materialized_df, materialized_df, keys)


def add_to_totals(
    table: Table, increments_df: DataFrame, keys: Sequence[str], marker: CommitMarker
) -> None:
    """Add the other columns of `rows` to the stored totals of their `keys`, once per `mark`."""

    def update_totals(existing_df: DataFrame) -> DataFrame:
        sum_aggs = [
            F.sum(name).alias(name) for name in existing_df.columns if name not in keys
        ]
        return existing_df.unionByName(increments_df).groupBy(*keys).agg(*sum_aggs)

    merge(table, increments_df, update_totals, marker)
