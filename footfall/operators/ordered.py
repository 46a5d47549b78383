"""Skew-resistant window operations that split each key's rows across tasks.

A window partitioned by user sorts all events of a hot key on one core. These operators split the
sort order into slices, normally time buckets, and run the window per key and slice. State from
other slices is computed from one summary row per slice and passed in as a boundary row. The
results are exact as long as the slice number is non-decreasing in the sort order.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from footfall.functions.time import time_bucket

SLICE_SETTING = "spark.footfall.slice.seconds"
SLICE_SECONDS = 1800

_SLICE = "_slice"
_IS_BOUNDARY = "_guest"


def get_slice_duration() -> timedelta:
    """Return the configured slice duration. Lower it to spread a hot key over more tasks."""
    seconds = SparkSession.active().conf.get(SLICE_SETTING, str(SLICE_SECONDS))
    return timedelta(seconds=int(seconds))


def _slice_or_default(slices: Column | None, order_by: Sequence[str]) -> Column:
    return time_bucket(order_by[0], get_slice_duration()) if slices is None else slices


def _union_boundary_rows(sliced: DataFrame, boundary_rows: DataFrame) -> DataFrame:
    return sliced.withColumn(_IS_BOUNDARY, F.lit(False)).unionByName(
        boundary_rows.withColumn(_IS_BOUNDARY, F.lit(True)), allowMissingColumns=True
    )


def with_lag_or_lead(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    columns: Mapping[str, str],
    following: bool = False,
    slices: Column | None = None,
) -> DataFrame:
    """Add values from each key's previous row (lag), or from its next row (lead) if `following`.

    `columns` maps output names to source columns. `slices` gives each row's slice number; by
    default it buckets the first `order_by` column, which must then be a non-null timestamp.
    """
    sliced = df.withColumn(_SLICE, _slice_or_default(slices, order_by))
    boundary_agg, shift_row, shift_slice = (
        (F.min, F.lead, F.lag) if following else (F.max, F.lag, F.lead)
    )
    boundary_cols = dict.fromkeys([*order_by, *columns.values()])
    boundary_rows = (
        sliced.groupBy(*keys, _SLICE)
        .agg(boundary_agg(F.struct(*boundary_cols)).alias("_edge"))
        .withColumn(
            _SLICE, shift_slice(_SLICE).over(Window.partitionBy(*keys).orderBy(_SLICE))
        )
        .filter(F.col(_SLICE).isNotNull())
        .select(*keys, _SLICE, "_edge.*")
    )
    slice_window = Window.partitionBy(*keys, _SLICE).orderBy(*order_by)
    return (
        _union_boundary_rows(sliced, boundary_rows)
        .withColumns(
            {
                name: shift_row(source).over(slice_window)
                for name, source in columns.items()
            }
        )
        .filter(~F.col(_IS_BOUNDARY))
        .drop(_SLICE, _IS_BOUNDARY)
    )


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over all preceding rows, or all following rows if `ahead`.

    The current row is included if `inclusive`. `aggregate` must be able to merge its own partial
    results, as `F.sum`, `F.min` and `F.max` can.
    """

    aggregate: Callable[[Column | str], Column]
    value: Column
    ahead: bool = False
    inclusive: bool = True

    def sorting(self, columns: Sequence[str]) -> list[Column]:
        """Return the sort order in which this aggregate accumulates."""
        return [F.desc(name) if self.ahead else F.asc(name) for name in columns]


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    aggregates: Mapping[str, RunningAggregate],
    slices: Column | None = None,
) -> DataFrame:
    """Add running aggregates per key. Rows that tie on `order_by` accumulate in arbitrary order."""
    sliced = df.withColumns(
        {
            _SLICE: _slice_or_default(slices, order_by),
            **{name: spec.value for name, spec in aggregates.items()},
        }
    )

    def aggregate_prior_slices(name: str, spec: RunningAggregate) -> Column:
        key_window = Window.partitionBy(*keys).orderBy(*spec.sorting([_SLICE]))
        frame = key_window.rowsBetween(Window.unboundedPreceding, -1)
        return spec.aggregate(name).over(frame)

    def aggregate_within_slice(name: str, spec: RunningAggregate) -> Column:
        boundary_first = [F.desc(_IS_BOUNDARY), *spec.sorting(order_by)]
        slice_window = Window.partitionBy(*keys, _SLICE).orderBy(*boundary_first)
        frame = slice_window.rowsBetween(
            Window.unboundedPreceding, 0 if spec.inclusive else -1
        )
        return spec.aggregate(name).over(frame)

    boundary_rows = (
        sliced.groupBy(*keys, _SLICE)
        .agg(*[spec.aggregate(name).alias(name) for name, spec in aggregates.items()])
        .withColumns(
            {
                name: aggregate_prior_slices(name, spec)
                for name, spec in aggregates.items()
            }
        )
        .dropna(how="all", subset=list(aggregates))
    )
    return (
        _union_boundary_rows(sliced, boundary_rows)
        .withColumns(
            {
                name: aggregate_within_slice(name, spec)
                for name, spec in aggregates.items()
            }
        )
        .filter(~F.col(_IS_BOUNDARY))
        .drop(_SLICE, _IS_BOUNDARY)
    )


def as_of_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_time: Column,
    right_time: Column,
    value: Column,
    ahead: bool = False,
    strict: bool = False,
) -> DataFrame:
    """Add `matched` to `left`: the maximum `value` of the key's `right` rows up to `left_time`.

    With `ahead`, it is the minimum value at or after `left_time`. A `value` that sorts by
    `right_time` first therefore selects the nearest match. `strict` excludes exact time matches.
    Rows with no match, a null key or a null time get null. Both sides are merged in a single sort,
    so the cost does not grow with the number of candidate pairs. Left rows with the same key and
    time go to the same task, so deduplicate or aggregate them first.
    """
    right_sorts_first = ahead == strict
    probes = left.withColumns({"_time": left_time, "_tie": F.lit(0)})
    candidates = right.select(
        *keys,
        right_time.alias("_time"),
        F.lit(-1 if right_sorts_first else 1).alias("_tie"),
        value.alias("_value"),
    ).dropna(subset=[*keys, "_time"])
    merged = with_running_aggregates(
        probes.unionByName(candidates.distinct(), allowMissingColumns=True),
        keys,
        ["_time", "_tie"],
        {
            "matched": RunningAggregate(
                F.min if ahead else F.max, F.col("_value"), ahead
            )
        },
    )
    matched = F.when(left_time.isNotNull(), F.col("matched"))
    return merged.filter(F.col("_tie") == 0).select(
        *left.columns, matched.alias("matched")
    )
