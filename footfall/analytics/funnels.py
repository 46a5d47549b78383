"""Funnel analysis and conversion rates between event types."""

from collections.abc import Sequence
from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.money import sum_or_zero
from footfall.functions.text import non_empty, normalize_search_term
from footfall.functions.time import (
    DAY,
    HOUR,
    MINUTE,
    to_micros,
    micros_between,
    utc_day,
)
from footfall.operators.joins import lookup
from footfall.operators.ordered import (
    RunningAggregate,
    as_of_join,
    with_running_aggregates,
)
from footfall.schemas import ADD_TO_CART, CHECKOUT, FUNNEL_STEPS, SEARCH


def _is_event_type(event_type: str) -> Column:
    return F.col("event_type") == event_type


def steps_reached(events: DataFrame, steps: Sequence[str] = FUNNEL_STEPS) -> DataFrame:
    """Return one row per user and funnel `step` reached (1-based), with its `reached_at` time.

    A step is reached by the user's earliest event of its type strictly after the previous step.
    Each step joins distinct timestamps and takes the minimum, avoiding collecting events per user.
    """
    if not steps:
        raise ValueError("a funnel needs at least one step")
    step_dfs: list[DataFrame] = []
    for event_type in steps:
        candidates = (
            events.filter(_is_event_type(event_type))
            .select("user_id", "event_time")
            .dropna()
        )
        if step_dfs:
            candidates = lookup(
                candidates.distinct(), step_dfs[-1], ["user_id"]
            ).filter(F.col("event_time") > F.col("reached_at"))
        step_dfs.append(
            candidates.groupBy("user_id").agg(F.min("event_time").alias("reached_at"))
        )
    numbered_dfs = [
        df.withColumn("step", F.lit(step)) for step, df in enumerate(step_dfs, 1)
    ]
    return reduce(DataFrame.union, numbered_dfs)


def funnel(events: DataFrame, steps: Sequence[str] = FUNNEL_STEPS) -> DataFrame:
    """Count the users reaching each step, with step-to-step and overall conversion rates."""
    # Count `reached_at`, which the next step also needs, so both can reuse the same computation.
    times = [
        F.when(F.col("step") == step + 1, F.col("reached_at"))
        for step in range(len(steps))
    ]
    counts = F.array(*map(F.count, times))
    return (
        steps_reached(events, steps)
        .agg(counts.alias("counts"))
        .select("counts", F.posexplode("counts").alias("place", "users"))
        .select(
            (F.col("place") + 1).alias("step"),
            F.get(F.lit(list(steps)), "place").alias("event_type"),
            "users",
            F.try_divide("users", F.get("counts", F.col("place") - 1)).alias(
                "conversion"
            ),
            F.try_divide("users", F.get("counts", 0)).alias("overall"),
        )
    )


def funnel_by_segment(events: DataFrame, within: timedelta = HOUR) -> DataFrame:
    """Count the users who view, add to cart and check out, per country and device.

    `within` is the conversion window, measured from any view. The shortest journey through an
    add-to-cart event uses the last view before it and the first checkout after it, so only those
    two events need checking.
    """
    segment_columns = ["country", "device_type"]
    # On timestamp ties, later steps sort first so they do not count as following earlier steps.
    tiebreaker = (
        F.when(_is_event_type(CHECKOUT), 0)
        .when(_is_event_type(ADD_TO_CART), 1)
        .otherwise(2)
    )
    funnel_events = events.filter(F.col("event_type").isin(*FUNNEL_STEPS)).select(
        *segment_columns, "user_id", "event_time", tiebreaker.alias("tie")
    )
    is_checkout, is_cart, is_view = (F.col("tie") == position for position in range(3))
    journeys = with_running_aggregates(
        funnel_events.distinct(),
        [*segment_columns, "user_id"],
        ["event_time", "tie"],
        {
            "viewed_at": RunningAggregate(F.max, F.when(is_view, F.col("event_time"))),
            "bought_at": RunningAggregate(
                F.min, F.when(is_checkout, F.col("event_time")), ahead=True
            ),
        },
    )

    def is_in_window(end_column: str) -> Column:
        return is_cart & (micros_between("viewed_at", end_column) <= to_micros(within))

    stages = {
        "viewed": is_view,
        "carted": is_in_window("event_time"),
        "bought": is_in_window("bought_at"),
    }
    return (
        journeys.groupBy(*segment_columns, "user_id")
        .agg(
            *[F.bool_or(condition).alias(stage) for stage, condition in stages.items()]
        )
        .filter("viewed")
        .groupBy(*segment_columns)
        .agg(*[F.count_if(stage).alias(stage) for stage in stages])
        .withColumn("conversion", F.col("bought") / F.col("viewed"))
    )


def _with_followed_flag(
    df: DataFrame, target_events: DataFrame, within: timedelta
) -> DataFrame:
    """Add a `followed` flag: whether the user has a later target event in the `within` window."""
    ts = F.col("event_time")
    joined = as_of_join(
        df, target_events, ["user_id"], ts, ts, ts, ahead=True, strict=True
    )
    is_in_window = micros_between("event_time", "matched") <= to_micros(within)
    return joined.select(
        *df.columns, F.coalesce(is_in_window, F.lit(False)).alias("followed")
    )


def cart_abandonment(events: DataFrame, within: timedelta = DAY) -> DataFrame:
    """Report add-to-cart events with no checkout in the `within` window, per day and category."""
    carts = (
        events.filter(_is_event_type(ADD_TO_CART))
        .select("event_id", "user_id", "event_time", "item_category", "price")
        .distinct()
        .drop("event_id")
    )
    is_abandoned = ~F.col("followed")
    return (
        _with_followed_flag(carts, events.filter(_is_event_type(CHECKOUT)), within)
        .groupBy(utc_day("event_time").alias("cart_date"), "item_category")
        .agg(
            F.count("*").alias("carts"),
            F.count_if(is_abandoned).alias("abandoned"),
            (F.count_if(is_abandoned) / F.count("*")).alias("abandon_rate"),
            sum_or_zero(F.when(is_abandoned, F.col("price"))).alias("abandoned_value"),
        )
    )


def search_term_conversion(
    events: DataFrame, within: timedelta = 30 * MINUTE
) -> DataFrame:
    """Compute search-to-cart conversion per search term, with `within` as the conversion window."""
    searches = (
        events.filter(_is_event_type(SEARCH))
        .select(
            "event_id", "user_id", "event_time", normalize_search_term().alias("term")
        )
        .filter(non_empty("term"))
        .distinct()
        .drop("event_id")
    )
    return (
        _with_followed_flag(
            searches, events.filter(_is_event_type(ADD_TO_CART)), within
        )
        .groupBy("term")
        .agg(
            F.count("*").alias("searches"),
            F.count_distinct("user_id").alias("users"),
            F.count_if("followed").alias("converted"),
        )
        .withColumn("conversion", F.col("converted") / F.col("searches"))
    )
