"""Attribution of purchases to referring sites."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.analytics.audience import deduplicate_purchases
from footfall.functions.money import sum_or_zero
from footfall.functions.text import extract_host
from footfall.functions.time import WEEK, shift_time
from footfall.operators.joins import lookup
from footfall.operators.markov import BLOCK_STATES, solve_chain
from footfall.operators.ordered import (
    RunningAggregate,
    with_lag_or_lead,
    with_running_aggregates,
)
from footfall.schemas import CHECKOUT
from footfall.sources.scratch import materialize

DIRECT = "(direct)"


def touch_attribution(events: DataFrame, look_back: timedelta = WEEK) -> DataFrame:
    """Attribute purchases and revenue to referrers by first and last touch within `look_back`.

    Timestamp ties are broken by the smallest host. A purchase with no touches counts as direct.
    Each purchase is inserted into its user's touch timeline twice: at the start of the look-back
    window to find the next touch, and at the purchase time to find the previous one.
    """
    event_time = F.col("event_time")
    window_start = shift_time("event_time", -look_back)
    # `place` breaks timestamp ties so that both ends of the look-back window are inclusive.
    is_first, is_touch, is_last = (
        F.col("place") == position for position in (-1, 0, 1)
    )
    touches = (
        events.filter(F.col("referrer").contains("://"))
        .select(
            "user_id",
            event_time.alias("moment"),
            F.lit(0).alias("place"),
            extract_host().alias("host"),
        )
        .distinct()
    )
    purchases = (
        deduplicate_purchases(events)
        .select(
            "user_id", "event_time", "price", F.explode(F.lit([-1, 1])).alias("place")
        )
        .withColumn("moment", F.when(is_first, window_start).otherwise(event_time))
    )

    def find_nearest_touch(ahead: bool) -> RunningAggregate:
        sort_key = F.unix_micros("moment") * (1 if ahead else -1)
        touch = F.struct(sort_key.alias("distance"), "host", "moment")
        return RunningAggregate(F.min, F.when(F.col("host").isNotNull(), touch), ahead)

    def build_aggregates(model: str, condition: Column) -> list[Column]:
        return [
            F.count_if(condition).alias(f"{model}_purchases"),
            sum_or_zero(F.when(condition, F.col("price"))).alias(f"{model}_revenue"),
        ]

    timeline = with_running_aggregates(
        touches.unionByName(purchases, allowMissingColumns=True),
        ["user_id"],
        ["moment", "place"],
        {
            "next": find_nearest_touch(ahead=True),
            "previous": find_nearest_touch(ahead=False),
        },
    )
    nearest = F.when(is_first, F.col("next")).otherwise(F.col("previous"))
    host = F.when(
        nearest["moment"].between(window_start, event_time), nearest["host"]
    ).otherwise(DIRECT)
    return (
        timeline.filter(~is_touch)
        .groupBy(host.alias("host"))
        .agg(
            *build_aggregates("first_touch", is_first),
            *build_aggregates("last_touch", is_last),
        )
    )


def channel_transitions(events: DataFrame) -> DataFrame:
    """Count channel-to-channel transitions between each user's consecutive visits.

    A journey ends at the user's first checkout. Its last visit transitions to a null `target`, and
    `won` indicates whether the journey converted.
    """
    visits = events.groupBy("user_id", "session_id").agg(
        F.min("event_time").alias("started_at"),
        F.coalesce(F.min(extract_host()), F.lit(DIRECT)).alias("source"),
    )
    first_checkouts = (
        events.filter(F.col("event_type") == CHECKOUT)
        .groupBy("user_id")
        .agg(F.min("event_time").alias("checkout_at"))
    )
    journeys = materialize(
        lookup(visits, first_checkouts, ["user_id"], "left").filter(
            F.col("checkout_at").isNull()
            | (F.col("started_at") <= F.col("checkout_at"))
        )
    )
    order_by = ["started_at", "session_id"]
    is_conversion = F.col("target").isNull() & F.col("checkout_at").isNotNull()
    return (
        with_lag_or_lead(
            journeys, ["user_id"], order_by, {"target": "source"}, following=True
        )
        .groupBy("source", "target", is_conversion.alias("won"))
        .agg(F.count("*").alias("moves"))
    )


def removal_effects(events: DataFrame, block_channels: int = BLOCK_STATES) -> DataFrame:
    """Compute each channel's Markov removal effect: the share of conversions passing through it.

    In a chain fitted to complete journeys, a channel's expected visits and the conversion
    probability equal their observed averages. The probability of reaching a channel is then its
    average visits divided by its expected visits when starting from that channel. The chain is
    therefore solved once for all channels, instead of once per removed channel.
    """
    transitions = materialize(channel_transitions(events))
    total_conversions = transitions.filter("won").agg(F.sum("moves")).scalar()
    channel_conversions = F.col("moves") / F.col("own_visits") * F.col("win_chance")
    return solve_chain(transitions, block_channels).select(
        F.col("state").alias("channel"),
        F.col("moves").alias("visits"),
        (channel_conversions / total_conversions).alias("removal_effect"),
    )
