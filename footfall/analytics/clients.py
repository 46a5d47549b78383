"""Traffic breakdown by browser and platform, parsed from each message's user agent."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.operators.events import parse_messages
from footfall.schemas import CHECKOUT

BROWSER_PATTERN = r"\A([^/]*)/"
VERSION_PATTERN = r"\A[^/]*/([0-9]*)"
# Exclude the "+"-prefixed URL that bots put in place of the platform.
PLATFORM_PATTERN = r"\A[^(]*\((?!\+)([^;)]*)[;)]"


def browser_usage(
    messages: DataFrame,
    browser: str = BROWSER_PATTERN,
    version: str = VERSION_PATTERN,
    platform: str = PLATFORM_PATTERN,
) -> DataFrame:
    """Report events, users, sessions and session conversion rate by browser, version and platform.

    `browser`, `version` and `platform` are regexes whose first capture group is extracted from the
    user agent; an empty or missing match yields null. Unparseable messages are excluded.
    """
    patterns = {"browser": browser, "major_version": version, "platform": platform}
    client_columns = [
        F.nullif(F.regexp_extract("user_agent", pattern, 1), F.lit("")).alias(name)
        for name, pattern in patterns.items()
    ]
    session_id = F.nullif(F.col("session_id"), F.lit(""))
    return (
        parse_messages(messages, ["user_agent", "user_id", "session_id", "event_type"])
        .filter(~F.col("unreadable"))
        .groupBy(*client_columns)
        .agg(
            F.count("*").alias("events"),
            F.count_distinct("user_id").alias("users"),
            F.count_distinct(session_id).alias("sessions"),
            F.count_distinct(F.when(F.col("event_type") == CHECKOUT, session_id)).alias(
                "converted"
            ),
        )
        .withColumn("conversion", F.try_divide("converted", "sessions"))
    )
