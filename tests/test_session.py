"""Check that jobs preserve the caller's Spark session configuration."""

from contextlib import ExitStack

from footfall.session import preferring

TIMESTAMP_TYPE_KEY = "spark.sql.parquet.outputTimestampType"


def test_config_is_restored_after_last_overlapping_context_exits(spark):
    first_stack = ExitStack()
    second_stack = ExitStack()
    for stack in (first_stack, second_stack):
        stack.enter_context(preferring(spark, {TIMESTAMP_TYPE_KEY: "TIMESTAMP_MILLIS"}))
    first_stack.close()
    assert spark.conf.get(TIMESTAMP_TYPE_KEY) == "TIMESTAMP_MILLIS"
    second_stack.close()
    assert spark.conf.get(TIMESTAMP_TYPE_KEY, None) is None


def test_explicit_session_config_is_not_overridden(spark, settings):
    settings({TIMESTAMP_TYPE_KEY: "INT96"})
    with preferring(spark, {TIMESTAMP_TYPE_KEY: "TIMESTAMP_MILLIS"}):
        assert spark.conf.get(TIMESTAMP_TYPE_KEY) == "INT96"
    assert spark.conf.get(TIMESTAMP_TYPE_KEY, None) == "INT96"
