"""Parsed CLI options and access to the data sources they configure."""

import argparse
import json
from collections.abc import Callable
from functools import cached_property
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from footfall.session import build_session
from footfall.sources import database
from footfall.sources.catalog import CatalogLake
from footfall.sources.stores import ALL_TIME, TimeRange
from footfall.sources.table import Table
from footfall.sources.topic import FolderTopic, KafkaTopic, Topic


class Settings(argparse.Namespace):
    """CLI options exposed as attributes, with a lazily created Spark session."""

    @cached_property
    def spark(self) -> SparkSession:
        """The active Spark session, created if none exists."""
        return SparkSession.getActiveSession() or build_session(
            f"footfall-{self.command}"
        )

    def open(self, path: str) -> Table:
        """Open an existing table."""
        return Table(self.spark, path)

    def is_export(self, path: str) -> bool:
        """Return whether `path` is a plain Parquet export rather than a platform table."""
        return path.endswith(".parquet") and not self.open(path).exists()

    def catalog_lake(
        self, path: str, table_format: str = "parquet"
    ) -> CatalogLake | None:
        """Resolve `catalog:NAME` to a catalog table, or return None for a regular path."""
        table_name = path.removeprefix("catalog:")
        return (
            CatalogLake(self.spark, table_name, table_format)
            if table_name != path
            else None
        )

    def read(self, path: str, time_range: TimeRange = ALL_TIME) -> DataFrame:
        """Read the current rows of a table or export, optionally filtered by event time."""
        if lake := self.catalog_lake(path):
            return lake.read(time_range)
        if self.is_export(path):
            return self.spark.read.parquet(path).filter(time_range.holds())
        return time_range.read(self.open(path))

    def read_input(self) -> DataFrame:
        """Read the Parquet files at `--input`."""
        return self.spark.read.parquet(self.input)

    def open_topic(self) -> Topic:
        """Open a Kafka topic if `--servers` is set, otherwise a folder-backed topic."""
        options = dict(option.split("=", 1) for option in self.topic_option)
        if self.servers:
            return KafkaTopic(self.spark, self.servers, self.topic, options)
        return FolderTopic(self.spark, self.topic, options=options)

    def database_of(self, name: str) -> database.DatabaseTable | None:
        """Return the JDBC table for `--users` or `--serving`, or None if the option is a path."""
        if not getattr(self, name).startswith("jdbc:"):
            return None
        properties_path = getattr(self, f"{name}_properties")
        properties = (
            json.loads(Path(properties_path).read_text()) if properties_path else {}
        )
        table = getattr(self, f"{name}_table")
        max_connections = getattr(self, f"{name}_connections")
        return database.DatabaseTable(
            self.spark, getattr(self, name), table, properties, max_connections
        )

    def read_serving(self, time_range: TimeRange = ALL_TIME) -> DataFrame:
        """Read the current rows of the serving table, optionally filtered by event time."""
        if table := self.database_of("serving"):
            return database.read_serving_events(table).filter(time_range.holds())
        return self.read(self.serving, time_range)

    def read_users(self) -> DataFrame:
        """Read the current rows of the user table."""
        table = self.database_of("users")
        return database.read_users(table) if table else self.read(self.users)

    def user_reader(self) -> Callable[[], DataFrame]:
        """Return a callable that provides the current users for each micro-batch."""
        if not self.database_of("users"):
            return self.read_users
        # A JDBC DataFrame re-queries the database in every job; only its partition bounds are fixed.
        users = self.read_users()
        return lambda: users
