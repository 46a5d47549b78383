"""Working copies of a dataset's tables, for plans that modify tables."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from footfall.sources.database import CONNECTIONS, DatabaseTable, embedded_database_url
from footfall.sources.dataset import read_messages_for_parsing, read_table, stream_table
from footfall.sources.scratch import scratch_folder
from footfall.sources.stores import STORES
from footfall.sources.table import Table
from footfall.streaming.ingest import Sink, lake_sink, serving_sink
from footfall.streaming.runner import StreamRun

# Fixed default load timestamp, so that plans that add it to rows are reproducible.
LOAD_TIME = datetime(2026, 4, 1, tzinfo=UTC)


class Workspace:
    """An input dataset and a new shared scratch directory for output."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self.folder = scratch_folder(spark, "plan")

    def path(self, name: str) -> str:
        """Return the path of `name` in the scratch directory."""
        return f"{self.folder}/{name}"

    def read(self, name: str) -> DataFrame:
        """Read a table from the dataset."""
        return read_table(self.spark, self.data_dir, name)

    def users(self) -> DataFrame:
        """Read the dataset's user profiles."""
        return self.read("user_profiles")

    def stream(self, name: str) -> DataFrame:
        """Read a table from the dataset as a streaming DataFrame."""
        return stream_table(self.spark, self.data_dir, name)

    def messages(self, stream: bool = False) -> DataFrame:
        """Read the dataset's topic messages, prepared for parsing."""
        return read_messages_for_parsing(self.spark, self.data_dir, stream)

    def run(self) -> StreamRun:
        """Return a run that processes all available data. Runs share the workspace's checkpoint."""
        return StreamRun(self.path("checkpoint"))

    def store(self, name: str) -> Table:
        """Return the named store in this workspace. It is initially empty."""
        return STORES[name](self.spark, self.path(name))

    def copy(self, name: str) -> Table:
        """Copy a dataset table into the workspace store of the same name and return the store."""
        table = self.store(name)
        table.append(self.read(name))
        return table

    def sinks(self) -> dict[str, Sink]:
        """Return ingestion sinks for the workspace's lake and serving stores."""
        return {
            "lake": lake_sink(self.store("lake_events")),
            "serving": serving_sink(self.store("serving_events")),
        }

    def database_table(self, name: str) -> DatabaseTable:
        """A table in the database that the settings `spark.footfall.database.*` describe.

        They are `url`, `user`, `password`, `driver` and `connections`. Without a URL, a local
        session gets a new embedded database.
        """

        def get_setting(key: str) -> str | None:
            return self.spark.conf.get(f"spark.footfall.database.{key}", None)

        properties = {
            key: get_setting(key)
            for key in ("user", "password", "driver")
            if get_setting(key)
        }
        url = get_setting("url") or embedded_database_url(self.spark, self.folder)
        num_connections = int(get_setting("connections") or CONNECTIONS)
        return DatabaseTable(self.spark, url, name, properties, num_connections)
