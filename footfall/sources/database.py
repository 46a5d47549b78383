"""Parallel JDBC reads and writes for relational database tables."""

import math
import uuid
from collections.abc import Callable, Mapping
from contextlib import closing
from dataclasses import dataclass, field, replace
from itertools import pairwise
from typing import NamedTuple
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from footfall.operators.events import to_serving
from footfall.schemas import SERVING_EVENT, SERVING_REQUIRED, USER, USER_TEXT_LIMITS
from footfall.sources.files import Location

WRITE_BATCH_ROWS = 1000
CONNECTIONS = 8


class Dialect(NamedTuple):
    """Database-specific SQL templates for table renames and exact string comparison."""

    rename: str = "ALTER TABLE {} RENAME TO {}"
    exact_text: str | None = None


_DIALECTS = {
    "derby": Dialect("RENAME TABLE {} TO {}", "CAST({} AS VARCHAR(32672))"),
    "clickhouse": Dialect("RENAME TABLE {} TO {}", "{}"),
    "postgresql": Dialect(exact_text='({}) COLLATE "C"'),
}


def _text_literal(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


def embedded_database_url(spark: SparkSession, directory: str) -> str:
    """Return the JDBC URL of a temporary Derby database in `directory`, for runs without a server.

    The database is embedded in the driver JVM, so cluster executors cannot connect to it.
    """
    master = spark.sparkContext.master
    if master != "local" and not master.startswith("local["):
        raise RuntimeError(
            "an embedded database needs a local session; give a database URL"
        )
    Location(spark, directory).ensure_folder()
    path = urlparse(directory).path
    system_properties = spark._jvm.java.lang.System.getProperties()
    system_properties.putIfAbsent("derby.stream.error.file", f"{path}/derby.log")
    system_properties.putIfAbsent("derby.system.durability", "test")
    return f"jdbc:derby:{path}/database;create=true"


@dataclass(frozen=True)
class DatabaseTable:
    """A database table accessed over JDBC.

    `properties` are connection properties such as `user`, `password` and the `driver` class.
    `connections` limits the number of tasks that access the database concurrently.
    """

    spark: SparkSession
    url: str = field(repr=False)
    name: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = CONNECTIONS

    @property
    def dialect(self) -> Dialect:
        """The SQL dialect inferred from the JDBC URL."""
        return _DIALECTS.get(self.url.split(":")[1], Dialect())

    def ask(self, query: str) -> DataFrame:
        """Push a query down to the database and return its result."""
        return self.spark.read.jdbc(
            self.url, f"({query}) answer", properties=dict(self.properties)
        )

    def _connect(self):
        if driver_class := self.properties.get("driver"):
            jdbc = self.spark._jvm.org.apache.spark.sql.execution.datasources.jdbc
            jdbc.DriverRegistry.register(driver_class)
        properties = self.spark._jvm.java.util.Properties()
        properties.putAll(dict(self.properties))
        return closing(
            self.spark._jvm.java.sql.DriverManager.getConnection(self.url, properties)
        )

    def exists(self) -> bool:
        """Return whether the table exists in the database."""
        with self._connect() as connection:
            metadata = connection.getMetaData()
            name = self.name
            if metadata.storesUpperCaseIdentifiers():
                name = name.upper()
            elif metadata.storesLowerCaseIdentifiers():
                name = name.lower()
            schema, _, table = name.rpartition(".")
            return metadata.getTables(None, schema or None, table, None).next()

    def execute(self, statement: str) -> None:
        """Execute a SQL statement that returns no rows."""
        with self._connect() as connection:
            connection.createStatement().execute(statement)

    def count(self) -> int:
        """Return the row count, computed in the database."""
        return int(self.ask(f"SELECT COUNT(*) AS total FROM {self.name}").first()[0])

    def key_ranges(self, key: str) -> list[str]:
        """Return range predicates that partition the table evenly by a non-null key.

        Each row matches exactly one. The database selects and sorts the bounds using its collation.
        """
        stride = max(1, math.ceil(self.count() / self.connections))
        sorted_sql = f'SELECT "{key}" FROM {self.name} ORDER BY "{key}"'
        ranked_sql = (
            f'SELECT "{key}", ROW_NUMBER() OVER () AS place FROM ({sorted_sql}) ordered'
        )
        bound_rows = self.ask(
            f'SELECT place, CAST("{key}" AS VARCHAR(255)) AS bound FROM ({ranked_sql}) numbered'
            f" WHERE place > 1 AND MOD(place - 1, {stride}) = 0"
        ).collect()
        # Backslash escaping varies by database. Skipping a bound is safe: it merges two ranges.
        bounds = [
            _text_literal(value) for _, value in sorted(bound_rows) if "\\" not in value
        ]
        if not bounds:
            return ["1 = 1"]
        inner_ranges = [
            f'"{key}" >= {low} AND "{key}" < {high}' for low, high in pairwise(bounds)
        ]
        return [f'"{key}" < {bounds[0]}', *inner_ranges, f'"{key}" >= {bounds[-1]}']

    def read_by_key(self, key: str) -> DataFrame:
        """Read the full table in parallel, range-partitioned by a string column."""
        return self.spark.read.jdbc(
            self.url,
            self.name,
            predicates=self.key_ranges(key),
            properties=dict(self.properties),
        )

    def append(self, df: DataFrame, isolation_level: str = "NONE") -> None:
        """Insert rows in batches.

        Transactions are off by default because column stores lack them, so a retried task inserts
        duplicates. Set `isolation_level` to make each task's inserts atomic.
        """
        options = {"batchsize": WRITE_BATCH_ROWS, "isolationLevel": isolation_level}
        # Use repartition rather than coalesce to preserve upstream parallelism.
        writer = df.repartition(self.connections).write.options(**options)
        writer.jdbc(self.url, self.name, "append", dict(self.properties))


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the schema's columns and cast them from the database's types to the schema's."""
    return df.select([F.col(column.name).cast(column.dataType) for column in schema])


def _seed(
    table: DatabaseTable, create_fn: Callable[[DatabaseTable], None], df: DataFrame
) -> None:
    """Seed a missing table through a staging table, so readers never see a partial load."""
    if table.exists():
        return
    staging = replace(table, name=f"{table.name}_{uuid.uuid4().hex[:12]}")
    create_fn(staging)
    try:
        staging.append(df, "READ_COMMITTED")
        table.execute(
            table.dialect.rename.format(staging.name, table.name.rpartition(".")[2])
        )
    finally:
        if staging.exists():
            staging.execute(f"DROP TABLE {staging.name}")


def _create_users(table: DatabaseTable) -> None:
    columns = [f'"{name}" VARCHAR(32672) NOT NULL' for name in USER_TEXT_LIMITS]
    columns += ['"signup_timestamp" TIMESTAMP', '"is_premium" BOOLEAN']
    primary_key = '"user_id"'
    if table.url.startswith("jdbc:derby:"):
        # Derby ignores trailing spaces in comparisons, which would make distinct IDs collide.
        columns.append('id_length INT NOT NULL GENERATED ALWAYS AS (LENGTH("user_id"))')
        primary_key += ", id_length"
    table.execute(
        f"CREATE TABLE {table.name} ({', '.join(columns)}, PRIMARY KEY ({primary_key}))"
    )


def seed_users(table: DatabaseTable, users: DataFrame) -> None:
    """Create the user table and load `users` into it, unless it already exists."""
    _seed(table, _create_users, users.select(*USER.names))


def read_users(table: DatabaseTable) -> DataFrame:
    """Read the full user table."""
    return conform_to_schema(table.read_by_key("user_id"), USER)


def _create_serving(table: DatabaseTable) -> None:
    """Create the serving table if missing, with native column types and NOT NULL constraints."""
    required = (*SERVING_REQUIRED, "processed_at")
    columns = [
        StructField(c.name, c.dataType, c.name not in required) for c in SERVING_EVENT
    ]
    empty_df = table.spark.createDataFrame([], StructType(columns)).limit(0)
    empty_df.write.jdbc(table.url, table.name, "ignore", dict(table.properties))


def seed_serving_events(table: DatabaseTable, serving_events: DataFrame) -> None:
    """Create the serving table and load `serving_events` into it, unless it already exists."""
    _seed(table, _create_serving, serving_events.select(*SERVING_EVENT.names))


def append_serving_events(table: DatabaseTable, events: DataFrame) -> None:
    """Append the enriched events that are valid for serving, creating the table if missing."""
    _create_serving(table)
    table.append(to_serving(events))


def read_serving_events(table: DatabaseTable) -> DataFrame:
    """Read the full serving table in parallel, partitioned into equal-width event-time ranges.

    Bounds come from processing time, so client clock skew cannot distort them. The first and last
    ranges are unbounded, so earlier and later events are still included.
    """
    bounds_sql = f'SELECT MIN("processed_at") AS low, MAX("processed_at") AS high FROM {table.name}'
    low, high = table.ask(bounds_sql).selectExpr("string(low)", "string(high)").first()
    option_values = ("event_time", low, high, table.connections) if low else ()
    option_names = "partitionColumn", "lowerBound", "upperBound", "numPartitions"
    reader = table.spark.read.options(**dict(zip(option_names, option_values)))
    df = reader.jdbc(table.url, table.name, properties=dict(table.properties))
    return conform_to_schema(df, SERVING_EVENT)
