"""Ad hoc SQL queries over the platform's tables."""

import re
from collections.abc import Mapping

from pyspark.errors import ParseException
from pyspark.sql import DataFrame, SparkSession

# Matches nodes in a JSON query plan that run a shell command or call an arbitrary Java method.
_EXTERNAL_CODE_PATTERN = re.compile(
    r'"class":"[\w.]+\.(ScriptTransformation|\w*Reflect\w*)"'
)


def run_query(
    spark: SparkSession, statement: str, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Run a single read-only SQL statement that can reference `tables` by name.

    The statement is wrapped in a subquery, so the parser rejects DML, DDL and multiple statements
    before anything runs. Plans containing a script transformation or reflection call are also
    rejected. This guards against accidents; it is no substitute for access control. No temporary
    views are left in the session.
    """
    body = statement.strip().removesuffix(";").replace("{", "{{").replace("}", "}}")
    ctes = ", ".join(f"{name} AS (SELECT * FROM {{{name}}})" for name in tables)
    try:
        result = spark.sql(f"WITH {ctes} SELECT * FROM (\n{body}\n)", **tables)
    except ParseException as error:
        raise ValueError(
            f"not a single read-only query: {statement.strip()}"
        ) from error
    if match := _EXTERNAL_CODE_PATTERN.search(
        result._jdf.queryExecution().analyzed().toJSON()
    ):
        raise ValueError(
            f"a read-only query cannot use {match[1]}: {statement.strip()}"
        )
    return result
