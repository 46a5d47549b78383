"""Periodic health check that verifies the platform's tables are readable."""

import logging
from collections.abc import Callable, Sequence

from py4j.protocol import Py4JError
from pyspark.errors import PySparkException

from footfall.sources.table import TableError

log = logging.getLogger(__name__)


def check_tables(
    table_names: Sequence[str], count_rows: Callable[[str], int]
) -> dict[str, int]:
    """Return the row count of each table. Empty tables are considered healthy.

    All tables are checked before raising a TableError that lists every unreadable one.
    """
    counts, failures = {}, {}
    for name in table_names:
        try:
            counts[name] = count_rows(name)
        except (TableError, PySparkException, Py4JError) as error:
            log.error("%s is not readable: %s", name, error)
            failures[name] = error
    if failures:
        causes = ExceptionGroup("unreadable tables", list(failures.values()))
        raise TableError(f"cannot read {', '.join(failures)}") from causes
    return counts
