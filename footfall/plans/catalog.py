"""Registry of all plans, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from footfall.plans import (
    audits,
    behaviour,
    drills,
    ingest,
    maintenance,
    metrics,
    models,
    reports,
    streams,
)

Plan = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    ingest,
    drills,
    streams,
    maintenance,
    reports,
    behaviour,
    audits,
    metrics,
    models,
)

PLANS: dict[str, Plan] = {
    name: member
    for module in _MODULES
    for name, member in inspect.getmembers(module, inspect.isfunction)
    if member.__module__ == module.__name__ and not name.startswith("_")
}
