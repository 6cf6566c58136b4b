"""Registry of predefined queries, keyed by name."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from dailybars.plans import (
    analytics,
    audits,
    feeds,
    forecasts,
    maintenance,
    report_jobs,
    reports,
    steps,
    streams,
)

_MODULES = (
    reports,
    steps,
    analytics,
    audits,
    feeds,
    report_jobs,
    maintenance,
    forecasts,
    streams,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: query
    for module in _MODULES
    for name, query in vars(module).items()
    if not name.startswith("_")
    and getattr(query, "__module__", None) == module.__name__
}
