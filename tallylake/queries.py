"""Registry of named queries. Each takes a Spark session and a data directory."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tallylake.analytics import queries as analytics
from tallylake.audit import queries as audit
from tallylake.jobs import queries as jobs
from tallylake.models import queries as models
from tallylake.report import queries as report
from tallylake.streaming import queries as streaming

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (jobs, report, audit, analytics, streaming, models)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
