"""Registry of all queries that run on a directory of raw Parquet tables, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillbook.jobs import queries as jobs
from tillbook.models import queries as models
from tillbook.plans.payments import queries as payments
from tillbook.plans.sales import queries as sales
from tillbook.plans.users import queries as users
from tillbook.streaming import queries as streams

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: query
    for module in (sales, payments, users, jobs, streams, models)
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and not name.startswith("_")
}
