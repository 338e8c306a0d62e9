"""Registry of built-in queries. Each takes a SparkSession and a directory of Parquet tables."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from shelflists.incremental import queries as incremental
from shelflists.jobs import queries as jobs
from shelflists.learning import queries as learning
from shelflists.notices import queries as notices
from shelflists.plans import queries as lists
from shelflists.reports import queries as reports
from shelflists.steps import filters, links, rankings, storage, values
from shelflists.streaming import queries as streaming


def _public_functions(*modules: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


QUERIES = _public_functions(
    lists, jobs, reports, notices, learning, incremental, streaming
)
STEPS = _public_functions(filters, links, rankings, values, storage)
