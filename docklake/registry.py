"""Registry of named queries: every public function in each package's ``queries`` module.

Each query takes a SparkSession and a data directory and returns a DataFrame.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from docklake.analytics import queries as analytics
from docklake.cleaning import queries as cleaning
from docklake.models import queries as models
from docklake.plans import queries as plans
from docklake.quality import queries as quality
from docklake.spatial import queries as spatial
from docklake.streaming import queries as streaming

Query = Callable[[SparkSession, str], DataFrame]


def named_queries() -> dict[str, Query]:
    """Return all queries keyed by name, in package order."""
    return {
        name: function
        for module in (plans, cleaning, quality, analytics, spatial, models, streaming)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
