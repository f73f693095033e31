"""Discover the built-in queries. Each takes a SparkSession and an input directory and returns a DataFrame."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from govlake.learning import queries as estimates
from govlake.plans import queries as jobs
from govlake.reports import queries as reports
from govlake.streaming import queries as streams


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    return {
        name: function
        for module in (jobs, reports, streams, estimates)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
