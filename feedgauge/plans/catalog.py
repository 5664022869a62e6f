"""Registry of the predefined queries by name, used by the CLI and the tests."""

from __future__ import annotations

import importlib.util
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from feedgauge.plans import (
    dashboards,
    etl,
    experiment_checks,
    experiments,
    models,
    monitoring,
    reports,
    streams,
)
from feedgauge.plans.recipes import counting, joining, labelling, selecting, trends

Plan = Callable[[SparkSession, str], DataFrame]

_ANALYSIS_MODULES = (
    etl,
    reports,
    dashboards,
    monitoring,
    experiments,
    experiment_checks,
    models,
    streams,
)
_RECIPE_MODULES = (selecting, joining, counting, trends, labelling)

PLANS: dict[str, Plan] = {
    name: func
    for module in (*_ANALYSIS_MODULES, *_RECIPE_MODULES)
    for name, func in inspect.getmembers(module, inspect.isfunction)
    if func.__module__ == module.__name__ and not name.startswith("_")
}


def get_expected_sql(plan: Plan) -> str | None:
    """Return a query's DuckDB reference SQL, or None for estimates, random samples and models."""
    module_name = f"{plan.__module__}_sql"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(importlib.import_module(module_name), plan.__name__.upper(), None)
