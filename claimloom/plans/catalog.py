"""Plan discovery and lookup by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from claimloom.plans import audits, jobs, models, raw, reports, streams

Plan = Callable[[SparkSession, str], DataFrame]


def get_plans() -> dict[str, Plan]:
    """Return all plans, keyed by function name."""
    return {
        name: function
        for module in (raw, jobs, audits, reports, models, streams)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
