"""Predefined jobs over a dataset directory. Each takes `(spark, data_dir)` and returns a DataFrame.

A plan only connects input tables to library functions. Plans that stream or persist data use a new
subdirectory of the session's shared directory, run to completion, and return the data they wrote.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from bandwatch.plans import alerting, history, logs, rules, sensors, streams

Plan = Callable[[SparkSession, str], DataFrame]


def discover_plans() -> dict[str, Plan]:
    """Return all plans (the public functions defined in this package's modules), keyed by name."""
    return {
        name: function
        for module in (alerting, streams, history, rules, logs, sensors)
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
