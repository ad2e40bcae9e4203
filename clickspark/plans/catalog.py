"""Registry of built-in jobs, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from clickspark.plans import (
    estimates,
    evaluation,
    exploration,
    features,
    incremental,
    ingest,
    model_checks,
    models,
    reports,
)

_JOB_MODULES = (
    ingest,
    reports,
    exploration,
    estimates,
    features,
    evaluation,
    models,
    model_checks,
    incremental,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in _JOB_MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
    and "data_dir" in inspect.signature(function).parameters
}
