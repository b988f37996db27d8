"""Registry of jobs, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tillwatch.plans import (
    backlog,
    estimates,
    ingest,
    live,
    models,
    monitoring,
    networks,
    quality,
    reports,
    tuning,
    upkeep,
)

MODULES = (
    live,
    backlog,
    upkeep,
    ingest,
    monitoring,
    reports,
    quality,
    tuning,
    networks,
    estimates,
    models,
)

# A job is any public function whose first two parameters are named `spark` and `data_dir`.
JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and not name.startswith("_")
    and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
}
