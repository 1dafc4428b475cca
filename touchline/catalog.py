"""Registry of all jobs and queries, keyed by name."""

import inspect
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from touchline.plans import (
    audits,
    baselines,
    cleaning,
    end_to_end,
    extraction,
    features,
    forecasts,
    ingest,
    maintenance,
    merging,
    rank_model,
    streams,
    tables,
)

Jobs = dict[str, Callable[..., DataFrame]]

# Job modules, in pipeline order.
SECTIONS = (
    extraction,
    cleaning,
    ingest,
    maintenance,
    merging,
    audits,
    tables,
    features,
    forecasts,
    rank_model,
    baselines,
    streams,
    end_to_end,
)


def discover_jobs(modules: Sequence[ModuleType] = SECTIONS) -> Jobs:
    """Return the public `(spark, data_dir, ...)` functions defined in `modules`, keyed by name."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(member).parameters)[:2] == ["spark", "data_dir"]
    }
