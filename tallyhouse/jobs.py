"""All jobs that run on a warehouse or Parquet export, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tallyhouse.graph import jobs as graph
from tallyhouse.learning import jobs as learning
from tallyhouse.marts import jobs as marts
from tallyhouse.marts import orphan_jobs as orphans
from tallyhouse.models import jobs as staging
from tallyhouse.quality import jobs as quality
from tallyhouse.sources import jobs as sources
from tallyhouse.warehouse import jobs as warehouse

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in (
        sources,
        staging,
        quality,
        warehouse,
        orphans,
        marts,
        graph,
        learning,
    )
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}
