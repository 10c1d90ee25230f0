"""Build the full orphan report and save it as marts for a dashboard."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from tallyhouse.marts import orphans
from tallyhouse.models.declarations import CRATES
from tallyhouse.operators.frames import run_concurrently
from tallyhouse.operators.scratch import TempParquet
from tallyhouse.registry import Registry


def save_orphan_report(registry: Registry) -> dict[str, DataFrame]:
    """Save each report section as a mart, scanning the download history once, and return the marts by name."""
    mart_builders = {
        "orphan_headline": partial(
            orphans.headline, crates=registry.table(CRATES), versions=registry.versions
        ),
        "monthly_valid_vs_orphan": orphans.monthly_valid_vs_orphan,
        "monthly_orphan_ids": orphans.monthly_orphan_ids,
        "monthly_orphan_summary": orphans.monthly_orphan_summary,
        "monthly_orphan_rate": orphans.monthly_orphan_rate,
        "orphan_rate_summary": orphans.orphan_rate_summary,
        "top_orphans": orphans.top_orphans,
        "yearly_orphan_comparison": orphans.yearly_orphan_comparison,
    }
    warehouse = registry.warehouse
    with TempParquet(
        orphans.compact_aggregates(
            orphans.flagged_months(registry.history, registry.versions)
        ),
        "months",
    ) as monthly_aggs:
        return run_concurrently(
            warehouse.spark,
            lambda name: warehouse.save_mart(
                name, mart_builders[name](monthly_aggs.rows)
            ),
            mart_builders,
        )
