"""Discovery of runnable jobs."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

_JOB_MODULES = (
    "plans.daily",
    "plans.backfill",
    "plans.inbox",
    "plans.cleansing",
    "plans.loading",
    "plans.merging",
    "plans.flags",
    "plans.cancellations",
    "plans.revenue",
    "plans.dashboard",
    "plans.conversion",
    "plans.customers",
    "plans.shipping",
    "plans.quality",
    "plans.publishing",
    "streaming.orders",
    "streaming.deliveries",
    "streaming.revenue",
)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the job-module functions whose parameters start with ``(spark, data_dir, out_dir)``, keyed by name."""
    return {
        name: member
        for module_name in _JOB_MODULES
        for name, member in vars(import_module(f"orderledger.{module_name}")).items()
        if inspect.isfunction(member)
        and list(inspect.signature(member).parameters)[:3]
        == ["spark", "data_dir", "out_dir"]
    }
