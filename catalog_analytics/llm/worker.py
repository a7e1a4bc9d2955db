"""What Python worker processes hold: objects that outlive a task, and batches of rows."""

from __future__ import annotations

import sys
from collections.abc import Callable
from types import ModuleType
from typing import TypeVar

from pyspark.sql import SparkSession

Kept = TypeVar("Kept")
ROWS_PER_BATCH = 1000


def keep(name: str, make: Callable[[], Kept]) -> Kept:
    """The object called ``name`` in this process, made on first use.

    Functions reach the workers by value and are rebuilt for every task, so
    they cannot hold what is costly to make again. A module can.
    """
    kept = sys.modules.setdefault("catalog_analytics_kept", ModuleType("catalog_analytics_kept"))
    if not hasattr(kept, name):
        setattr(kept, name, make())
    return getattr(kept, name)


def limit_batches(spark: SparkSession) -> None:
    """From here on, the session hands Python workers at most ``ROWS_PER_BATCH``
    rows at once. Batches are held in full on both sides, and with whole texts
    in them ten times as many rows take hundreds of megabytes of an executor."""
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(setting)) <= ROWS_PER_BATCH:
        spark.conf.set(setting, ROWS_PER_BATCH)
