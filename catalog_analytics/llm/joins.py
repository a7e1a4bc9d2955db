"""Joining large tables with sides that are usually small."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.checkpoint import cut_lineage

#: Up to so many numbers a side is sent to all tasks, about 50 MB in memory.
BROADCAST_NUMBERS = 2_000_000


def counted(side: DataFrame, numbers: Column | None = None) -> DataFrame:
    """``side``, materialised and measured: marked for broadcast when it is small
    enough, so that the large table need not move, else left for a shuffle join.
    ``numbers`` is how many numbers a row holds, one if not given."""
    side = cut_lineage(side)
    total = side.agg(F.sum(numbers if numbers is not None else F.lit(1))).first()[0] or 0
    return F.broadcast(side) if total <= BROADCAST_NUMBERS else side
