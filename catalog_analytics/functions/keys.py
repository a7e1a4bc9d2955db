"""Set-number keys."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def base_set_number(c) -> Column:
    """Everything before the first hyphen; the whole text when there is none.
    ``10312-1`` gives ``10312`` and ``fig-000001-2`` gives ``fig``."""
    c = F.col(c) if isinstance(c, str) else c
    return F.substring_index(c, "-", 1)
