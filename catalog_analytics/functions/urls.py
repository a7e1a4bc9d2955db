"""URL parts."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def url_host(c) -> Column:
    """Lower-case host: the text after the first ``://`` up to ``/``, ``?``, ``#``
    or ``:``. NULL when the URL is NULL or has no ``://``."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c.contains("://"), F.lower(F.regexp_extract(c, r"://([^/?#:]*)", 1)))
