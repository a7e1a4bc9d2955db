"""Column helpers for splitting text, shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Words are runs of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
# Words are runs of ASCII letters and digits and of any non-ASCII character.
ALPHANUMERIC_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` evaluated once per row, however often
    ``body`` uses it (also inside nested lambdas)."""
    return F.transform(F.array(value), body)[0]


def words(text: Column, pattern: str = WORD) -> Column:
    """The words of a text in order; empty for NULL."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(pattern), F.lit(0))


def window_hashes(tokens: Column, width: int) -> Column:
    """64-bit hash of every run of ``width`` neighbouring array elements, in
    order; empty when there are fewer elements."""
    starts = F.when(F.size(tokens) >= width, F.sequence(F.lit(0), F.size(tokens) - width)) \
        .otherwise(F.array().cast("array<int>"))
    return F.transform(starts, lambda i: F.xxhash64(*[tokens[i + k] for k in range(width)]))
