"""Safe casts from text and loose numbers.

Every cast here yields NULL instead of failing the job, and guards the text
with an explicit pattern first, so that Spark's lenient parsing (``'8d'`` read
as 8.0, ``'yes'`` read as true) never leaks through.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole number: optional sign and digits.
INTEGER_TEXT = r"^[+-]?[0-9]+\z"
# Decimal number: optional sign, digits with an optional fraction, optional exponent.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# Timestamp text 'YYYY-MM-DD HH:MM:SS' with an optional fraction of up to six digits.
TIMESTAMP_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def text_to_bigint(c) -> Column:
    """Signed digits to BIGINT; anything else (or overflow) to NULL."""
    c = _col(c)
    return F.when(c.rlike(INTEGER_TEXT), c.try_cast("bigint"))


def text_to_double(c) -> Column:
    """Decimal text to DOUBLE; junk such as ``'n/a'``, ``'8d'`` or ``'88,00'`` to NULL."""
    c = _col(c)
    return F.when(c.rlike(DECIMAL_TEXT), c.try_cast("double"))


def text_to_timestamp(c) -> Column:
    """``'YYYY-MM-DD HH:MM:SS[.ffffff]'`` read as an instant in the session time zone
    (the jobs pin it to UTC); anything else to NULL."""
    c = _col(c)
    return F.when(c.rlike(TIMESTAMP_TEXT), c.try_cast("timestamp"))


def round_half_away(c, places: int = 0) -> Column:
    """Round half away from zero.

    For two places the value is scaled by 100 and rounded to a whole number,
    which rounds the binary value itself rather than its shortest decimal
    spelling, so that 1.005 (stored as 1.00499...) gives 1.0.
    """
    c = _col(c)
    if places == 0:
        return F.round(c, 0)
    scale = float(10 ** places)
    return F.round(c * scale, 0) / scale


def double_to_bigint(c) -> Column:
    """Round a DOUBLE half away from zero and cast to BIGINT; NULL on overflow or NaN."""
    return round_half_away(_col(c)).try_cast("bigint")


def nonzero_flag(c) -> Column:
    """1/0 flag to BOOLEAN: true when non-zero, NULL stays NULL."""
    return _col(c) != 0


def iso_to_utc_date(c) -> Column:
    """ISO 8601 instant text (``Z`` or an offset) to the UTC calendar date.

    ``2024-01-31T23:30:00-02:00`` gives 2024-02-01. Malformed text gives NULL.
    The session time zone must be UTC, which the jobs enforce.
    """
    return F.to_date(_col(c).try_cast("timestamp"))


def parse_year_month(c) -> Column:
    """``'2023-06'`` or ``'2023-6'`` to the first day of that month; else NULL."""
    return F.to_date(F.try_to_timestamp(_col(c), F.lit("yyyy-M")))


def utc_text(c, with_fraction: bool = True) -> Column:
    """A timestamp as UTC text ``YYYY-MM-DD HH:MM:SS[.ffffff]`` (session zone UTC)."""
    fmt = "yyyy-MM-dd HH:mm:ss.SSSSSS" if with_fraction else "yyyy-MM-dd HH:mm:ss"
    return F.date_format(_col(c), fmt)
