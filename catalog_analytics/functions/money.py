"""Currency conversion and price ranges."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from .casts import round_half_away

# Euro exchange rates: one euro buys this much of each currency. Amounts are
# divided by the rate. The euro itself converts unchanged.
EUR_RATES = {"USD": 1.08, "GBP": 0.85, "PLN": 4.30, "CAD": 1.46}

# Sentinels that stand for a missing price when taking the row-wise maximum
# and minimum; a result equal to the sentinel becomes NULL.
NO_HIGH_PRICE = 0.0
NO_LOW_PRICE = 999999999.0


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_eur(amount, currency: str) -> Column:
    """Convert an amount in ``currency`` to euros, rounded to cents half away from
    zero. The currency is fixed when the plan is built; an unknown code returns
    the amount unchanged and unrounded."""
    amount = _col(amount)
    rate = EUR_RATES.get(currency)
    if rate is None:
        return amount
    return round_half_away(F.try_divide(amount, F.lit(rate)), 2)


def to_eur_by_code(amount, currency) -> Column:
    """Convert by a currency column: each known code by its rate, ``EUR`` by 1,
    rounded to cents; other codes (case-sensitive) give NULL."""
    amount, currency = _col(amount), _col(currency)
    rate = F.lit(None).cast("double")
    for code, r in EUR_RATES.items():
        rate = F.when(currency == code, F.lit(r)).otherwise(rate)
    rate = F.when(currency == "EUR", F.lit(1.0)).otherwise(rate)
    return round_half_away(F.try_divide(amount, rate), 2)


def highest_price(*cols) -> Column:
    """Row-wise maximum reading NULL as 0; a maximum of 0 becomes NULL."""
    g = F.greatest(*[F.coalesce(_col(c), F.lit(NO_HIGH_PRICE)) for c in cols])
    return F.nullif(g, F.lit(NO_HIGH_PRICE))


def lowest_price(*cols) -> Column:
    """Row-wise minimum reading NULL as 999999999; that sentinel becomes NULL."""
    g = F.least(*[F.coalesce(_col(c), F.lit(NO_LOW_PRICE)) for c in cols])
    return F.nullif(g, F.lit(NO_LOW_PRICE))
