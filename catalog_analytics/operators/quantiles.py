"""Quantiles per group.

``approx_quantiles`` uses Spark's mergeable quantile sketch, which combines
map-side and keeps a bounded summary per group. ``exact_quantile`` counts each
distinct value per group first (combined map-side, so hot groups shrink to
their distinct values), then runs a cumulative window over those counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Relative rank error of the sketch is 1 / accuracy: below one rank for groups of
# fewer than 1000 values (so exact there) and n / 1000 beyond, inside the n / 100 allowance.
DEFAULT_ACCURACY = 1000


def approx_quantiles(value: str, probabilities: list[float], accuracy: int = DEFAULT_ACCURACY) -> Column:
    """Array of approximate quantiles of ``value``: each is an input value whose
    rank is within ``n / accuracy`` of ``ceil(q * n)``; exact for small groups
    and monotone in ``q``."""
    return F.percentile_approx(value, F.array(*[F.lit(float(p)) for p in probabilities]), accuracy)


def exact_quantile(df: DataFrame, group: list[str], value: str, q: float, out: str) -> DataFrame:
    """The value at ascending rank ``max(1, ceil(q * n))`` of each group's ``n``
    non-NULL values; groups without values are absent."""
    counts = df.where(F.col(value).isNotNull()).groupBy(*group, value).agg(F.count("*").alias("_c"))
    return quantile_from_counts(counts, group, value, "_c", q, out)


def quantiles_from_counts(counts: DataFrame, group: list[str], value: str, count: str,
                          qs: list[float], outs: list[str]) -> DataFrame:
    """Exact quantiles of each group from ``(group, value, count)`` rows with
    one row per distinct value; one column per requested quantile."""
    parts = [quantile_from_counts(counts, group, value, count, q, o) for q, o in zip(qs, outs)]
    result = parts[0]
    for p in parts[1:]:
        result = result.join(p, [result[g].eqNullSafe(p[g]) for g in group]).select(
            *[result[g] for g in group], *[c for c in result.columns if c not in group], p[p.columns[-1]])
    return result


def quantile_from_counts(counts: DataFrame, group: list[str], value: str, count: str, q: float,
                         out: str) -> DataFrame:
    """The value at ascending rank ``max(1, ceil(q * n))`` from per-value counts."""
    counts = counts.withColumnRenamed(count, "_c") if count != "_c" else counts
    upto = Window.partitionBy(*group).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy(*group)
    ranked = (counts.withColumn("_cum", F.sum("_c").over(upto))
              .withColumn("_target", F.greatest(F.lit(1), F.ceil(F.sum("_c").over(whole) * F.lit(q)))))
    return (ranked.where((F.col("_cum") >= F.col("_target")) & (F.col("_cum") - F.col("_c") < F.col("_target")))
            .select(*group, F.col(value).alias(out)))
