"""Picking one row per key and the first rows per group.

``first_per_key`` is an arg-min written as an aggregate: the sort keys and the
whole row are packed into one struct and the minimum struct is kept. Unlike a
``row_number`` window, the aggregate combines map-side, so a key that holds a
third of all rows still sends at most one row per map task to the shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


@dataclass(frozen=True)
class SortKey:
    """One ordering term: ascending or descending, NULLs first or last."""

    column: str
    ascending: bool = True
    nulls_first: bool = True


def asc(column: str, nulls_first: bool = True) -> SortKey:
    return SortKey(column, True, nulls_first)


def desc(column: str, nulls_first: bool = False) -> SortKey:
    return SortKey(column, False, nulls_first)


def _comparable(df: DataFrame, key: SortKey) -> list[Column]:
    """Columns whose ascending order equals the requested order of ``key``."""
    c = F.col(key.column)
    # The flag sorts NULLs to the requested end: false < true.
    flag = c.isNotNull() if key.nulls_first else c.isNull()
    if key.ascending:
        return [flag, c]
    dtype = df.schema[key.column].dataType
    if isinstance(dtype, T.DateType):
        value = -F.unix_date(c)
    elif isinstance(dtype, T.TimestampType):
        value = -F.unix_micros(c)
    elif isinstance(dtype, T.BooleanType):
        value = ~c
    elif isinstance(dtype, T.NumericType):
        value = -c
    else:
        raise TypeError(f"descending order on {dtype} is not supported: {key.column}")
    return [flag, value]


def first_per_key(df: DataFrame, keys: list[str], order: list[SortKey]) -> DataFrame:
    """One row per ``keys``: the first row under ``order``.

    Rows still tied after ``order`` are resolved by the remaining columns, so
    the result is deterministic. Output columns and their order equal the input's.
    """
    cols = df.columns
    payload = [c for c in cols if c not in keys]
    terms = [t for k in order for t in _comparable(df, k)]
    packed = F.struct(*[t.alias(f"_o{i}") for i, t in enumerate(terms)],
                      F.struct(*payload).alias("_row"))
    best = df.groupBy(*keys).agg(F.min(packed).alias("_best"))
    return best.select(*keys, *[F.col("_best._row").getField(c).alias(c) for c in payload]).select(*cols)


def top_n_per_group(df: DataFrame, group: list[str], order: list[Column], n: int,
                    rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows of each group under ``order``, numbered from 1.

    A ``row_number() <= n`` filter lets Spark insert a partial group limit
    before the shuffle, so each map task forwards at most ``n`` rows per group.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return (df.withColumn(rank_col, F.row_number().over(w))
            .where(F.col(rank_col) <= n))


def rank_within_groups(df: DataFrame, group: list[str], value: str, rank_col: str = "rank",
                       size_col: str = "group_size", slices: int = 64) -> DataFrame:
    """Competition rank of ``value`` (ascending, NULL values excluded by the
    caller) within each group, plus the group's size, without sending a
    whole group to one task.

    Each group is cut into up to ``slices`` value ranges at approximate
    quantile boundaries. A row's slice is the number of boundaries below its
    value, so equal values always share a slice. Rows are ranked inside their
    (group, slice) partition, and the rank is offset by the rows of the
    group's lower slices. The result is exact; only the balance of the slices
    depends on the sketch. Grouping keys are compared NULL-safely.
    """
    probs = [i / slices for i in range(1, slices)]
    renamed = [f"_g{i}" for i in range(len(group))]
    bounds = (df.groupBy(*[F.col(g).alias(r) for g, r in zip(group, renamed)])
              .agg(F.percentile_approx(value, F.array(*[F.lit(p) for p in probs]), 1000).alias("_bounds")))
    on_group = [F.col(g).eqNullSafe(F.col(r)) for g, r in zip(group, renamed)]
    sliced = (df.join(bounds, on_group)
              .withColumn("_slice", F.size(F.filter("_bounds", lambda b: b < F.col(value))))
              .drop("_bounds", *renamed))
    counts = sliced.groupBy(*[F.col(g).alias(r) for g, r in zip(group, renamed)], "_slice") \
        .agg(F.count("*").alias("_n"))
    below = Window.partitionBy(*renamed).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*renamed)
    offsets = (counts.withColumn("_offset", F.coalesce(F.sum("_n").over(below), F.lit(0)))
               .withColumn(size_col, F.sum("_n").over(whole))
               .select(*renamed, F.col("_slice").alias("_oslice"), "_offset", size_col))
    local = Window.partitionBy(*group, "_slice").orderBy(value)
    ranked = sliced.withColumn("_local", F.rank().over(local))
    return (ranked.join(offsets, on_group + [F.col("_slice") == F.col("_oslice")])
            .select(*df.columns, (F.col("_offset") + F.col("_local")).cast("int").alias(rank_col), size_col))
