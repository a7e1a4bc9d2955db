"""Not-null and unique checks over DataFrames.

A check names a model (any DataFrame), a column and a kind. ``failures`` is
the number of NULL rows for ``not_null`` and the number of distinct non-NULL
values that occur more than once for ``unique``. Empty text is not NULL, and
values are compared exactly. All checks run in one aggregation that combines
map-side.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NOT_NULL = "not_null"
UNIQUE = "unique"
REPORT_COLUMNS = ["model", "column_name", "check", "failures", "passed"]


@dataclass(frozen=True)
class Check:
    model: str
    column: str
    kind: str


class DataCheckError(RuntimeError):
    """Raised when at least one data check fails."""


def failing_rows(df: DataFrame, column: str, kind: str) -> DataFrame:
    """The rows behind a check's failures: NULL rows for ``not_null``; each
    repeated value with its row count for ``unique``."""
    if kind == NOT_NULL:
        return df.where(F.col(column).isNull())
    if kind == UNIQUE:
        return (df.where(F.col(column).isNotNull()).groupBy(column)
                .agg(F.count("*").alias("rows")).where(F.col("rows") > 1))
    raise ValueError(f"unknown check {kind}")


def check_report(models: dict[str, DataFrame], checks: list[Check]) -> DataFrame:
    """One row per check: model, column_name, check, failures, passed.

    All checks run in one aggregation: every checked column contributes
    (model, column, value) rows, counted per value map-side. A column with a
    unique check keeps its values (as text, which keeps them distinct); a
    column with only a not-null check keeps just whether the value is NULL,
    so it adds two groups, not one per value.
    """
    wanted: dict[tuple[str, str], set[str]] = {}
    for c in checks:
        wanted.setdefault((c.model, c.column), set()).add(c.kind)
    cells = reduce(DataFrame.unionByName, [
        models[m].select(F.lit(m).alias("model"), F.lit(col).alias("column_name"),
                         (F.col(col).cast("string") if UNIQUE in kinds
                          else F.when(F.col(col).isNotNull(), F.lit(""))).alias("v"))
        for (m, col), kinds in wanted.items()])
    per_value = cells.groupBy("model", "column_name", "v").agg(F.count("*").alias("n"))
    totals = (per_value.groupBy("model", "column_name")
              .agg(F.coalesce(F.sum(F.when(F.col("v").isNull(), F.col("n"))), F.lit(0)).alias("nulls"),
                   F.count(F.when(F.col("v").isNotNull() & (F.col("n") > 1), 1)).alias("repeats")))
    kinds = [(m, col, k) for (m, col), ks in wanted.items() for k in sorted(ks)]
    requested = cells.sparkSession.createDataFrame(kinds, "model string, column_name string, check string")
    failures = F.when(F.col("check") == NOT_NULL, F.col("nulls")).otherwise(F.col("repeats")).cast("long")
    return (requested.join(totals, ["model", "column_name"], "left")
            .select("model", "column_name", "check", F.coalesce(failures, F.lit(0)).alias("failures"))
            .withColumn("passed", F.col("failures") == 0))


def assert_checks_pass(report: DataFrame, kept_in: str | None = None) -> None:
    """Raise ``DataCheckError`` listing the failed checks, if any, and the
    folder that keeps their rows."""
    failed = report.where(~F.col("passed")).select("model", "column_name", "check", "failures").collect()
    if failed:
        lines = ", ".join(f"{r.model}.{r.column_name} {r.check}: {r.failures}" for r in failed)
        raise DataCheckError(f"data checks failed: {lines}" + (f"; rows kept in {kept_in}" if kept_in else ""))


def store_failing_rows(models: dict[str, DataFrame], checks: list[Check], folder: str) -> None:
    """Write each check's failing rows to ``<folder>/<model>__<column>__<check>``;
    ``folder`` should be new for each run."""
    for c in checks:
        (failing_rows(models[c.model], c.column, c.kind).write.mode("errorifexists")
         .parquet(f"{folder.rstrip('/')}/{c.model}__{c.column}__{c.kind}"))
