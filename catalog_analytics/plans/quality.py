"""The project's data checks, raw-table profiling and orphan references."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.checkpoint import cut_lineage
from ..operators.quality import NOT_NULL, UNIQUE, Check, assert_checks_pass, check_report, store_failing_rows

# Models checked for not-null and uniqueness of their key.
KEYED_MODELS = [("stage_themes", "theme_id"), ("stage_colors", "color_id"), ("stage_parts", "part_num"),
                ("stage_sets", "set_num"), ("stage_inventories", "inventory_id"),
                ("set_review_price_mart", "set_num")]
# Models checked for a non-NULL column only.
NOT_NULL_MODELS = [("stage_part_relationships", "rel_type"), ("stage_inventory_parts", "inventory_id"),
                   ("stage_inventory_sets", "inventory_id"), ("stage_reviews", "set_num"),
                   ("stage_prices", "set_num"), ("dedupe_set_prices", "set_num"),
                   ("enrich_reviews", "set_num")]


def project_checks() -> list[Check]:
    checks: list[Check] = []
    for model, col in KEYED_MODELS:
        checks += [Check(model, col, NOT_NULL), Check(model, col, UNIQUE)]
    checks += [Check(model, col, NOT_NULL) for model, col in NOT_NULL_MODELS]
    return checks


def _value_pairs(name: str, df: DataFrame) -> DataFrame:
    """``(table_name, column_name, h)``: one row per cell, ``h`` a 64-bit hash
    of the value (NULL for NULL)."""
    pairs = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"),
                 F.when(F.col(c).isNotNull(), F.xxhash64(F.col(c))).alias("h"))
        for c in df.columns]))
    return df.select(pairs.alias("p")).select(F.lit(name).alias("table_name"), "p.*")


def profile_tables(tables: dict[str, DataFrame], rsd: float = 0.01) -> DataFrame:
    """Row count, NULL count and approximate distinct values of every column
    of every table, in one pass and one aggregation.

    Each cell becomes a ``(table, column, hash of value)`` row and a single
    grouped HyperLogLog++ sketch counts distinct hashes per column. One
    sketch per column in one wide aggregate would instead carry every
    register of every sketch in the aggregation buffer, which grows the
    generated code with the column count.
    """
    cells = reduce(DataFrame.unionByName, [_value_pairs(n, df) for n, df in tables.items()])
    return (cells.groupBy("table_name", "column_name")
            .agg(F.count("*").alias("row_count"),
                 F.count(F.when(F.col("h").isNull(), 1)).alias("null_count"),
                 F.approx_count_distinct("h", rsd).cast("double").alias("distinct_values")))


def profile_table(name: str, df: DataFrame, rsd: float = 0.01) -> DataFrame:
    return profile_tables({name: df}, rsd)


# References between raw tables: (table, column, target table, target column).
REFERENCES = [
    ("catalog_sets", "theme_id", "themes", "id"),
    ("themes", "parent_id", "themes", "id"),
    ("inventories", "set_num", "catalog_sets", "set_num"),
    ("inventory_parts", "inventory_id", "inventories", "id"),
    ("inventory_parts", "part_num", "parts", "part_num"),
    ("inventory_parts", "color_id", "colors", "id"),
    ("inventory_sets", "inventory_id", "inventories", "id"),
    ("inventory_sets", "set_num", "catalog_sets", "set_num"),
    ("part_relationships", "child_part_num", "parts", "part_num"),
    ("part_relationships", "parent_part_num", "parts", "part_num"),
    ("reviews", "set_num", "catalog_sets", "set_num"),
]


def orphan_reference_report(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per reference: rows and distinct values that point to no row
    of the target, and rows checked. All references are evaluated together:
    referring values are counted per (reference, value) map-side, then one
    join against the tagged target keys finds the orphans."""
    referring = reduce(DataFrame.unionByName, [
        tables[t].where(F.col(c).isNotNull())
        .groupBy(F.col(c).cast("string").alias("v"))
        .agg(F.count("*").alias("n"))
        .select(F.lit(f"{t}.{c}").alias("reference"), F.lit(f"{tt}.{tc}").alias("target"), "v", "n")
        for t, c, tt, tc in REFERENCES])
    targets = sorted({(tt, tc) for _, _, tt, tc in REFERENCES})
    known = reduce(DataFrame.unionByName, [
        tables[tt].select(F.lit(f"{tt}.{tc}").alias("target"), F.col(tc).cast("string").alias("v"))
        .where(F.col("v").isNotNull()).distinct()
        for tt, tc in targets]).withColumn("found", F.lit(True))
    return (referring.join(known, ["target", "v"], "left")
            .groupBy("reference", "target")
            .agg(F.coalesce(F.sum(F.when(F.col("found").isNull(), F.col("n"))), F.lit(0)).cast("long")
                 .alias("orphan_rows"),
                 F.count(F.when(F.col("found").isNull(), 1)).cast("long").alias("orphan_values"),
                 F.sum("n").cast("long").alias("checked_rows")))


def run_checks(models: dict[str, DataFrame], checks: list[Check], failures_folder: str | None = None,
               fail: bool = False) -> DataFrame:
    """Evaluate ``checks``; when some fail, write the report and each failed
    check's rows under ``failures_folder`` for inspection, and then raise
    ``DataCheckError`` if ``fail``. Returns the report."""
    report = check_report(models, checks)
    if failures_folder is None and not fail:
        return report
    report = cut_lineage(report)
    failed = {(r.model, r.column_name, r.check) for r in report.where(~F.col("passed")).collect()}
    if failures_folder is not None and failed:
        report.write.mode("append").parquet(f"{failures_folder.rstrip('/')}/report")
        store_failing_rows(models, [c for c in checks if (c.model, c.column, c.kind) in failed], failures_folder)
    if fail:
        assert_checks_pass(report, failures_folder)
    return report
