"""The model build publishes a checked mart and keeps the last good mart
when a check fails."""

import pytest

from catalog_analytics.operators.quality import DataCheckError
from catalog_analytics.plans.build import MART_TABLE, build_set_review_price_mart, read_staged_prices
from catalog_analytics.sources.tables import table_path


def _raw(spark, root):
    return {n: spark.read.parquet(table_path(root, n)) for n in ["themes", "catalog_sets", "reviews", "price_records"]}


def test_failed_check_keeps_previous_mart(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.01"
    raw = _raw(spark, root)
    first = build_set_review_price_mart(spark, raw, scratch, "build_test")
    rows = first.count()
    assert rows == first.select("set_num").distinct().count()
    comment = [c.description for c in spark.catalog.listColumns(f"build_test.{MART_TABLE}") if c.name == "set_num"]
    assert comment and comment[0]
    dirty = dict(raw)
    # A repeated set number, made up for the test, breaks the unique check on staged sets.
    dirty["catalog_sets"] = raw["catalog_sets"].unionByName(raw["catalog_sets"].limit(1))
    with pytest.raises(DataCheckError):
        build_set_review_price_mart(spark, dirty, scratch, "build_test")
    assert spark.table(f"build_test.{MART_TABLE}").count() == rows
    staged = read_staged_prices(spark, "build_test")
    assert "price_month" not in staged.columns and len(staged.columns) == 41
    assert staged.count() == raw["price_records"].count()


def test_column_docs_report_missing_and_undocumented(spark, scratch):
    from catalog_analytics.plans.build import persist_docs
    spark.sql(f"CREATE DATABASE IF NOT EXISTS docs_test LOCATION '{scratch}/docs_test.db'")
    spark.createDataFrame([(1, "a")], "k long, v string").write.option("path", f"{scratch}/t") \
        .mode("overwrite").saveAsTable("docs_test.t")
    got = {r.column_name: (r.in_table, r.comment) for r in
           persist_docs(spark, "t", "A table.", {"k": "The key.", "gone": "Not a column."}, "docs_test").collect()}
    assert got == {"k": (True, "The key."), "v": (True, None), "gone": (False, None)}


def test_bucketed_staged_prices_dedupe_without_shuffle(spark, data_dir, scratch):
    from catalog_analytics.plans.build import store_staged_prices
    from catalog_analytics.plans.prices import dedupe_set_prices
    from catalog_analytics.plans.staging import stage_prices
    spark.sql(f"CREATE DATABASE IF NOT EXISTS bucket_test LOCATION '{scratch}/bucket_test.db'")
    raw = spark.read.parquet(table_path(f"{data_dir}/sf0.01", "price_records"))
    stored = store_staged_prices(spark, stage_prices(raw), f"{scratch}/sp", "bucket_test")
    plan = dedupe_set_prices(stored)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    assert dedupe_set_prices(stored).count() == dedupe_set_prices(stage_prices(raw)).count()


def test_month_filter_reads_one_partition(spark, data_dir, scratch):
    from pyspark.sql import functions as F

    from catalog_analytics.plans.build import PRICE_MONTH, store_staged_prices
    from catalog_analytics.plans.staging import stage_prices
    spark.sql(f"CREATE DATABASE IF NOT EXISTS month_test LOCATION '{scratch}/month_test.db'")
    raw = spark.read.parquet(table_path(f"{data_dir}/sf0.01", "price_records"))
    store_staged_prices(spark, stage_prices(raw), f"{scratch}/sp", "month_test")
    month = spark.table("month_test.stage_prices").where(F.col(PRICE_MONTH).isNotNull()) \
        .select(PRICE_MONTH).first()[0]
    one = spark.table("month_test.stage_prices").where(F.col(PRICE_MONTH) == F.lit(month))
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(price_month" in plan
    rows = one.select(F.input_file_name()).distinct()
    assert all(f"price_month={month}" in r[0] for r in rows.collect())
    # The scan itself opened no other partition's files.
    one.collect()
    scan = one._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numPartitions").value() == 1
    assert scan.metrics().apply("numFiles").value() == rows.count() >= 1
