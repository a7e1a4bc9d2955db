"""Tied price rows, failing data checks, quarantined prices and tags in scripts.
All rows here are made up for the tests."""

import pytest
from pyspark.sql import functions as F

from catalog_analytics import jobs
from catalog_analytics.operators.quality import DataCheckError
from catalog_analytics.plans.prices import dedupe_set_prices
from catalog_analytics.plans.staging import stage_prices
from catalog_analytics.sources.tables import RAW_TABLES, PRICE_RECORD_SCHEMA, table_path


def _prices(spark, *rows):
    names = [c.split()[0] for c in PRICE_RECORD_SCHEMA.split(", ")]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], PRICE_RECORD_SCHEMA)


def test_tied_price_rows_give_one_row_whatever_columns_are_read(spark):
    same = {"setid": 1, "number": "10", "lastupdated": "2024-01-01T00:00:00Z", "us_retailprice": 5.0}
    staged = stage_prices(_prices(spark, {**same, "name": "A", "theme": "Zeta", "pieces": 9.0},
                                  {**same, "name": "B", "theme": "Alpha", "pieces": 1.0}))
    full = dedupe_set_prices(staged).first()
    assert (full.set_name, full.theme_name, full.n_pieces) == ("A", "Zeta", 9)
    for column in ["set_name", "theme_name", "n_pieces", "us_retail_price_usd", "de_date_last_available"]:
        assert dedupe_set_prices(staged, [column]).first()[column] == full[column]


def _copy_tables(spark, source, target, **changed):
    for name in RAW_TABLES:
        df = changed.get(name, spark.read.parquet(table_path(source, name)))
        df.write.parquet(table_path(target, name))


def test_failing_checks_stop_the_run_and_keep_their_rows(spark, data_dir, scratch):
    source = f"{data_dir}/sf0.001"
    colors = spark.read.parquet(table_path(source, "colors"))
    repeated = colors.unionByName(colors.orderBy("id").limit(1)).unionByName(
        colors.limit(2).withColumn("id", F.lit(None).cast("long")))
    _copy_tables(spark, source, scratch, colors=repeated)
    with pytest.raises(DataCheckError) as error:
        jobs.run_quality_checks(spark, scratch)
    folder = str(error.value).rsplit("rows kept in ", 1)[1]
    assert spark.read.parquet(f"{folder}/stage_colors__color_id__not_null").count() == 2
    assert spark.read.parquet(f"{folder}/stage_colors__color_id__unique").count() == 1
    assert spark.read.parquet(f"{folder}/report").where("not passed").count() == 2


def test_broken_price_rows_are_kept_apart_and_the_others_staged(spark, scratch):
    good = {"setid": 1, "number": "10", "lastupdated": "2024-01-01T00:00:00Z", "us_retailprice": 5.0}
    _prices(spark, good, {**good, "setid": 2, "number": " "}, {**good, "setid": 3}, {**good, "setid": 3}) \
        .write.parquet(table_path(scratch, "price_records"))
    got = jobs.validate_price_records(spark, scratch)
    assert sorted((r.setid, tuple(r.reasons)) for r in got.collect()) == [
        (2, ("missing_number",)), (3, ("repeated_row",)), (3, ("repeated_row",))]
    database = got.inputFiles()[0].split("/price-checks-")[1].split("/")[0]
    assert [r.brickset_set_id for r in spark.table(f"db_{database}.stage_prices").collect()] == [1]


def test_failed_write_keeps_stored_prices(spark, scratch):
    from catalog_analytics.plans.build import read_staged_prices, store_staged_prices
    spark.sql(f"CREATE DATABASE IF NOT EXISTS kept_test LOCATION '{scratch}/kept_test.db'")
    staged = stage_prices(_prices(spark, {"setid": 1, "number": "10"}))
    store_staged_prices(spark, staged, f"{scratch}/sp", "kept_test")
    with pytest.raises(Exception, match="made to fail"):
        store_staged_prices(spark, staged.withColumn("set_name", F.raise_error(F.lit("made to fail")).cast("string")),
                            f"{scratch}/sp", "kept_test")
    assert read_staged_prices(spark, "kept_test").count() == 1
    store_staged_prices(spark, staged.unionByName(staged), f"{scratch}/sp", "kept_test")
    assert read_staged_prices(spark, "kept_test").count() == 2
    assert spark.catalog.getTable("kept_test.stage_prices").description
    columns = spark.catalog.listColumns("kept_test.stage_prices")
    assert len(columns) == 42 and all(c.description for c in columns)
