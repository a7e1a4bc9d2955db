"""Publishing all models: forms, descriptions and rows, also after a rerun."""

import datetime as dt

import pytest

from catalog_analytics import jobs
from catalog_analytics.plans import build
from catalog_analytics.plans.publish import STAGED_VIEWS, publish_documented_models
from catalog_analytics.plans.staging import stage_prices
from catalog_analytics.sources.tables import RAW_TABLES, table_path


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_published_models_hold_the_rows_of_their_queries(spark, data_dir, scratch, folder):
    root, database = f"{data_dir}/{folder}", f"published_{folder.replace('.', '_')}"
    paths = {name: table_path(root, name) for name in RAW_TABLES}
    first = publish_documented_models(spark, paths, scratch, database).collect()
    again = publish_documented_models(spark, paths, scratch, database).collect()
    assert sorted(first) == sorted(again) and len(again) == 11
    for row in again:
        expected = getattr(jobs, row.model)(spark, root)
        stored = spark.table(f"{database}.{row.model}").drop(build.PRICE_MONTH)
        assert stored.dtypes == expected.dtypes
        assert row.stored_as == ("view" if row.model in STAGED_VIEWS else "table")
        assert row.description and row.described_columns == row.column_count == len(expected.columns)
        assert row.row_count == expected.count()
        assert stored.exceptAll(expected).isEmpty() and expected.exceptAll(stored).isEmpty(), row.model


def test_new_prices_replace_the_stored_table_in_one_update(spark, data_dir, scratch, monkeypatch):
    """A table that exists is never dropped or renamed, so a stop at any point
    leaves one that can be read."""
    spark.sql(f"CREATE DATABASE swap_test LOCATION '{scratch}/swap_test.db'")
    staged = stage_prices(spark.read.parquet(table_path(f"{data_dir}/sf0.01", "price_records")))
    total = build.store_staged_prices(spark, staged, f"{scratch}/sp", "swap_test").count()
    assert total == staged.count()
    statements = []
    run = spark.sql

    def recorded(text, *args, **kwargs):
        statements.append(text)
        assert run("SELECT count(*) AS n FROM swap_test.stage_prices").first().n in (total, late)
        return run(text, *args, **kwargs)

    recent = staged.where(staged.price_date >= dt.date(2024, 6, 1))
    late = recent.count()
    monkeypatch.setattr(spark, "sql", recorded)
    assert 0 < build.store_staged_prices(spark, recent, f"{scratch}/sp", "swap_test").count() == late < total
    assert sum("`stage_prices`" in text for text in statements if text.startswith("ALTER")) == 1
    assert not any(text.startswith("DROP TABLE `swap_test`.`stage_prices`") for text in statements)
