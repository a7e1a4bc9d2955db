"""Restarted ingestion, table replacement, sampling and text parsing on built rows."""

import pytest
from pyspark.sql import functions as F

from catalog_analytics.functions.casts import text_to_bigint, text_to_double
from catalog_analytics.plans.resumable import BatchLog
from catalog_analytics.plans.reviews import REVIEW_COLUMNS, sample_reviews_per_set
from catalog_analytics.sources.snapshots import register_external


def test_restart_with_another_batch_count_is_refused(spark, scratch):
    BatchLog(spark, scratch, "reviews").fix_batches(8)
    BatchLog(spark, scratch, "reviews").fix_batches(8)
    with pytest.raises(ValueError, match="8 batches"):
        BatchLog(spark, scratch, "reviews").fix_batches(4)


def test_registered_table_moves_to_new_data(spark, scratch):
    for version in (1, 2):
        spark.range(version).write.parquet(f"{scratch}/v{version}")
        register_external(spark, "moved_rows", f"{scratch}/v{version}")
        assert spark.table("moved_rows").count() == version
    spark.sql("DROP TABLE moved_rows")


def test_numbers_with_a_line_break_are_no_numbers(spark):
    row = spark.createDataFrame([("88.00\n", "7\n", "88.00")], "a string, b string, c string").select(
        text_to_double("a"), text_to_bigint("b"), text_to_double("c")).first()
    assert tuple(row) == (None, None, 88.0)


def test_copies_of_a_review_are_drawn_on_their_own(spark):
    rows = spark.range(2000).select(F.concat(F.lit("s"), F.col("id")).alias("set_num"),
                                    F.explode(F.array(*map(F.lit, "AABC"))).alias("snippet"))
    reviews = rows.select(*[F.col(c) if c in rows.columns else F.lit(None).cast("string").alias(c) for c in REVIEW_COLUMNS])
    copies = sample_reviews_per_set(reviews).groupBy("set_num").agg(F.count_if(F.col("snippet") == "A").alias("n"))
    share = copies.agg(F.avg((F.col("n") == 1).cast("int"))).first()[0]
    assert 0.45 < share < 0.55
