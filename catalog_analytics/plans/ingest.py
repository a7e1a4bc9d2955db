"""Ingestion jobs: land raw tables from catalog exports, price workbooks and
captured review-service and product-page responses.

Each job writes Parquet snapshots under a lake folder and registers them by
table name. Review and page ingestion select the responses of the wanted
keys with a semi-join against the catalog, pick one response per key with a
map-side-combined arg-min, and never bring keys or bodies to the driver.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ..functions.casts import utc_text
from ..functions.keys import base_set_number
from ..functions.responses import OK
from ..sources.csv_exports import read_csv_export, read_undeclared_export
from ..sources.snapshots import (append_snapshot, current_location, load_instant, new_version, register_external,
                                 stamp, write_snapshot)
from ..sources.tables import CATALOG_SCHEMAS, CATALOG_TABLES, PRICE_RECORD_SCHEMA
from ..sources.workbooks import read_workbooks
from .fetches import (MAX_ATTEMPTS, REVIEW_ENTRY_FIELDS, parse_pages, pending_review_retries, review_entries,
                      with_review_outcome)
from .prices import split_price_records
from .staging import stage_prices

DEFAULT_REVIEW_YEARS = list(range(1949, 2025))
DEFAULT_OFFER_YEARS = [2023]
REVIEW_TABLE_COLUMNS = ["set_num", *REVIEW_ENTRY_FIELDS, "fetched_at"]
OFFER_COLUMNS = ["original_set_num", "set_num", "rating", "price", "currency", "fetched_at", "error_reason"]


def _path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}"


# Catalog exports ---------------------------------------------------------------

def ingest_catalog(spark: SparkSession, source: str, lake: str, tables: list[str] | None = None,
                   database: str | None = None, at: dt.datetime | None = None) -> DataFrame:
    """Land ``<source>/<table>.csv.gz`` for each table as a typed, stamped
    Parquet snapshot ``<lake>/<table>`` and register it. One load instant is
    stamped on every row of the run. A missing file fails the job. Returns
    one row per table: ``table_name, row_count, column_count``."""
    tables = tables or CATALOG_TABLES
    at = at or load_instant()
    reports = []
    for table in tables:
        landed = stamp(read_csv_export(spark, _path(source, f"{table}.csv.gz"), CATALOG_SCHEMAS[table]),
                       "inserted_at", at)
        target = write_snapshot(landed, _path(lake, table))
        register_external(spark, table, target, database)
        stored = spark.read.parquet(target)
        reports.append(stored.agg(F.count("*").alias("row_count"))
                       .select(F.lit(table).alias("table_name"), "row_count",
                               F.lit(len(stored.columns)).cast("int").alias("column_count")))
    return reduce(DataFrame.unionByName, reports)


def convert_exports(spark: SparkSession, source: str, lake: str, names: list[str],
                    at: dt.datetime | None = None) -> DataFrame:
    """Land ``<source>/<name>.csv`` for each name, whose columns nobody declared,
    as a typed, stamped Parquet snapshot ``<lake>/<name>``. A missing file fails
    the job. Returns one row per landed column: ``table_name, column_name,
    column_type, row_count, empty_count``, where NULL and ``''`` are empty. Rows
    are counted as they are written, so no landed table is read again."""
    at = at or load_instant()
    report = []
    for name in names:
        landed = stamp(read_undeclared_export(spark, _path(source, f"{name}.csv")), "inserted_at", at)
        empty = [F.count_if(F.coalesce(F.col(f"`{column}`").cast("string"), F.lit("")) == "").alias(f"empty_{i}")
                 for i, column in enumerate(landed.columns)]
        counts = Observation()
        write_snapshot(landed.observe(counts, F.count("*").alias("row_count"), *empty), _path(lake, name))
        report += [(name, column, kind.upper(), counts.get["row_count"], counts.get[f"empty_{i}"])
                   for i, (column, kind) in enumerate(landed.dtypes)]
    return spark.createDataFrame(report, "table_name string, column_name string, column_type string, row_count long, empty_count long")


# Price workbooks -------------------------------------------------------------

def ingest_prices(spark: SparkSession, source: str, lake: str, database: str | None = None,
                  table: str = "price_records") -> DataFrame:
    """Land every workbook under ``source`` unchanged as one raw table."""
    rows = read_workbooks(spark, source, PRICE_RECORD_SCHEMA)
    target = write_snapshot(rows, _path(lake, table))
    register_external(spark, table, target, database)
    return spark.read.parquet(target)


# Review-service responses ----------------------------------------------------

def wanted_keys(catalog_sets: DataFrame, years: list[int] | None) -> DataFrame:
    """``key``: set numbers of catalog sets released in ``years``."""
    years = DEFAULT_REVIEW_YEARS if years is None else list(years)
    return catalog_sets.where(F.col("year").isin(years)).select(F.col("set_num").alias("key"))


def best_review_responses(responses: DataFrame) -> DataFrame:
    """Per key, its ``ok`` response with the lowest attempt (1 to 4), then the
    earliest fetch, then the smallest body."""
    ok = (with_review_outcome(responses)
          .where((F.col("outcome") == OK) & F.col("attempt").between(1, MAX_ATTEMPTS)))
    return (ok.groupBy("key")
            .agg(F.min(F.struct("attempt", "fetched_at", "body")).alias("b"))
            .select("key", "b.attempt", "b.fetched_at", "b.body"))


def review_rows(best: DataFrame) -> DataFrame:
    """The landed review table's rows for chosen responses: one per entry."""
    entries = review_entries(best.select("key", "fetched_at", "body"))
    return entries.select(F.col("key").alias("set_num"), *REVIEW_ENTRY_FIELDS,
                          utc_text("fetched_at").alias("fetched_at"))


def select_reviews(catalog_sets: DataFrame, responses: DataFrame, years: list[int] | None = None) -> DataFrame:
    """Review entries of the wanted keys, as the reviews table holds them."""
    keyed = responses.join(wanted_keys(catalog_sets, years), "key", "left_semi")
    return review_rows(best_review_responses(keyed))


def ingest_reviews(spark: SparkSession, catalog_sets: DataFrame, responses: DataFrame, lake: str,
                   years: list[int] | None = None, database: str | None = None,
                   table: str = "reviews", retries_table: str = "review_retries") -> tuple[DataFrame, DataFrame]:
    """Land review entries for catalog sets of ``years`` and, beside them, the
    keys still owed a retry (registered as ``retries_table``); returns both."""
    target = write_snapshot(select_reviews(catalog_sets, responses, years), _path(lake, table))
    register_external(spark, table, target, database)
    keyed = responses.join(wanted_keys(catalog_sets, years), "key", "left_semi")
    retries = write_snapshot(pending_review_retries(keyed), _path(lake, retries_table))
    register_external(spark, retries_table, retries, database)
    return spark.read.parquet(target), spark.read.parquet(retries)


# Product pages -----------------------------------------------------------------

def wanted_offer_sets(catalog_sets: DataFrame, years: list[int] | None) -> DataFrame:
    """``original_set_num, key``: catalog sets of ``years`` and their base number.
    ``years=None`` takes every set with a release year."""
    sets = catalog_sets if years is None else catalog_sets.where(F.col("year").isin(list(years)))
    if years is None:
        sets = sets.where(F.col("year").isNotNull())
    return sets.select(F.col("set_num").alias("original_set_num"), base_set_number("set_num").alias("key"))


def best_offers(responses: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Per base key, its complete offer from the lowest attempt (1 to 4),
    then the earliest fetch; and every incomplete or failed attempt."""
    parsed = parse_pages(responses.where(F.col("attempt").between(1, MAX_ATTEMPTS)))
    best = (parsed.where(F.col("complete"))
            .groupBy("key")
            .agg(F.min(F.struct("attempt", "fetched_at", "price", "currency", "rating")).alias("b"))
            .select("key", "b.*"))
    rejected = parsed.where(~F.col("complete")).drop("body", "complete")
    return best, rejected


def select_offers(catalog_sets: DataFrame, responses: DataFrame,
                  years: list[int] | None = DEFAULT_OFFER_YEARS) -> tuple[DataFrame, DataFrame]:
    """Complete offers for catalog sets of ``years`` (one per set, from its
    base number's page) and the rejected attempts of those base numbers."""
    wanted = wanted_offer_sets(catalog_sets, years)
    keyed = responses.join(wanted.select("key").distinct(), "key", "left_semi")
    best, rejected = best_offers(keyed)
    offers = (wanted.join(best, "key")
              .select("original_set_num", F.col("key").alias("set_num"), "rating", "price", "currency",
                      utc_text("fetched_at", with_fraction=False).alias("fetched_at"),
                      F.lit(None).cast("string").alias("error_reason")))
    return offers, rejected


def ingest_offers(spark: SparkSession, catalog_sets: DataFrame, responses: DataFrame, lake: str,
                  years: list[int] | None = DEFAULT_OFFER_YEARS, append: bool = False,
                  database: str | None = None, table: str = "offers") -> tuple[DataFrame, DataFrame]:
    """Land complete offers, replacing the table or appending to it; returns
    the landed table and the rejected attempts."""
    offers, rejected = select_offers(catalog_sets, responses, years)
    if append:
        target = append_snapshot(offers, current_location(spark, table, database) or new_version(_path(lake, table)))
    else:
        target = write_snapshot(offers, _path(lake, table))
    register_external(spark, table, target, database)
    return spark.read.parquet(target), rejected


def offers_history_append(spark: SparkSession, catalog_sets: DataFrame, responses: DataFrame, lake: str,
                          years: list[int] | None = DEFAULT_OFFER_YEARS,
                          table: str = "offers_history") -> DataFrame:
    """Append each scrape round's accepted offers to a table kept across runs.

    Round ``r`` is the set of attempts numbered ``r`` (1 to 4); its complete
    offers are appended as they are, so a set accepted in several rounds
    appears once per round, as an append-only history does. All rounds are
    parsed in one pass and appended in one write, partitioned by round.
    """
    wanted = wanted_offer_sets(catalog_sets, years)
    keyed = responses.join(wanted.select("key").distinct(), "key", "left_semi")
    parsed = parse_pages(keyed.where(F.col("attempt").between(1, MAX_ATTEMPTS)))
    per_round = (parsed.where(F.col("complete"))
                 .groupBy("key", F.col("attempt").alias("round"))
                 .agg(F.min(F.struct("fetched_at", "price", "currency", "rating")).alias("b"))
                 .select("key", "round", "b.*"))
    offers = (wanted.join(per_round, "key")
              .select("original_set_num", F.col("key").alias("set_num"), "rating", "price", "currency",
                      utc_text("fetched_at", with_fraction=False).alias("fetched_at"),
                      F.lit(None).cast("string").alias("error_reason"), F.col("round").cast("int").alias("round")))
    target = _path(lake, table)
    offers.write.mode("append").partitionBy("round").parquet(target)
    return spark.read.parquet(target).select(*OFFER_COLUMNS, "round")


def quarantine_and_stage_prices(spark: SparkSession, raw_prices: DataFrame, lake: str,
                                database: str | None = None, table: str = "price_quarantine") -> DataFrame:
    """Write raw price rows that break a basic rule, with their reasons, to a
    registered quarantine table, and return the other rows staged."""
    passing, failing = split_price_records(raw_prices)
    target = write_snapshot(failing, _path(lake, table))
    register_external(spark, table, target, database)
    return stage_prices(passing)
