"""Publishing every model with its documentation.

Each model has a configured form. Staging models are permanent views over the
raw tables, so they are always as fresh as these. Staged prices and the mart
are stored tables, since many jobs read them. The models between them are
built in place and leave nothing behind.

Every published relation is stored with a description of itself and of each of
its columns, for readers who browse the catalog.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.casts import DECIMAL_TEXT, INTEGER_TEXT, TIMESTAMP_TEXT
from ..sources.snapshots import ensure_database, materialize, publish_view, qualified, sql_text
from . import build, mart, prices, staging

_LOADED = "When the row was loaded (UTC)."


class StagedView(NamedTuple):
    raw_table: str
    description: str
    columns: dict[str, str]  # name -> description, in staged order


STAGED_VIEWS = {
    "stage_themes": StagedView("themes", "Themes of the catalog, one row each.", {
        "theme_id": "Number of the theme.",
        "theme_name": "Name of the theme, as exported.",
        "parent_id": "Theme directly above; empty for top-level themes.",
        "inserted_at": _LOADED}),
    "stage_colors": StagedView("colors", "Part colors, one row each.", {
        "color_id": "Number of the color; -1 stands for an unknown one.",
        "color_name": "Name of the color, as exported.",
        "rgb_code": "Color value as six hexadecimal digits.",
        "is_trans": "t for transparent colors, else f.",
        "inserted_at": _LOADED}),
    "stage_sets": StagedView("catalog_sets", "Sets of the catalog, one row per set variant.", {
        "set_num": "Set number with its variant, such as 10312-1.",
        "set_name": "Name of the set.",
        "release_year": "Year the set was released.",
        "theme_id": "Theme of the set.",
        "num_parts": "Number of parts the catalog lists for the set.",
        "img_url": "Address of a picture.",
        "inserted_at": _LOADED}),
    "stage_parts": StagedView("parts", "Parts of the catalog, one row each; prints and mold variants are parts of their own.", {
        "part_num": "Part number.",
        "part_name": "Name of the part.",
        "part_cat_id": "Number of the part's category.",
        "part_material": "Material of the part, as exported.",
        "inserted_at": _LOADED}),
    "stage_part_relationships": StagedView("part_relationships", "How parts relate to each other, one row per pair and kind.", {
        "rel_type": "Kind of relation: P print, M mold variant, A alternate, R pair, B sub-part, T pattern.",
        "child_part_num": "The part that is a print, variant, alternate or sub-part.",
        "parent_part_num": "The part it relates to.",
        "inserted_at": _LOADED}),
    "stage_inventories": StagedView("inventories", "Inventories of sets and figures, one row per version.", {
        "inventory_id": "Number of the inventory.",
        "inventory_version": "Version of the set's inventory; the highest one is current.",
        "set_num": "The set or figure whose parts are listed.",
        "inserted_at": _LOADED}),
    "stage_inventory_parts": StagedView("inventory_parts", "Part lines of all inventories.", {
        "inventory_id": "The inventory the line belongs to.",
        "part_num": "The part.",
        "color_id": "Color of the part.",
        "quantity": "How many of them there are.",
        "is_spare": "Whether they are spares, as text.",
        "img_url": "Address of a picture.",
        "inserted_at": _LOADED}),
    "stage_inventory_sets": StagedView("inventory_sets", "Sets that are contained in other sets' inventories.", {
        "inventory_id": "The inventory the line belongs to.",
        "set_num": "The contained set.",
        "quantity": "How many of them there are.",
        "inserted_at": _LOADED}),
    "stage_reviews": StagedView("reviews", "Review entries of sets, as the review service lists them; repeated entries are kept.", {
        "set_num": "The reviewed set.",
        "review_url": "Address of the review.",
        "snippet": "Short extract of its text.",
        "review_amount": "Number of reviews behind the entry.",
        "rating_original": "Rating on the site's own scale.",
        "rating_converted": "Rating converted to 0-100.",
        "author_name": "Name of the author; None when unknown.",
        "fetched_at": "When the entry was fetched (UTC)."}),
}

# Staged review columns that are typed, each only when the text has its form.
_REVIEW_CASTS = {
    "review_amount": (INTEGER_TEXT, "BIGINT"),
    "rating_converted": (DECIMAL_TEXT, "DOUBLE"),
    "fetched_at": (TIMESTAMP_TEXT, "TIMESTAMP"),
}

MART_COLUMN_DOCS = build.MART_COLUMN_DOCS | {"de_retail_price_eur": "German retail price in euros, as listed."}


def staged_view_sql(model: str, source: str) -> str:
    """The query behind a staging view; ``source`` is what it selects from."""
    view = STAGED_VIEWS[model]
    if model == "stage_reviews":
        columns = [f"CASE WHEN {name} RLIKE {sql_text(_REVIEW_CASTS[name][0])} THEN TRY_CAST({name} AS {_REVIEW_CASTS[name][1]}) END AS {name}"
                   if name in _REVIEW_CASTS else name for name in view.columns]
    else:
        columns = [f"{raw} AS {staged}" for staged, raw in staging.CATALOG_RENAMES[view.raw_table]]
    return f"SELECT {', '.join(columns)} FROM {source}"


def publish_documented_models(spark: SparkSession, raw_paths: dict[str, str], warehouse: str, database: str) -> DataFrame:
    """Publish all models in ``database`` and report on what was stored.

    ``raw_paths`` names the Parquet data of each raw table. A rerun replaces
    every relation in one step each. The report has one row per relation:
    ``model``, ``stored_as`` (view or table), ``description``, ``row_count``,
    ``column_count`` and ``described_columns``.
    """
    folder = warehouse.rstrip("/")
    ensure_database(spark, database, f"{folder}/{database}.db")
    for model, view in STAGED_VIEWS.items():
        source = f"parquet.`{raw_paths[view.raw_table]}`"
        publish_view(spark, model, staged_view_sql(model, source), view.description, view.columns, database)

    staged_prices = build.store_staged_prices(spark, staging.stage_prices(spark.read.parquet(raw_paths["price_records"])),
                                              f"{folder}/{build.STAGED_PRICES_TABLE}", database)
    set_prices = materialize(prices.dedupe_set_prices(staged_prices, columns=mart.MART_PRICE_COLUMNS), "dedupe_set_prices", "inline")
    reviews, sets, themes = (spark.table(qualified(f"stage_{name}", database)) for name in ("reviews", "sets", "themes"))
    materialize(mart.set_review_price_mart(reviews, sets, themes, set_prices), build.MART_TABLE, "table",
                f"{folder}/{build.MART_TABLE}", database)
    build.persist_docs(spark, build.MART_TABLE, build.MART_DESCRIPTION, MART_COLUMN_DOCS, database)
    return published_models(spark, [*STAGED_VIEWS, build.STAGED_PRICES_TABLE, build.MART_TABLE], database)


def published_models(spark: SparkSession, models: list[str], database: str) -> DataFrame:
    """How each model is stored, read from the catalog. The column that only
    partitions a table does not count."""
    stored = []
    for model in models:
        entry = spark.catalog.getTable(f"{database}.{model}")
        columns = [c for c in spark.catalog.listColumns(f"{database}.{model}") if not c.isPartition]
        stored.append((model, "view" if entry.tableType == "VIEW" else "table", entry.description,
                       len(columns), sum(bool(c.description) for c in columns)))
    counts = reduce(DataFrame.unionAll, [
        spark.table(qualified(model, database)).agg(F.lit(model).alias("model"), F.count("*").alias("row_count")) for model in models])
    entries = spark.createDataFrame(stored, "model string, stored_as string, description string, column_count int, described_columns int")
    return entries.join(counts, "model").select("model", "stored_as", "description", "row_count", "column_count", "described_columns")
