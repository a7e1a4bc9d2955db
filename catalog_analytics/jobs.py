"""One function per published query, each over a folder of raw tables.

Every function takes ``(spark, root)``, where ``root`` holds the raw tables as
``<root>/<name>.parquet``, and returns a DataFrame. Most are lazy; graph,
model, data check, ingestion and streaming jobs run steps before they return.
Jobs that write tables put them under the shared folder named by
``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .plans import build as build_plans
from .plans import drift as drift_plans
from .plans import fetches as fetch_plans
from .plans import ingest as ingest_plans
from .plans import inventories as inventory_plans
from .plans import mart as mart_plans
from .plans import models as model_plans
from .plans import parts as part_plans
from .plans import quality as quality_plans
from .plans import prices as price_plans
from .plans import publish as publish_plans
from .plans import recommend as recommend_plans
from .plans import reviews as review_plans
from .plans import similarity as similarity_plans
from .plans import staging
from .plans import themes as theme_plans
from .plans import trends as trend_plans
from .plans.changes import apply_export, snapshot_changes
from .session import use_utc
from .sources.snapshots import ensure_database, register_external, scratch_location, write_snapshot
from .sources.tables import CATALOG_TABLES, RAW_TABLES, RawTables, read_table, table_path


PER_PIECE_COLUMNS = ["theme_name", "n_pieces", "lowest_international_retail_price_eur"]


def _tables(spark: SparkSession, root: str) -> RawTables:
    use_utc(spark)
    return RawTables(spark, root)


# Staging ---------------------------------------------------------------------

def stage_themes(spark: SparkSession, root: str) -> DataFrame:
    return staging.stage_themes(_tables(spark, root).themes)


def stage_colors(spark: SparkSession, root: str) -> DataFrame:
    return staging.stage_colors(_tables(spark, root).colors)


def stage_sets(spark: SparkSession, root: str) -> DataFrame:
    return staging.stage_sets(_tables(spark, root).catalog_sets)


def stage_parts(spark: SparkSession, root: str) -> DataFrame:
    return staging.stage_parts(_tables(spark, root).parts)


def stage_part_relationships(spark: SparkSession, root: str) -> DataFrame:
    return staging.stage_part_relationships(_tables(spark, root).part_relationships)


def stage_inventories(spark: SparkSession, root: str) -> DataFrame:
    return staging.stage_inventories(_tables(spark, root).inventories)


def stage_inventory_parts(spark: SparkSession, root: str) -> DataFrame:
    return staging.stage_inventory_parts(_tables(spark, root).inventory_parts)


def stage_inventory_sets(spark: SparkSession, root: str) -> DataFrame:
    return staging.stage_inventory_sets(_tables(spark, root).inventory_sets)


def stage_reviews(spark: SparkSession, root: str) -> DataFrame:
    return staging.stage_reviews(_tables(spark, root).reviews)


def stage_prices(spark: SparkSession, root: str) -> DataFrame:
    return staging.stage_prices(_tables(spark, root).price_records)


# Prices ----------------------------------------------------------------------

def _set_prices(t: RawTables, columns: list[str] | None = None) -> DataFrame:
    """Set prices; ``columns`` keeps only what the consumer needs, so the
    price scan reads only those columns."""
    return price_plans.dedupe_set_prices(staging.stage_prices(t.price_records), columns)


def dedupe_set_prices(spark: SparkSession, root: str) -> DataFrame:
    return _set_prices(_tables(spark, root))


def latest_set_prices(spark: SparkSession, root: str) -> DataFrame:
    return price_plans.latest_set_prices(staging.stage_prices(_tables(spark, root).price_records))


def price_month_changes(spark: SparkSession, root: str) -> DataFrame:
    return price_plans.price_month_changes(staging.stage_prices(_tables(spark, root).price_records))


def price_per_piece_rank(spark: SparkSession, root: str) -> DataFrame:
    return price_plans.price_per_piece_rank(_set_prices(_tables(spark, root), PER_PIECE_COLUMNS))


def price_outliers_by_theme(spark: SparkSession, root: str) -> DataFrame:
    return price_plans.price_outliers_by_theme(_set_prices(_tables(spark, root), PER_PIECE_COLUMNS))


def cheapest_country_per_set(spark: SparkSession, root: str) -> DataFrame:
    return price_plans.cheapest_country_per_set(
        _set_prices(_tables(spark, root), list(price_plans.COUNTRY_EUR_COLUMNS.values())))


def price_match_audit(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return price_plans.price_match_audit(t.catalog_sets, _set_prices(t, ["set_name", "release_year"]))


def availability_spans(spark: SparkSession, root: str) -> DataFrame:
    return price_plans.availability_spans(_set_prices(_tables(spark, root), price_plans.AVAILABILITY_COLUMNS))


def validate_price_records(spark: SparkSession, root: str) -> DataFrame:
    """Put price rows that break a rule into a quarantine table, stage and
    store the others, and return the quarantined rows with their reasons."""
    warehouse, database = _warehouse(spark, "price-checks")
    staged = ingest_plans.quarantine_and_stage_prices(spark, _tables(spark, root).price_records, warehouse, database)
    build_plans.store_staged_prices(spark, staged, f"{warehouse}/{build_plans.STAGED_PRICES_TABLE}", database)
    return spark.table(f"{database}.price_quarantine").select("setid", "number", "date", "reasons")


# Reviews and the mart --------------------------------------------------------

def _enriched(t: RawTables) -> DataFrame:
    return review_plans.enrich_reviews(staging.stage_reviews(t.reviews),
                                       staging.stage_sets(t.catalog_sets),
                                       staging.stage_themes(t.themes))


def enrich_reviews(spark: SparkSession, root: str) -> DataFrame:
    return _enriched(_tables(spark, root))


def _mart(t: RawTables, exact_median: bool = False) -> DataFrame:
    prices = price_plans.dedupe_set_prices(staging.stage_prices(t.price_records),
                                           columns=mart_plans.MART_PRICE_COLUMNS)
    return mart_plans.set_review_price_mart(
        staging.stage_reviews(t.reviews), staging.stage_sets(t.catalog_sets),
        staging.stage_themes(t.themes), prices, exact_median=exact_median)


def set_review_price_mart(spark: SparkSession, root: str) -> DataFrame:
    return _mart(_tables(spark, root))


def set_review_price_mart_exact_median(spark: SparkSession, root: str) -> DataFrame:
    return _mart(_tables(spark, root), exact_median=True)


def top_rated_sets_per_theme(spark: SparkSession, root: str) -> DataFrame:
    return mart_plans.top_rated_sets_per_theme(_mart(_tables(spark, root)))


def theme_value_frontier(spark: SparkSession, root: str) -> DataFrame:
    return mart_plans.theme_value_frontier(_mart(_tables(spark, root)))


def review_site_summary(spark: SparkSession, root: str) -> DataFrame:
    return review_plans.review_site_summary(staging.stage_reviews(_tables(spark, root).reviews))


def top_review_authors(spark: SparkSession, root: str) -> DataFrame:
    return review_plans.top_review_authors(staging.stage_reviews(_tables(spark, root).reviews))


def dedupe_reviews(spark: SparkSession, root: str) -> DataFrame:
    return review_plans.dedupe_reviews(_tables(spark, root).reviews)


def review_word_ratings(spark: SparkSession, root: str) -> DataFrame:
    return review_plans.review_word_ratings(staging.stage_reviews(_tables(spark, root).reviews))


def sample_reviews_per_set(spark: SparkSession, root: str) -> DataFrame:
    return review_plans.sample_reviews_per_set(_tables(spark, root).reviews, k=3, seed=0)


# Captured responses ----------------------------------------------------------


def review_fetch_outcomes(spark: SparkSession, root: str) -> DataFrame:
    return fetch_plans.review_fetch_outcomes(_tables(spark, root).review_responses)


def flatten_review_responses(spark: SparkSession, root: str) -> DataFrame:
    return fetch_plans.flatten_review_responses(_tables(spark, root).review_responses)


def pending_review_retries(spark: SparkSession, root: str) -> DataFrame:
    return fetch_plans.pending_review_retries(_tables(spark, root).review_responses)


def parse_product_pages(spark: SparkSession, root: str) -> DataFrame:
    return fetch_plans.parse_product_pages(_tables(spark, root).page_responses)


def pending_page_retries(spark: SparkSession, root: str) -> DataFrame:
    return fetch_plans.pending_page_retries(_tables(spark, root).page_responses)


def discover_csv_links(spark: SparkSession, root: str) -> DataFrame:
    return fetch_plans.discover_csv_links(_tables(spark, root).page_responses)


def fetch_success_rates(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return fetch_plans.fetch_success_rates(t.review_responses, t.page_responses)


def response_field_drift(spark: SparkSession, root: str) -> DataFrame:
    return drift_plans.response_field_drift(_tables(spark, root).review_responses)


def plan_crawl_requests(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return fetch_plans.plan_crawl_requests(t.catalog_sets, t.review_responses, t.page_responses)


def set_keys_for_years(spark: SparkSession, root: str) -> DataFrame:
    return fetch_plans.set_keys_for_years(_tables(spark, root).catalog_sets)


# Theme hierarchy -------------------------------------------------------------

def theme_ancestry(spark: SparkSession, root: str) -> DataFrame:
    return theme_plans.theme_ancestry(_tables(spark, root).themes)


def theme_subtree_set_counts(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return theme_plans.theme_subtree_set_counts(t.themes, t.catalog_sets)


def validate_theme_hierarchy(spark: SparkSession, root: str) -> DataFrame:
    return theme_plans.validate_theme_hierarchy(_tables(spark, root).themes)


def root_theme_rating_summary(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return theme_plans.root_theme_rating_summary(staging.stage_reviews(t.reviews), t.catalog_sets, t.themes)


def yearly_theme_release_counts(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return theme_plans.yearly_theme_release_counts(t.catalog_sets, t.themes)


# Inventories and parts -------------------------------------------------------

def latest_set_inventories(spark: SparkSession, root: str) -> DataFrame:
    return inventory_plans.latest_set_inventories(_tables(spark, root).inventories)


def expand_nested_inventories(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return inventory_plans.expand_nested_inventories(t.catalog_sets, t.inventories, t.inventory_parts,
                                                     t.inventory_sets)


def reconcile_set_part_counts(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return inventory_plans.reconcile_set_part_counts(t.catalog_sets, t.inventories, t.inventory_parts)


def part_usage_counts(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return inventory_plans.part_usage_counts(t.inventory_parts, t.inventories)


def color_usage_by_year(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return inventory_plans.color_usage_by_year(t.catalog_sets, t.inventories, t.inventory_parts, t.colors)


def theme_color_palette(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return inventory_plans.theme_color_palette(t.themes, t.catalog_sets, t.inventories, t.inventory_parts)


def set_spare_part_share(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return inventory_plans.set_spare_part_share(t.inventories, t.inventory_parts)


def parts_unique_to_one_set(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return inventory_plans.parts_unique_to_one_set(t.catalog_sets, t.inventories, t.inventory_parts)


def approx_distinct_parts_per_theme(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return inventory_plans.approx_distinct_parts_per_theme(t.themes, t.catalog_sets, t.inventories,
                                                           t.inventory_parts)


def part_alternate_groups(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return part_plans.part_alternate_groups(t.parts, t.part_relationships)


def part_print_roots(spark: SparkSession, root: str) -> DataFrame:
    return part_plans.part_print_roots(_tables(spark, root).part_relationships)


def buildable_sets_from_collection(spark: SparkSession, root: str, owned: list[str] | None = None) -> DataFrame:
    """What a collection builds of each set; ``owned`` lists its set numbers,
    every set of 2023 if not given."""
    t = _tables(spark, root)
    sets = t.catalog_sets
    collection = sets.where("year = 2023") if owned is None else spark.createDataFrame([(s,) for s in owned], "set_num string")
    groups = part_plans.part_alternate_groups(t.parts, t.part_relationships)
    return part_plans.buildable_sets(collection, sets, t.inventories, t.inventory_parts, groups)


def part_bundles(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return part_plans.part_bundles(t.catalog_sets, t.inventories, t.inventory_parts)


# Data checks and profiling ---------------------------------------------------

def staged_models(t: RawTables) -> dict[str, DataFrame]:
    """Every staged table and model, by query name, over one folder of raw tables."""
    reviews = staging.stage_reviews(t.reviews)
    sets = staging.stage_sets(t.catalog_sets)
    themes = staging.stage_themes(t.themes)
    prices = staging.stage_prices(t.price_records)
    # The checks read only keys and the mart's prices, so only those are carried.
    set_prices = price_plans.dedupe_set_prices(prices, columns=mart_plans.MART_PRICE_COLUMNS)
    return {
        "stage_themes": themes,
        "stage_colors": staging.stage_colors(t.colors),
        "stage_parts": staging.stage_parts(t.parts),
        "stage_sets": sets,
        "stage_inventories": staging.stage_inventories(t.inventories),
        "stage_part_relationships": staging.stage_part_relationships(t.part_relationships),
        "stage_inventory_parts": staging.stage_inventory_parts(t.inventory_parts),
        "stage_inventory_sets": staging.stage_inventory_sets(t.inventory_sets),
        "stage_reviews": reviews,
        "stage_prices": prices,
        "dedupe_set_prices": set_prices,
        "enrich_reviews": review_plans.enrich_reviews(reviews, sets, themes),
        "set_review_price_mart": mart_plans.set_review_price_mart(reviews, sets, themes, set_prices),
    }


def run_quality_checks(spark: SparkSession, root: str) -> DataFrame:
    """The report of all data checks. When any fails, the failing rows and the
    report are kept in a fresh folder and ``DataCheckError`` names it."""
    return quality_plans.run_checks(staged_models(_tables(spark, root)), quality_plans.project_checks(),
                                    scratch_location(spark, "check-failures"), fail=True)


def profile_raw_columns(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return quality_plans.profile_tables({name: t.get(name) for name in RAW_TABLES})


def orphan_reference_report(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return quality_plans.orphan_reference_report({name: t.get(name) for name in CATALOG_TABLES + ["reviews"]})


def approx_theme_rating_quantiles(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return review_plans.theme_rating_quantiles(staging.stage_reviews(t.reviews), t.catalog_sets)


def approx_theme_price_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return price_plans.theme_price_quantiles(
        _set_prices(_tables(spark, root), ["theme_name", "lowest_international_retail_price_eur"]))


# Ingestion -------------------------------------------------------------------
# These jobs write tables. Their output goes to a fresh folder inside the
# shared checkpoint folder; the returned DataFrame reads the landed table.

def ingest_reviews(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    landed, _ = ingest_plans.ingest_reviews(spark, t.catalog_sets, t.review_responses,
                                            scratch_location(spark, "reviews-lake"))
    return landed


def ingest_offers(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    landed, _ = ingest_plans.ingest_offers(spark, t.catalog_sets, t.page_responses,
                                           scratch_location(spark, "offers-lake"))
    return landed


def offers_history_append(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return ingest_plans.offers_history_append(spark, t.catalog_sets, t.page_responses,
                                              scratch_location(spark, "offers-history-lake"))


def offer_price_drift(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    offers, _ = ingest_plans.select_offers(t.catalog_sets, t.page_responses, years=None)
    return price_plans.offer_price_drift(offers, _set_prices(t, list(price_plans.OFFER_COUNTRY_PRICE.values())))


# Model build -----------------------------------------------------------------

def _warehouse(spark: SparkSession, name: str) -> tuple[str, str]:
    """A fresh warehouse folder and database name for one run."""
    location = scratch_location(spark, name)
    database = "db_" + location.rstrip("/").rsplit("-", 1)[-1]
    ensure_database(spark, database, f"{location}/{database}.db")
    return location, database


def build_set_review_price_mart(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    warehouse, database = _warehouse(spark, "mart-build")
    raw = {name: t.get(name) for name in ["themes", "catalog_sets", "reviews", "price_records"]}
    return build_plans.build_set_review_price_mart(spark, raw, warehouse, database)


def store_staged_prices(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    warehouse, database = _warehouse(spark, "staged-prices")
    build_plans.store_staged_prices(spark, staging.stage_prices(t.price_records),
                                    f"{warehouse}/stage_prices", database)
    return build_plans.stored_partition_counts(spark, database)


def persist_column_docs(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    warehouse, database = _warehouse(spark, "mart-docs")
    location = write_snapshot(_mart(t), f"{warehouse}/{build_plans.MART_TABLE}")
    register_external(spark, build_plans.MART_TABLE, location, database)
    return build_plans.persist_docs(spark, build_plans.MART_TABLE, build_plans.MART_DESCRIPTION,
                                    build_plans.MART_COLUMN_DOCS, database)


def publish_documented_models(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    warehouse, database = _warehouse(spark, "documented-models")
    raw_paths = {name: table_path(root, name) for name in RAW_TABLES}
    return publish_plans.publish_documented_models(spark, raw_paths, warehouse, database)


# Similarity ------------------------------------------------------------------

def similar_sets_minhash(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return similarity_plans.similar_sets(t.catalog_sets, t.inventories, t.inventory_parts)


def near_duplicate_snippets(spark: SparkSession, root: str) -> DataFrame:
    return similarity_plans.near_duplicate_snippets(_tables(spark, root).reviews)


# Models ----------------------------------------------------------------------

def rating_scale_calibration(spark: SparkSession, root: str) -> DataFrame:
    return model_plans.rating_scale_calibration(_tables(spark, root).reviews)


def site_bias_adjusted_ratings(spark: SparkSession, root: str) -> DataFrame:
    return model_plans.site_bias_adjusted_ratings(_tables(spark, root).reviews)


def predict_review_rating(spark: SparkSession, root: str) -> DataFrame:
    return model_plans.predict_review_rating(_tables(spark, root).reviews)


def predict_set_price_eur(spark: SparkSession, root: str) -> DataFrame:
    return model_plans.predict_set_price_eur(_set_prices(_tables(spark, root), model_plans.PRICE_MODEL_COLUMNS))


def cluster_sets_by_profile(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return model_plans.cluster_sets_by_profile(t.catalog_sets, _set_prices(t, ["lowest_international_retail_price_eur"]))


def recommended_sets_per_author(spark: SparkSession, root: str) -> DataFrame:
    return recommend_plans.recommended_sets(staging.stage_reviews(_tables(spark, root).reviews))


# Trends ----------------------------------------------------------------------

def catalog_snapshot_changes(spark: SparkSession, root: str) -> DataFrame:
    """Sets that the next weekly catalog export adds, removes or edits."""
    use_utc(spark)
    return snapshot_changes(read_table(spark, root, "catalog_sets"), read_table(spark, root, "catalog_sets_next"), "set_num")


def catalog_version_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of each set, from the stored weekly exports."""
    use_utc(spark)
    warehouse, database = _warehouse(spark, "catalog-history")
    for export in ("catalog_sets", "catalog_sets_next"):
        history = apply_export(spark, read_table(spark, root, export), f"{warehouse}/catalog_set_versions", database)
    return history


def theme_price_trends(spark: SparkSession, root: str) -> DataFrame:
    return trend_plans.theme_price_trends(
        _set_prices(_tables(spark, root), ["theme_name", "release_year", "n_pieces",
                                           "lowest_international_retail_price_eur"]))


def review_volume_by_month(spark: SparkSession, root: str) -> DataFrame:
    return trend_plans.review_volume_by_month(staging.stage_reviews(_tables(spark, root).reviews))


def theme_review_coverage(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return trend_plans.theme_review_coverage(staging.stage_reviews(t.reviews), t.catalog_sets)


def set_price_history(spark: SparkSession, root: str) -> DataFrame:
    return trend_plans.set_price_history(staging.stage_prices(_tables(spark, root).price_records))


def set_price_periods(spark: SparkSession, root: str) -> DataFrame:
    return trend_plans.set_price_periods(staging.stage_prices(_tables(spark, root).price_records))


def set_value_timeline(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return trend_plans.set_value_timeline(staging.stage_reviews(t.reviews), staging.stage_prices(t.price_records))
