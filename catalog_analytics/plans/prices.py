"""Price models: one price row per set, euro conversion and price analyses."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..operators.quantiles import approx_quantiles

from ..functions.casts import text_to_double
from ..functions.keys import base_set_number
from ..functions.money import highest_price, lowest_price, to_eur, to_eur_by_code
from ..operators.edit_distance import close_texts
from ..operators.selection import asc, desc, first_per_key, rank_within_groups
from .staging import STAGED_PRICE_COLUMNS

# Euro price columns added to a staged price row: (new column, source column, currency).
EURO_CONVERSIONS = [
    ("us_retail_price_eur", "us_retail_price_usd", "USD"),
    ("uk_retail_price_eur", "uk_retail_price_gbp", "GBP"),
    ("ca_retail_price_eur", "ca_retail_price_cad", "CAD"),
    ("pl_retail_price_eur", "pl_retail_price_pln", "PLN"),
]
# The euro prices compared for the international range, the German one as stored.
INTERNATIONAL_EUR = ["us_retail_price_eur", "uk_retail_price_eur", "ca_retail_price_eur",
                     "pl_retail_price_eur", "de_retail_price_eur"]
# Country code -> its euro price column.
COUNTRY_EUR_COLUMNS = {"us": "us_retail_price_eur", "uk": "uk_retail_price_eur",
                       "ca": "ca_retail_price_eur", "pl": "pl_retail_price_eur",
                       "de": "de_retail_price_eur"}


def with_euro_prices(staged: DataFrame) -> DataFrame:
    return staged.withColumns({dst: to_eur(src, cur) for dst, src, cur in EURO_CONVERSIONS})


# Raw retail price columns, in the order they break ties between rows that
# agree on every sort key.
RAW_PRICE_COLUMNS = ["us_retail_price_usd", "uk_retail_price_gbp", "ca_retail_price_cad",
                     "de_retail_price_eur", "pl_retail_price_pln"]
OLDEST_FIRST = [asc("last_updated_date", nulls_first=True), asc("number_variant", nulls_first=True),
                asc("price_date", nulls_first=True), asc("brickset_set_id", nulls_first=True),
                *[asc(c, nulls_first=True) for c in RAW_PRICE_COLUMNS]]
NEWEST_FIRST = [desc("last_updated_date", nulls_first=False), desc("price_date", nulls_first=False),
                asc("number_variant", nulls_first=True), asc("brickset_set_id", nulls_first=True),
                *[asc(c, nulls_first=True) for c in RAW_PRICE_COLUMNS]]
PRICE_RANGE_COLUMNS = ["highest_international_retail_price_eur", "lowest_international_retail_price_eur"]


def _columns_deciding(columns: list[str]) -> list[str]:
    """The staged columns that decide which row gives ``columns``."""
    first = {"set_num", *[k.column for k in OLDEST_FIRST]}
    later = [i for i, c in enumerate(STAGED_PRICE_COLUMNS) if c in columns and c not in first]
    return [c for i, c in enumerate(STAGED_PRICE_COLUMNS) if c in first or i <= max(later, default=-1)]


def dedupe_set_prices(staged: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per base set number: its oldest staged row (NULL update date
    first; then lower variant, earlier price month with NULL first, lower
    workbook id, lower prices, then the other columns in staged order), with
    four euro conversions and the international price range.

    ``columns`` limits the staged columns carried along, so a consumer that
    needs only a few reads only those from storage. All columns that break
    ties ahead of the last one asked for are read too: rows still tied after
    them have the same values in every column returned, so the result equals
    the full one's.
    """
    keep = STAGED_PRICE_COLUMNS if columns is None else _columns_deciding(columns)
    oldest = first_per_key(staged.select(*keep), ["set_num"], OLDEST_FIRST)
    priced = with_euro_prices(oldest).select(
        *keep, *[d for d, _, _ in EURO_CONVERSIONS],
        highest_price(*INTERNATIONAL_EUR).alias("highest_international_retail_price_eur"),
        lowest_price(*INTERNATIONAL_EUR).alias("lowest_international_retail_price_eur"))
    return priced if columns is None else priced.select(
        "set_num", *[c for c in columns if c != "set_num"])


def latest_set_prices(staged: DataFrame) -> DataFrame:
    """The newest price row per base set number (NULL update dates last; then
    later price month, lower variant, lower workbook id, lower prices) with
    euro prices."""
    cols = ["set_num", "brickset_set_id", "last_updated_date", "price_date", "number_variant",
            *RAW_PRICE_COLUMNS]
    newest = first_per_key(staged.select(*cols), ["set_num"], NEWEST_FIRST)
    return with_euro_prices(newest).select(
        "set_num", "brickset_set_id", "last_updated_date", "price_date",
        "us_retail_price_eur", "uk_retail_price_eur", "ca_retail_price_eur",
        "pl_retail_price_eur", "de_retail_price_eur")


def price_month_changes(staged: DataFrame) -> DataFrame:
    """Month-over-month change of each set variant's German retail price."""
    monthly = (staged.where(F.col("price_date").isNotNull() & F.col("brickset_set_id").isNotNull())
               .groupBy("brickset_set_id", "price_date")
               .agg(F.max("de_retail_price_eur").alias("de_price")))
    w = Window.partitionBy("brickset_set_id").orderBy("price_date")
    return (monthly
            .withColumn("previous_price_date", F.lag("price_date").over(w))
            .withColumn("previous_de_price", F.lag("de_price").over(w))
            .select("brickset_set_id", "price_date", "de_price", "previous_price_date",
                    "previous_de_price", (F.col("de_price") - F.col("previous_de_price")).alias("change")))


def _priced_per_piece(set_prices: DataFrame) -> DataFrame:
    return (set_prices
            .where(F.col("lowest_international_retail_price_eur").isNotNull() & (F.col("n_pieces") > 0))
            .select("set_num", "theme_name",
                    (F.col("lowest_international_retail_price_eur") / F.col("n_pieces")).alias("price_per_piece")))


def price_per_piece_rank(set_prices: DataFrame) -> DataFrame:
    """Competition rank of each set's lowest euro price per piece within its
    workbook theme (NULL theme is a group of its own). A theme holding most
    sets is ranked in value slices across tasks, not in one window."""
    ranked = rank_within_groups(_priced_per_piece(set_prices), ["theme_name"], "price_per_piece",
                                "rank_in_theme", "sets_in_theme")
    return ranked.select("set_num", "theme_name", "price_per_piece", "rank_in_theme", "sets_in_theme")


def price_outliers_by_theme(set_prices: DataFrame, min_sets: int = 5, z_limit: float = 3.0) -> DataFrame:
    """Sets whose price per piece is more than ``z_limit`` population standard
    deviations from their theme's mean, in themes of at least ``min_sets`` sets."""
    pp = _priced_per_piece(set_prices)
    stats = (pp.groupBy(F.col("theme_name").alias("stats_theme"))
             .agg(F.count("*").alias("n"), F.avg("price_per_piece").alias("theme_mean"),
                  F.stddev_pop("price_per_piece").alias("theme_stddev"))
             .where((F.col("n") >= min_sets) & (F.col("theme_stddev") > 0)))
    return (pp.join(stats, pp["theme_name"].eqNullSafe(stats["stats_theme"]))
            .select("set_num", "theme_name", "price_per_piece", "theme_mean", "theme_stddev",
                    ((F.col("price_per_piece") - F.col("theme_mean")) / F.col("theme_stddev")).alias("z_score"))
            .where(F.abs("z_score") > z_limit))


def cheapest_country_per_set(set_prices: DataFrame) -> DataFrame:
    """Cheapest and priciest country per set among the non-NULL euro prices;
    equal prices go to the alphabetically first country for both choices."""
    offers = F.filter(
        F.array(*[F.struct(F.col(c).alias("price"), F.lit(code).alias("country"))
                  for code, c in sorted(COUNTRY_EUR_COLUMNS.items())]),
        lambda o: o["price"].isNotNull())
    # Negating the price turns "highest price, first country" into a minimum.
    flipped = F.transform(F.col("offers"), lambda o: F.named_struct(F.lit("price"), -o["price"],
                                                                        F.lit("country"), o["country"]))
    return (set_prices.select("set_num", offers.alias("offers"))
            .where(F.size("offers") > 0)
            .select("set_num", F.array_min("offers").alias("lo"), F.array_min(flipped).alias("hi"),
                    F.size("offers").cast("int").alias("countries_priced"))
            .select("set_num",
                    F.col("lo.country").alias("cheapest_country"),
                    F.col("lo.price").alias("cheapest_price_eur"),
                    F.col("hi.country").alias("priciest_country"),
                    (-F.col("hi.price")).alias("priciest_price_eur"),
                    "countries_priced")
            .withColumn("spread_ratio",
                        F.when(F.col("cheapest_price_eur") != 0,
                               F.col("priciest_price_eur") / F.col("cheapest_price_eur"))))


# Countries with first and last availability dates in the workbook.
AVAILABILITY_COUNTRIES = ["us", "uk", "ca", "de"]
AVAILABILITY_COLUMNS = [f"{c}_date_{e}_available" for c in AVAILABILITY_COUNTRIES for e in ("first", "last")]


def availability_spans(set_prices: DataFrame) -> DataFrame:
    """Per set and country, the on-sale span from first and last availability."""
    spans = F.explode(F.array(*[
        F.struct(F.lit(c).alias("country"),
                 F.col(f"{c}_date_first_available").alias("first_available"),
                 F.col(f"{c}_date_last_available").alias("last_available"))
        for c in AVAILABILITY_COUNTRIES]))
    return (set_prices.select("set_num", spans.alias("s"))
            .select("set_num", "s.*")
            .where(F.col("first_available").isNotNull() | F.col("last_available").isNotNull())
            .withColumn("days_available", F.datediff("last_available", "first_available").cast("int"))
            .withColumn("still_available",
                        F.col("first_available").isNotNull() & F.col("last_available").isNull()))


def _flag_price_records(raw: DataFrame) -> DataFrame:
    """Distinct raw price rows with their copy count and the sorted names of
    the rules they break."""
    cols = raw.columns
    counted = raw.groupBy(*cols).agg(F.count("*").alias("_copies"))
    prices = ["us_retailprice", "uk_retailprice", "ca_retailprice", "de_retailprice", "pl_retailprice"]
    rules = F.array_compact(F.array(
        F.when(F.col("number").isNull() | F.col("number").rlike(r"^\s*$"), F.lit("missing_number")),
        F.when(F.col("lastupdated").isNull(), F.lit("missing_last_updated")),
        F.when(F.exists(F.array(*[F.col(p) for p in prices]), lambda p: F.coalesce(p <= 0, F.lit(False))),
               F.lit("non_positive_price")),
        F.when(F.col("_copies") > 1, F.lit("repeated_row"))))
    return counted.withColumn("reasons", F.array_sort(rules))


def _copies(flagged: DataFrame) -> DataFrame:
    """Expand each distinct row back to its copies."""
    return flagged.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies"))))


def validate_price_records(raw: DataFrame) -> DataFrame:
    """Rows of the raw price workbook that break a basic rule, with the sorted
    rule names: missing number, missing update time, a non-positive retail
    price, or a row repeated in all 41 columns. Every copy of a repeated row
    is listed."""
    flagged = _flag_price_records(raw).where(F.size("reasons") > 0)
    return _copies(flagged).select("setid", "number", "date", "reasons")


def split_price_records(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Raw price rows that pass the basic rules (to be staged) and the
    quarantined rows, all 41 columns plus their reasons."""
    flagged = _copies(_flag_price_records(raw))
    passing = flagged.where(F.size("reasons") == 0).select(*raw.columns)
    failing = flagged.where(F.size("reasons") > 0).select(*raw.columns, "reasons")
    return passing, failing


def theme_price_quantiles(set_prices: DataFrame) -> DataFrame:
    """Approximate median and 90th percentile of the lowest euro price per
    workbook theme, with the exact count."""
    priced = set_prices.where(F.col("lowest_international_retail_price_eur").isNotNull())
    return (priced.groupBy("theme_name")
            .agg(F.count("*").alias("n_sets"),
                 approx_quantiles("lowest_international_retail_price_eur", [0.5, 0.9]).alias("q"))
            .select("theme_name", "n_sets", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90")))


# Offer currency -> the country whose euro list price it is compared with.
OFFER_COUNTRY_PRICE = {"USD": "us_retail_price_eur", "GBP": "uk_retail_price_eur",
                       "CAD": "ca_retail_price_eur", "PLN": "pl_retail_price_eur",
                       "EUR": "de_retail_price_eur"}


def offer_price_drift(offers: DataFrame, set_prices: DataFrame) -> DataFrame:
    """Scraped offer prices in euros against the workbook's euro list price
    of the same country."""
    list_price = F.lit(None).cast("double")
    for code, col in OFFER_COUNTRY_PRICE.items():
        list_price = F.when(F.col("currency") == code, F.col(col)).otherwise(list_price)
    prices = set_prices.select("set_num", *OFFER_COUNTRY_PRICE.values())
    return (offers.join(prices, "set_num", "left")
            .select("original_set_num", "set_num", "currency",
                    to_eur_by_code(text_to_double("price"), F.col("currency")).alias("offer_price_eur"),
                    list_price.alias("list_price_eur"))
            .withColumn("drift_ratio",
                        F.when(F.col("list_price_eur") != 0,
                               F.col("offer_price_eur") / F.col("list_price_eur") - 1)))


def _comparable_name(name: str):
    """A set's name without differences in case and spaces."""
    return F.trim(F.regexp_replace(F.lower(name), " +", " "))


def price_match_audit(catalog_sets: DataFrame, set_prices: DataFrame, edits: int = 2) -> DataFrame:
    """Whether the price row that each catalog set gets is about this set.

    A set gets the price row of its number before the first hyphen, which can
    be another product's: all figures share the number ``fig``. A row fits when
    its release year equals the set's and its name is at most ``edits`` edits
    away. For sets with an unfitting row, ``better_set_num`` is the row that
    fits best, ties to the smaller number, NULL when none does. Sets without a
    price row are left out.
    """
    sets = catalog_sets.select("set_num", F.col("year").alias("release_year"), _comparable_name("name").alias("text"),
                               base_set_number("set_num").alias("price_set_num"))
    prices = set_prices.select("set_num", "release_year", _comparable_name("set_name").alias("other_text"))
    given = prices.select(F.col("set_num").alias("price_set_num"), F.col("release_year").alias("price_year"), "other_text")
    matched = (sets.join(given, "price_set_num")
               .withColumn("name_distance", F.levenshtein("text", "other_text"))
               .withColumn("fits", F.coalesce((F.col("release_year") == F.col("price_year")) & (F.col("name_distance") <= edits), F.lit(False))))
    # Rows with one name and year fit equally well, so the smallest number stands for all.
    names = prices.groupBy("release_year", "other_text").agg(F.min("set_num").alias("better"))
    best = (close_texts(matched.where(~F.col("fits")), names, ["release_year"], edits)
            .groupBy("release_year", "text").agg(F.min(F.struct("distance", "better")).alias("best")))
    return (matched.join(best, ["release_year", "text"], "left")
            .select("set_num", "price_set_num", "name_distance", "fits",
                    F.when(~F.col("fits"), F.col("best.better")).alias("better_set_num")))
