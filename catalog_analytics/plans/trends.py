"""Trend views over prices and reviews for the dashboard's time axes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.casts import round_half_away
from ..functions.keys import base_set_number
from ..functions.money import to_eur
from ..operators.quantiles import approx_quantiles


def theme_price_trends(set_prices: DataFrame) -> DataFrame:
    """Per workbook theme and release year: priced sets and the approximate
    median and quartiles of the lowest euro price per piece."""
    pp = (set_prices.where(F.col("lowest_international_retail_price_eur").isNotNull() & (F.col("n_pieces") > 0))
          .select("theme_name", "release_year",
                  (F.col("lowest_international_retail_price_eur") / F.col("n_pieces")).alias("price_per_piece")))
    return (pp.groupBy("theme_name", "release_year")
            .agg(F.count("*").alias("priced_sets"),
                 approx_quantiles("price_per_piece", [0.25, 0.5, 0.75]).alias("q"))
            .select("theme_name", "release_year", "priced_sets", F.col("q")[0].alias("p25_price_per_piece"),
                    F.col("q")[1].alias("median_price_per_piece"), F.col("q")[2].alias("p75_price_per_piece")))


def review_volume_by_month(staged_reviews: DataFrame) -> DataFrame:
    """Per set and calendar month of fetch: review entries, rated entries and
    mean rating; entries without a readable fetch time fall in a NULL month."""
    return (staged_reviews.groupBy("set_num", F.trunc("fetched_at", "month").alias("fetch_month"))
            .agg(F.count("*").alias("review_rows"), F.count("rating_converted").alias("rated_rows"),
                 F.avg("rating_converted").alias("avg_rating")))


def theme_review_coverage(staged_reviews: DataFrame, catalog_sets: DataFrame) -> DataFrame:
    """Per catalog theme (NULL theme included): catalog sets, how many have at
    least one review entry, their share, and the review entries. Reviews are
    counted per set before the join, so a heavily reviewed set adds one row."""
    per_set = staged_reviews.groupBy("set_num").agg(F.count("*").alias("entries"))
    return (catalog_sets.select("set_num", "theme_id")
            .join(per_set, "set_num", "left")
            .groupBy("theme_id")
            .agg(F.count("*").alias("catalog_sets"), F.count("entries").alias("reviewed_sets"),
                 F.coalesce(F.sum("entries"), F.lit(0)).alias("review_rows"))
            .withColumn("coverage", F.col("reviewed_sets") / F.col("catalog_sets")))


# Country code -> (staged price column, currency) for the long price history.
HISTORY_PRICES = [("us", "us_retail_price_usd", "USD"), ("uk", "uk_retail_price_gbp", "GBP"),
                  ("ca", "ca_retail_price_cad", "CAD"), ("pl", "pl_retail_price_pln", "PLN"),
                  ("de", "de_retail_price_eur", "EUR")]


def set_price_history(staged_prices: DataFrame) -> DataFrame:
    """Every staged price row as one row per country with a price: workbook
    id, base set number, price month, country, local price and euro price
    (cents), for price-over-time views. Repeated workbook rows stay."""
    points = F.explode(F.array(*[
        F.struct(F.lit(c).alias("country"), F.col(col).alias("local_price"),
                 (to_eur(col, cur) if cur != "EUR" else F.col(col)).alias("price_eur"))
        for c, col, cur in HISTORY_PRICES]))
    return (staged_prices.select("brickset_set_id", "set_num", "price_date", points.alias("p"))
            .select("brickset_set_id", "set_num", "price_date", "p.*")
            .where(F.col("local_price").isNotNull()))


def set_price_periods(staged: DataFrame) -> DataFrame:
    """Price history of every set variant and country as periods of unchanged
    price, in local currency.

    A month's price is the largest that its rows hold, NULL when they hold none.
    A period runs over successive recorded months of one price, where NULL
    equals NULL; months without a record do not end it. ``valid_to`` is the first
    month of the next period, NULL for the last one. Rows without a readable
    month are left out.
    """
    monthly = (staged.where(F.col("price_date").isNotNull())
               .groupBy("brickset_set_id", "price_date").agg(*[F.max(column).alias(country) for country, column, _ in HISTORY_PRICES]))
    prices = monthly.unpivot(["brickset_set_id", "price_date"], [country for country, _, _ in HISTORY_PRICES], "country", "price")
    history = Window.partitionBy("brickset_set_id", "country").orderBy("price_date")
    whole = Window.partitionBy("brickset_set_id", "country")
    months = (prices.withColumns({"month": F.row_number().over(history), "recorded": F.count("*").over(whole),
                                  "before": F.lag("price").over(history)})
              .where((F.col("month") == 1) | ~F.col("price").eqNullSafe(F.col("before"))))
    return months.select(
        "brickset_set_id", "country", "price", F.col("price_date").alias("valid_from"),
        F.lead("price_date").over(history).alias("valid_to"),
        (F.coalesce(F.lead("month").over(history), F.col("recorded") + 1) - F.col("month")).cast("int").alias("months"))


def set_value_timeline(staged_reviews: DataFrame, staged_prices: DataFrame) -> DataFrame:
    """Rating and German price of each base set number, month by month.

    There is a row for each month in which the number was reviewed or priced:
    ``review_count`` and ``avg_rating`` cover all reviews up to the month's end,
    and ``de_retail_price_eur`` is the largest price of the latest month that
    has one. Rows without a readable time are left out.
    """
    rating, none = F.col("rating_converted"), F.lit(None).cast("double")
    reviews = (staged_reviews.where("fetched_at is not null")
               .groupBy(base_set_number("set_num").alias("number"), F.trunc("fetched_at", "month").alias("month"))
               .agg(F.count("*").alias("reviews"), F.count(rating).alias("ratings"), F.sum(rating).alias("total"))
               .withColumn("price", none))
    prices = (staged_prices.where("price_date is not null").groupBy(F.col("set_num").alias("number"), F.trunc("price_date", "month").alias("month"))
              .agg(F.max("de_retail_price_eur").alias("price"))
              .select("number", "month", F.lit(0).alias("reviews"), F.lit(0).alias("ratings"), none.alias("total"), "price"))
    months = reviews.unionByName(prices).groupBy("number", "month").agg(
        F.sum("reviews").alias("reviews"), F.sum("ratings").alias("ratings"), F.sum("total").alias("total"), F.max("price").alias("price"))
    so_far = Window.partitionBy("number").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ratings = F.sum("ratings").over(so_far)
    return months.select("number", "month", F.sum("reviews").over(so_far).alias("review_count"),
                         round_half_away(F.sum("total").over(so_far) / F.when(ratings > 0, ratings), 2).alias("avg_rating"),
                         F.last("price", ignorenulls=True).over(so_far).alias("de_retail_price_eur"))
