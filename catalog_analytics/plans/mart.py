"""The published per-set mart: rating statistics and euro prices of every
reviewed set, and reports built on it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.casts import round_half_away
from ..functions.keys import base_set_number
from ..operators.quantiles import DEFAULT_ACCURACY, exact_quantile
from ..operators.selection import top_n_per_group
from .reviews import SET_ATTRIBUTES, set_theme_attributes

MART_COLUMNS = ["set_num", "clean_set_num", "set_name", "release_year", "theme_id", "theme_name",
                "parent_id", "parent_theme_name", "num_parts", "review_count", "avg_rating",
                "min_rating", "max_rating", "median_rating", "us_retail_price_eur",
                "uk_retail_price_eur", "ca_retail_price_eur", "pl_retail_price_eur",
                "de_retail_price_eur", "lowest_international_retail_price_eur",
                "highest_international_retail_price_eur"]

MART_PRICE_COLUMNS = MART_COLUMNS[14:]


def _review_stats(staged_reviews: DataFrame, exact_median: bool) -> DataFrame:
    r = F.col("rating_converted")
    aggs = [F.count("*").alias("review_count"),
            round_half_away(F.avg(r), 2).alias("avg_rating"),
            F.min(r).alias("min_rating"),
            F.max(r).alias("max_rating")]
    if not exact_median:
        aggs.append(F.percentile_approx(r, F.lit(0.5), DEFAULT_ACCURACY).alias("median_rating"))
    stats = staged_reviews.groupBy("set_num").agg(*aggs)
    if exact_median:
        medians = exact_quantile(staged_reviews, ["set_num"], "rating_converted", 0.5, "median_rating")
        stats = stats.join(medians, "set_num", "left")
    return stats


def set_review_price_mart(staged_reviews: DataFrame, staged_sets: DataFrame,
                          staged_themes: DataFrame, set_prices: DataFrame,
                          exact_median: bool = False) -> DataFrame:
    """One row per reviewed set: catalog and theme attributes, review count,
    rating mean (to cents), minimum, maximum and median, and the euro prices of
    the set's base number.

    Reviews are reduced to one row per set before any join, so the joins
    touch one row per set rather than one per review. The median is Spark's
    mergeable quantile sketch unless ``exact_median`` asks for the exact lower
    median.
    """
    stats = _review_stats(staged_reviews, exact_median)
    attrs = set_theme_attributes(staged_sets, staged_themes)
    prices = set_prices.select(F.col("set_num").alias("clean_set_num"), *MART_PRICE_COLUMNS)
    return (stats.join(attrs, "set_num", "left")
            .withColumn("clean_set_num", base_set_number("set_num"))
            .join(prices, "clean_set_num", "left")
            .select(*MART_COLUMNS))


def top_rated_sets_per_theme(mart: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` best-rated sets of each theme (then more reviews, then set number)."""
    rated = mart.where(F.col("theme_id").isNotNull() & F.col("avg_rating").isNotNull())
    top = top_n_per_group(rated, ["theme_id"],
                          [F.col("avg_rating").desc(), F.col("review_count").desc(), F.col("set_num").asc()], n)
    return top.select("theme_id", F.col("rank").cast("int").alias("rank"), "set_num", "avg_rating", "review_count")


def theme_value_frontier(mart: DataFrame) -> DataFrame:
    """The sets of each theme that no other set of it beats on rating and price
    together: none is at least as good on both and better on one.

    Such a set has the best rating at its price, and all cheaper sets are rated
    lower. Sets are first reduced to one row per theme and price, so the window
    holds a theme's price points and not its sets.
    """
    rating, price = "avg_rating", "lowest_international_retail_price_eur"
    compared = (mart.where(F.col("theme_id").isNotNull() & F.col(rating).isNotNull() & (F.col(price) > 0))
                .select("theme_id", "set_num", "set_name", rating, price))
    cheaper = Window.partitionBy("theme_id").orderBy(price).rowsBetween(Window.unboundedPreceding, -1)
    unbeaten = (compared.groupBy("theme_id", price).agg(F.max(rating).alias(rating))
                .withColumn("cheaper_best", F.max(rating).over(cheaper))
                .where(F.col("cheaper_best").isNull() | (F.col(rating) > F.col("cheaper_best"))))
    return (compared.join(unbeaten, ["theme_id", rating, price], "left_semi")
            .select("theme_id", "set_num", "set_name", rating, price))


__all__ = ["MART_COLUMNS", "set_review_price_mart", "top_rated_sets_per_theme", "theme_value_frontier",
           "SET_ATTRIBUTES"]
