"""Review models: enrichment with catalog and theme attributes, and review
analyses by site and author."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..operators.quantiles import quantiles_from_counts

from ..functions.urls import url_host
from ..sources.snapshots import register_external, write_snapshot

REVIEW_COLUMNS = ["set_num", "review_url", "snippet", "review_amount", "rating_original",
                  "rating_converted", "author_name", "fetched_at"]

ENRICHED_COLUMNS = ["set_num", "review_url", "snippet", "review_amount", "rating_original",
                    "rating_converted", "author_name", "set_name", "release_year", "theme_id",
                    "num_parts", "img_url", "theme_name", "parent_id", "parent_theme_name"]

SET_ATTRIBUTES = ["set_name", "release_year", "theme_id", "num_parts", "img_url"]


def set_theme_attributes(staged_sets: DataFrame, staged_themes: DataFrame) -> DataFrame:
    """Each catalog set with its theme's name and parent, and the parent's name
    (one hop up, not the root). The theme table is a small dimension; Spark
    broadcasts it when its measured size is under the broadcast threshold."""
    themes = staged_themes.select("theme_id", "theme_name", "parent_id")
    parents = staged_themes.select(F.col("theme_id").alias("parent_id"),
                                   F.col("theme_name").alias("parent_theme_name"))
    return (staged_sets.select("set_num", *SET_ATTRIBUTES)
            .join(themes, "theme_id", "left")
            .join(parents, "parent_id", "left")
            .select("set_num", *SET_ATTRIBUTES, "theme_name", "parent_id", "parent_theme_name"))


def enrich_reviews(staged_reviews: DataFrame, staged_sets: DataFrame,
                   staged_themes: DataFrame) -> DataFrame:
    """Every staged review with its set, theme and immediate parent theme.
    Reviews of unknown sets keep NULL attributes; the row count is unchanged."""
    attrs = set_theme_attributes(staged_sets, staged_themes)
    return staged_reviews.join(attrs, "set_num", "left").select(*ENRICHED_COLUMNS)


def review_site_summary(staged_reviews: DataFrame) -> DataFrame:
    """Review volume and mean rating per reviewing host (NULL host included)."""
    return (staged_reviews.withColumn("host", url_host("review_url"))
            .groupBy("host")
            .agg(F.count("*").alias("review_rows"),
                 F.count("rating_converted").alias("rated_rows"),
                 F.countDistinct("set_num").alias("reviewed_sets"),
                 F.avg("rating_converted").alias("avg_rating")))


def top_review_authors(staged_reviews: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` authors with the most review rows (ties by author text).
    Blank, NULL and ``'None'`` authors are ignored; case counts."""
    authors = (staged_reviews.withColumn("author", F.regexp_replace("author_name", r"^\s+|\s+$", ""))
               .where(F.col("author").isNotNull() & (F.col("author") != "") & (F.col("author") != "None")))
    per_author = (authors.groupBy("author")
                  .agg(F.count("*").alias("review_rows"),
                       F.countDistinct("set_num").alias("reviewed_sets"),
                       F.avg("rating_converted").alias("avg_rating")))
    # Global top-n: each partition keeps its own top n before a single small merge.
    top = per_author.orderBy(F.col("review_rows").desc(), F.col("author").asc()).limit(n)
    ranked = top.withColumn("rank", F.row_number().over(
        Window.orderBy(F.col("review_rows").desc(), F.col("author").asc())).cast("int"))
    return ranked.select("rank", "author", "review_rows", "reviewed_sets", "avg_rating")


def dedupe_reviews(raw_reviews: DataFrame) -> DataFrame:
    """One row per distinct raw review row (NULLs equal), with its copy count."""
    return raw_reviews.groupBy(*REVIEW_COLUMNS).agg(F.count("*").alias("copies"))


def sample_reviews_per_set(raw_reviews: DataFrame, k: int = 3, seed: int = 0) -> DataFrame:
    """A uniform random sample of at most ``k`` rows per set.

    Each row's priority is a seeded hash of its content and, among equal rows,
    of the copy's number, so every copy is drawn on its own and the sample does
    not depend on partitioning or row order.
    The ``row_number() <= k`` filter runs a partial group limit before the
    shuffle, so even a set holding a large share of all rows moves only ``k``
    rows per map task.
    """
    numbered = dedupe_reviews(raw_reviews).select(*REVIEW_COLUMNS, F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("_copy"))
    prio = F.xxhash64(F.lit(seed), "_copy", *[F.coalesce(F.col(c), F.lit("\u0000null")) for c in REVIEW_COLUMNS],
                      *[F.col(c).isNull() for c in REVIEW_COLUMNS])
    w = Window.partitionBy("set_num").orderBy("_prio", *REVIEW_COLUMNS)
    return (numbered.withColumn("_prio", prio)
            .withColumn("_rn", F.row_number().over(w))
            .where(F.col("_rn") <= k)
            .select(*REVIEW_COLUMNS))


def merge_review_batch(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Replace, set by set, the stored reviews of every set present in
    ``batch`` by the batch's rows; other sets' stored rows stay. Applying the
    same batch twice gives the same table."""
    refreshed = batch.select("set_num").distinct()
    kept = stored.join(refreshed, stored["set_num"].eqNullSafe(refreshed["set_num"]), "left_anti")
    return kept.select(*REVIEW_COLUMNS).unionByName(batch.select(*REVIEW_COLUMNS))


def theme_rating_quantiles(staged_reviews: DataFrame, catalog_sets: DataFrame) -> DataFrame:
    """Quartiles of ratings per catalog theme (NULL group for unknown sets and
    sets without theme), with the rating count.

    Reviews are first counted per (set, rating), which combines map-side and
    shrinks even the most reviewed set to its distinct ratings; those counts
    are joined to the sets, summed per (theme, rating), and the quartiles are
    read exactly from cumulative counts.
    """
    per_set = (staged_reviews.where(F.col("rating_converted").isNotNull())
               .groupBy("set_num", "rating_converted").agg(F.count("*").alias("n")))
    per_theme = (per_set.join(catalog_sets.select("set_num", "theme_id"), "set_num", "left")
                 .groupBy("theme_id", "rating_converted").agg(F.sum("n").alias("n")))
    totals = per_theme.groupBy(F.col("theme_id").alias("t")).agg(F.sum("n").alias("n_ratings"))
    q = quantiles_from_counts(per_theme, ["theme_id"], "rating_converted", "n", [0.25, 0.5, 0.75],
                              ["p25", "p50", "p75"])
    return (q.join(totals, q["theme_id"].eqNullSafe(totals["t"]))
            .select("theme_id", "n_ratings", "p25", "p50", "p75"))


def merge_into_table(spark, stored: DataFrame, batch: DataFrame, lake: str, table: str = "reviews",
                     database: str | None = None) -> DataFrame:
    """Merge ``batch`` into the stored reviews, set by set, and publish the
    result atomically: the merged rows go to a new folder and the table name
    is pointed at it in one catalog update. Returns the published table."""
    version = write_snapshot(merge_review_batch(stored, batch), f"{lake.rstrip('/')}/{table}")
    register_external(spark, table, version, database)
    return spark.read.parquet(version)


# Letters of any script with their combining marks.
LETTERS = r"[\p{L}\p{M}]+"


def review_word_ratings(staged_reviews: DataFrame) -> DataFrame:
    """For each word in review snippets, the mean rating of the reviews that
    contain it and of all others, and the difference.

    Words are runs of letters in lower case; a review counts once for each
    word, repeated reviews each. Reviews without a snippet or rating are left
    out. ``avg_rating_without`` and ``difference`` are NULL for a word that
    every review contains. Only a count and a sum per word and task are
    shuffled, so frequent words cost no more than rare ones.
    """
    rated = staged_reviews.where((F.col("snippet") != "None") & F.col("rating_converted").isNotNull())
    found = F.array_distinct(F.regexp_extract_all(F.lower("snippet"), F.lit(LETTERS), F.lit(0)))
    words = (rated.select(F.explode(found).alias("word"), F.col("rating_converted").alias("rating"))
             .groupBy("word").agg(F.count("*").alias("review_rows"), F.sum("rating").alias("total")))
    # One row with both totals meets every word.
    everything = rated.agg(F.count("*").alias("all_rows"), F.sum("rating_converted").alias("all_total"))
    others = F.col("all_rows") - F.col("review_rows")
    return (words.crossJoin(everything)
            .select("word", "review_rows", (F.col("total") / F.col("review_rows")).alias("avg_rating"),
                    ((F.col("all_total") - F.col("total")) / F.when(others > 0, others)).alias("avg_rating_without"))
            .withColumn("difference", F.col("avg_rating") - F.col("avg_rating_without")))
