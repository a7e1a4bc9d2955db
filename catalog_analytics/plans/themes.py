"""The theme hierarchy: ancestry to the root, subtree counts, broken links and
roll-ups of sets and reviews to top-level themes.

Themes point to their immediate parent by ``parent_id``. The hierarchy may
hold parents that are not themes and loops; walks stop at an unknown parent
and loops are reported rather than followed forever.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.graph import ancestor_pairs, follow_to_root

OK_STATUS = "ok"
DANGLING = "dangling"
CYCLE = "cycle"


def _links(themes: DataFrame) -> DataFrame:
    """``(node, next, parent_id)``: ``next`` is the parent when it is a theme."""
    ids = themes.select(F.col("id").alias("parent_id"), F.lit(True).alias("_known"))
    return (themes.select("id", "parent_id")
            .join(ids, "parent_id", "left")
            .select(F.col("id").alias("node"),
                    F.when(F.col("_known"), F.col("parent_id")).alias("next"),
                    "parent_id"))


def theme_ancestry(themes: DataFrame) -> DataFrame:
    """Every theme's root, the hops to reach it and a status: ``ok`` when the
    walk ends at a theme without parent, ``dangling`` when it ends at a theme
    whose parent is unknown, ``cycle`` (root and depth NULL) when it loops."""
    links = _links(themes)
    walked = follow_to_root(links.select("node", "next"))
    root_parent = themes.select(F.col("id").alias("root"), F.col("parent_id").alias("root_parent"))
    return (walked.join(root_parent, "root", "left")
            .select(F.col("node").alias("theme_id"),
                    F.col("root").alias("root_theme_id"),
                    F.col("hops").cast("int").alias("depth"),
                    F.when(F.col("root").isNull(), F.lit(CYCLE))
                    .when(F.col("root_parent").isNotNull(), F.lit(DANGLING))
                    .otherwise(F.lit(OK_STATUS)).alias("status")))


def theme_roots(themes: DataFrame) -> DataFrame:
    """``(theme_id, root_theme_id)`` for themes whose walk ends (not loops)."""
    return (theme_ancestry(themes).where(F.col("status") != CYCLE)
            .select("theme_id", "root_theme_id"))


def theme_subtree_set_counts(themes: DataFrame, catalog_sets: DataFrame) -> DataFrame:
    """Per theme: its own sets, the sets of its whole subtree and the number
    of descendant themes. A theme on a loop is an ancestor of the whole loop."""
    pairs = ancestor_pairs(_links(themes).select("node", "next"))
    own = (catalog_sets.where(F.col("theme_id").isNotNull())
           .groupBy(F.col("theme_id").alias("node")).agg(F.count("*").alias("own_sets")))
    rolled = (pairs.join(own, "node", "left")
              .groupBy(F.col("anc").alias("theme_id"))
              .agg(F.coalesce(F.sum("own_sets"), F.lit(0)).alias("subtree_sets"),
                   F.count(F.when(F.col("node") != F.col("anc"), 1)).alias("descendant_themes")))
    return (themes.select(F.col("id").alias("theme_id"))
            .join(own.withColumnRenamed("node", "theme_id"), "theme_id", "left")
            .join(rolled, "theme_id", "left")
            .select("theme_id",
                    F.coalesce("own_sets", F.lit(0)).alias("own_sets"),
                    F.coalesce("subtree_sets", F.lit(0)).alias("subtree_sets"),
                    F.coalesce("descendant_themes", F.lit(0)).cast("long").alias("descendant_themes")))


def validate_theme_hierarchy(themes: DataFrame) -> DataFrame:
    """Themes with a broken parent link: ``self_parent``, ``cycle`` (the theme
    lies on a loop) or ``dangling_parent`` (the parent is not a theme)."""
    links = _links(themes)
    pairs = ancestor_pairs(links.select("node", "next"))
    # A theme lies on a loop when it is an ancestor of its own parent.
    on_loop = (links.where(F.col("next").isNotNull())
               .join(pairs.select(F.col("node").alias("next"), F.col("anc").alias("node")), ["next", "node"])
               .select("node", F.lit(True).alias("_loop")))
    return (links.join(on_loop, "node", "left")
            .select(F.col("node").alias("theme_id"), "parent_id",
                    F.when(F.col("parent_id") == F.col("node"), F.lit("self_parent"))
                    .when(F.col("_loop"), F.lit("cycle"))
                    .when(F.col("parent_id").isNotNull() & F.col("next").isNull(), F.lit("dangling_parent"))
                    .alias("problem"))
            .where(F.col("problem").isNotNull()))


def root_theme_rating_summary(staged_reviews: DataFrame, catalog_sets: DataFrame,
                              themes: DataFrame) -> DataFrame:
    """Review volume and mean rating per top-level theme (NULL group for
    reviews that cannot be placed). Reviews are reduced to one row per set
    before joining, so a set holding many reviews adds one row to the joins."""
    per_set = (staged_reviews.groupBy("set_num")
               .agg(F.count("*").alias("review_rows"),
                    F.count("rating_converted").alias("rated_rows"),
                    F.sum("rating_converted").alias("rating_sum")))
    roots = theme_roots(themes)
    placed = (per_set.join(catalog_sets.select("set_num", "theme_id"), "set_num", "left")
              .join(roots, "theme_id", "left"))
    names = themes.select(F.col("id").alias("root_theme_id"), F.col("name").alias("root_theme_name"))
    return (placed.groupBy("root_theme_id")
            .agg(F.sum("review_rows").alias("review_rows"),
                 F.sum("rated_rows").alias("rated_rows"),
                 F.count("*").alias("reviewed_sets"),
                 (F.sum("rating_sum") / F.sum("rated_rows")).alias("avg_rating"))
            .join(names, "root_theme_id", "left")
            .select("root_theme_id", "root_theme_name", "review_rows", "rated_rows", "reviewed_sets",
                    "avg_rating"))


def yearly_theme_release_counts(catalog_sets: DataFrame, themes: DataFrame) -> DataFrame:
    """Sets released per top-level theme and year, with the change from the
    year before (0 sets when that year had none)."""
    roots = theme_roots(themes)
    counts = (catalog_sets.where(F.col("year").isNotNull())
              .join(roots, "theme_id", "left")
              .groupBy("root_theme_id", "year").agg(F.count("*").alias("sets_released")))
    prev = counts.select(F.col("root_theme_id").alias("p_root"), (F.col("year") + 1).alias("p_year"),
                         F.col("sets_released").alias("previous_year_sets"))
    return (counts.join(prev, counts["root_theme_id"].eqNullSafe(prev["p_root"]) & (counts["year"] == prev["p_year"]),
                        "left")
            .select("root_theme_id", "year", "sets_released",
                    F.coalesce("previous_year_sets", F.lit(0)).alias("previous_year_sets"))
            .withColumn("change", F.col("sets_released") - F.col("previous_year_sets")))


__all__ = ["theme_ancestry", "theme_roots", "theme_subtree_set_counts", "validate_theme_hierarchy",
           "root_theme_rating_summary", "yearly_theme_release_counts"]
