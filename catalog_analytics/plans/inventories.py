"""Inventories: the current inventory of each set and analyses of its part
lines (nesting of sub-sets, part usage, colors, spares, unique parts).

The part-line table is the largest in the catalog and is skewed by part (a
few common parts sit on a large share of all lines). Every analysis here
joins lines to inventories on ``inventory_id``, which is not skewed, and
aggregates with map-side combining before any shuffle on the part number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.graph import evaluate_dag_bottom_up
from ..operators.selection import top_n_per_group
from .themes import theme_roots


def is_spare(c="is_spare") -> Column:
    """A line is spare when its flag, trimmed and case-folded, is ``true`` or
    ``t``; ``''`` and NULL are not spare."""
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.lower(F.trim(c)).isin("true", "t"), F.lit(False))


def latest_set_inventories(inventories: DataFrame) -> DataFrame:
    """Each set number's current inventory: highest version (NULL lowest),
    ties to the lower id; with the number of inventory rows of the set."""
    best = F.min(F.struct(F.col("version").isNull().alias("v_null"), (-F.col("version")).alias("neg_v"),
                          F.col("id").alias("id"), F.col("version").alias("version")))
    return (inventories.groupBy("set_num")
            .agg(best.alias("b"), F.count("*").alias("version_count"))
            .select("set_num", F.col("b.id").alias("inventory_id"),
                    F.col("b.version").alias("inventory_version"), "version_count"))


def current_lines(inventories: DataFrame, inventory_parts: DataFrame) -> DataFrame:
    """Part lines of each set number's current inventory, with ``set_num`` and
    a ``spare`` flag. Repeated lines are kept."""
    current = latest_set_inventories(inventories).select("set_num", "inventory_id")
    return (inventory_parts.join(current, "inventory_id")
            .withColumn("spare", is_spare()))


def expand_nested_inventories(catalog_sets: DataFrame, inventories: DataFrame,
                              inventory_parts: DataFrame, inventory_sets: DataFrame) -> DataFrame:
    """Each catalog set's direct part count and its total including sub-sets,
    recursively, with the nesting depth. Sets that reach a containment loop
    get NULL totals and depth."""
    current = latest_set_inventories(inventories).select("set_num", "inventory_id")
    direct = (current_lines(inventories, inventory_parts).where(~F.col("spare"))
              .groupBy("set_num").agg(F.sum("quantity").alias("direct_parts")))
    nodes = (catalog_sets.select("set_num").unionByName(current.select("set_num")).distinct()
             .join(direct, "set_num", "left")
             .select(F.col("set_num").alias("node"),
                     F.coalesce("direct_parts", F.lit(0)).cast("long").alias("base")))
    edges = (inventory_sets.join(current.select(F.col("set_num").alias("parent"), "inventory_id"), "inventory_id")
             .select("parent", F.col("set_num").alias("child"), F.col("quantity").cast("long").alias("weight")))
    totals = evaluate_dag_bottom_up(nodes, edges)
    return (catalog_sets.select("set_num")
            .join(totals.select(F.col("node").alias("set_num"), F.col("base").alias("direct_parts"),
                                F.col("value").alias("nested_parts"),
                                F.col("depth").cast("int").alias("nesting_depth")), "set_num", "left")
            .select("set_num", F.coalesce("direct_parts", F.lit(0)).alias("direct_parts"),
                    "nested_parts", "nesting_depth"))


def reconcile_set_part_counts(catalog_sets: DataFrame, inventories: DataFrame,
                              inventory_parts: DataFrame) -> DataFrame:
    """Declared part count of each inventoried catalog set against the
    non-spare quantity of its current inventory."""
    qty = (current_lines(inventories, inventory_parts).where(~F.col("spare"))
           .groupBy("set_num").agg(F.sum("quantity").alias("inventory_quantity")))
    inventoried = inventories.select("set_num").distinct()
    return (catalog_sets.select("set_num", "num_parts")
            .join(inventoried, "set_num", "left_semi")
            .join(qty, "set_num", "left")
            .select("set_num", "num_parts",
                    F.coalesce("inventory_quantity", F.lit(0)).alias("inventory_quantity"))
            .withColumn("difference", F.col("inventory_quantity") - F.col("num_parts"))
            .withColumn("matches", F.col("difference") == 0))


def part_usage_counts(inventory_parts: DataFrame, inventories: DataFrame) -> DataFrame:
    """How widely each part is used across all inventory lines."""
    sets = inventories.select(F.col("id").alias("inventory_id"), "set_num")
    return (inventory_parts.join(sets, "inventory_id", "left")
            .groupBy("part_num")
            .agg(F.count("*").alias("line_count"),
                 F.sum("quantity").alias("total_quantity"),
                 F.countDistinct("inventory_id").alias("inventory_count"),
                 F.countDistinct("set_num").alias("set_count"),
                 F.countDistinct("color_id").alias("color_count")))


def _catalog_lines(catalog_sets: DataFrame, inventories: DataFrame, inventory_parts: DataFrame) -> DataFrame:
    """Non-spare lines of the current inventories of catalog sets, with the
    set's year and theme."""
    return (current_lines(inventories, inventory_parts).where(~F.col("spare"))
            .join(catalog_sets.select("set_num", "year", "theme_id"), "set_num"))


def color_usage_by_year(catalog_sets: DataFrame, inventories: DataFrame, inventory_parts: DataFrame,
                        colors: DataFrame) -> DataFrame:
    """Part quantity per release year and color, with each color's share of
    the year's quantity."""
    per = (_catalog_lines(catalog_sets, inventories, inventory_parts).where(F.col("year").isNotNull())
           .groupBy(F.col("year").alias("release_year"), "color_id")
           .agg(F.sum("quantity").alias("total_quantity"), F.countDistinct("set_num").alias("set_count")))
    year_total = per.groupBy(F.col("release_year").alias("y")).agg(F.sum("total_quantity").alias("year_total"))
    names = colors.select(F.col("id").alias("color_id"), F.col("name").alias("color_name"))
    return (per.join(year_total, per["release_year"] == year_total["y"])
            .join(names, "color_id", "left")
            .select("release_year", "color_id", "color_name", "total_quantity", "set_count",
                    F.when(F.col("year_total") != 0, F.col("total_quantity") / F.col("year_total"))
                    .alias("share_of_year")))


def theme_color_palette(themes: DataFrame, catalog_sets: DataFrame, inventories: DataFrame,
                        inventory_parts: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` colors with the largest part quantity in each top-level theme."""
    roots = theme_roots(themes)
    per = (_catalog_lines(catalog_sets, inventories, inventory_parts)
           .join(roots, "theme_id")
           .groupBy("root_theme_id", "color_id").agg(F.sum("quantity").alias("total_quantity")))
    top = top_n_per_group(per, ["root_theme_id"], [F.col("total_quantity").desc(), F.col("color_id").asc()], n)
    return top.select("root_theme_id", F.col("rank").cast("int").alias("rank"), "color_id", "total_quantity")


def set_spare_part_share(inventories: DataFrame, inventory_parts: DataFrame) -> DataFrame:
    """Share of spare pieces in each set number's current inventory."""
    return (current_lines(inventories, inventory_parts)
            .groupBy("set_num")
            .agg(F.sum("quantity").alias("total_quantity"),
                 F.coalesce(F.sum(F.when(F.col("spare"), F.col("quantity"))), F.lit(0)).alias("spare_quantity"))
            .withColumn("spare_share", F.when(F.col("total_quantity") != 0,
                                              F.col("spare_quantity") / F.col("total_quantity"))))


def parts_unique_to_one_set(catalog_sets: DataFrame, inventories: DataFrame,
                            inventory_parts: DataFrame) -> DataFrame:
    """Part and color combinations found in exactly one catalog set's current
    inventory. Smallest and largest inventory per combination are combined
    map-side, so a very common part costs no more than a rare one; a set has one
    current inventory, and numbers are aggregated without sorting."""
    current = (latest_set_inventories(inventories).join(catalog_sets.select("set_num"), "set_num", "left_semi")
               .select("inventory_id", "set_num"))
    lines = inventory_parts.where(~is_spare()).join(current.select("inventory_id"), "inventory_id")
    return (lines.groupBy("part_num", "color_id")
            .agg(F.min("inventory_id").alias("inventory_id"), F.max("inventory_id").alias("last"), F.sum("quantity").alias("quantity"))
            .where(F.col("inventory_id") == F.col("last"))
            .join(current, "inventory_id")
            .select("part_num", "color_id", "set_num", "quantity"))


def approx_distinct_parts_per_theme(themes: DataFrame, catalog_sets: DataFrame, inventories: DataFrame,
                                    inventory_parts: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Lines and approximate distinct parts per top-level theme, over all
    inventory versions of catalog sets (HyperLogLog++, relative error ``rsd``)."""
    roots = theme_roots(themes)
    inv = (inventories.select(F.col("id").alias("inventory_id"), "set_num")
           .join(catalog_sets.select("set_num", "theme_id"), "set_num")
           .join(roots, "theme_id", "left"))
    return (inventory_parts.join(inv, "inventory_id")
            .groupBy("root_theme_id")
            .agg(F.count("*").alias("line_count"),
                 F.approx_count_distinct("part_num", rsd).cast("double").alias("distinct_parts")))
