"""Part relationships: interchangeable-part groups, print roots, which sets a
collection of parts can build, and parts that come together."""

from __future__ import annotations

from decimal import Decimal
from math import ceil

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.graph import connected_components, follow_to_root
from .inventories import current_lines

# Relationship types that make two parts interchangeable: alternate and mold variant.
INTERCHANGEABLE = ["A", "M"]
# Relationship type linking a printed part to the part it is printed on.
PRINT_OF = "P"


def part_alternate_groups(parts: DataFrame, part_relationships: DataFrame) -> DataFrame:
    """Connected components of parts under alternate and mold-variant links,
    each named by its smallest part number, with its size."""
    links = (part_relationships.where(F.col("rel_type").isin(INTERCHANGEABLE))
             .select(F.col("child_part_num").alias("src"), F.col("parent_part_num").alias("dst")))
    labels = connected_components(parts.select(F.col("part_num").alias("node")), links)
    sizes = labels.groupBy("label").agg(F.count("*").alias("group_size"))
    return (labels.join(sizes, "label")
            .select(F.col("node").alias("part_num"), F.col("label").alias("group_id"), "group_size"))


def part_print_roots(part_relationships: DataFrame) -> DataFrame:
    """Each printed part's unprinted base, following the smallest print parent
    at every step; NULL root and hops when the chain loops."""
    parent = (part_relationships.where(F.col("rel_type") == PRINT_OF)
              .groupBy(F.col("child_part_num").alias("node"))
              .agg(F.min("parent_part_num").alias("next")))
    walked = follow_to_root(parent)
    return walked.select(F.col("node").alias("part_num"), F.col("root").alias("root_part_num"),
                         F.col("hops").cast("int").alias("hops"))


def buildable_sets(owned: DataFrame, catalog_sets: DataFrame, inventories: DataFrame, inventory_parts: DataFrame,
                   part_groups: DataFrame) -> DataFrame:
    """How much of each catalog set the parts of all ``owned`` sets would build.

    ``owned`` holds set numbers, each owned once; ``part_groups`` is the result
    of ``part_alternate_groups``. Parts of one group in one color form a *lot*
    and replace each other; any other part is a lot of its own. Spares count as
    supply, but no set needs them. Every set is judged alone, as if nothing else
    were built. Sets that are owned or need no parts are left out.

    Lines are summed per set and part before groups are looked up, and per set
    and lot before they meet the supply, so a part on a tenth of all lines
    does not slow the joins.
    """
    owned = owned.select("set_num").distinct()
    groups = part_groups.where("group_size > 1").select("part_num", "group_id")

    def by_lot(quantities: DataFrame, *keys: str) -> DataFrame:
        per_part = quantities.groupBy(*keys, "part_num", "color_id").agg(F.sum("quantity").alias("quantity"))
        return (per_part.join(groups, "part_num", "left")
                .groupBy(*keys, F.coalesce("group_id", "part_num").alias("lot"), "color_id")
                .agg(F.sum("quantity").alias("quantity")))

    lines = current_lines(inventories, inventory_parts)
    supply = by_lot(lines.join(owned, "set_num", "left_semi")).withColumnRenamed("quantity", "supply")
    wanted = catalog_sets.select("set_num").join(owned, "set_num", "left_anti")
    needs = by_lot(lines.where(~F.col("spare")).join(wanted, "set_num", "left_semi"), "set_num")
    have = F.coalesce("supply", F.lit(0))
    return (needs.join(supply, ["lot", "color_id"], "left")
            .groupBy("set_num")
            .agg(F.sum("quantity").alias("needed_pieces"), F.sum(F.least("quantity", have)).alias("available_pieces"),
                 F.count_if(have < F.col("quantity")).cast("int").alias("missing_lots"))
            .where("needed_pieces > 0")
            .withColumn("coverage", F.col("available_pieces") / F.col("needed_pieces")))


def part_bundles(catalog_sets: DataFrame, inventories: DataFrame, inventory_parts: DataFrame, share: float = 0.2) -> DataFrame:
    """All groups of two or more parts that at least ``share`` of the catalog
    sets with parts contain together, in any color and quantity: ``parts`` in
    ascending order, ``n_parts``, ``n_sets`` and ``support``.

    Most parts are in few sets. They are dropped before any set's parts are
    gathered, since a bundle has only parts that are frequent themselves.
    """
    contained = (current_lines(inventories, inventory_parts).where(~F.col("spare") & (F.col("quantity") > 0))
                 .join(catalog_sets.select("set_num"), "set_num", "left_semi").select("set_num", "part_num").distinct())
    n = contained.select("set_num").distinct().count()
    least = max(1, ceil(Decimal(str(share)) * n))
    frequent = contained.groupBy("part_num").count().where(F.col("count") >= least).select("part_num")
    baskets = contained.join(frequent, "part_num").groupBy("set_num").agg(F.collect_list("part_num").alias("items"))
    # Only baskets with frequent parts are left, so the share is one of these.
    left = max(1, baskets.count())
    found = FPGrowth(itemsCol="items", minSupport=min(1.0, (least - 0.5) / left)).fit(baskets).freqItemsets
    return (found.where(F.size("items") > 1)
            .select(F.array_sort("items").alias("parts"), F.size("items").alias("n_parts"), F.col("freq").alias("n_sets"),
                    (F.col("freq") / F.lit(n)).alias("support")))
