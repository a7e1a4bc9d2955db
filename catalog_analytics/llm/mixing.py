"""Mixing sources to target weights by systematic sampling.

Every source gets a target number of words. Each of its documents is expected
to be taken ``target / source size`` times. These expected copies are summed
along the source, one random offset is added, and a document is emitted once
for every whole number its stretch of the running sum crosses. Documents are
lined up by size, so that long and short ones are taken evenly and the words
taken stay within about one long document of the target.

The running sum is made in two steps, so no source has to fit in a task: rows
are range-partitioned by (source, size, id), a prefix sum over the partitions'
row counts gives each partition its base, and rows are numbered within
partitions only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..operators.checkpoint import cut_lineage
from .text import WORD

# Weights given to the sources in their order, starting over after the last.
WEIGHTS = (5.0, 2.0, 1.0)
MAX_COPIES = 3


def source_targets(sources: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_copies: int = MAX_COPIES) -> DataFrame:
    """Adds ``target`` to ``(source, source_size)`` rows.

    Sources ordered by code point, NULL last, take the weights in turn and
    share the total of all sizes. No target exceeds ``max_copies`` times its
    source; what is over is shared again by weight among the others. With the
    sources in order of the share at which they reach their limit, those that
    reach it come first, so running sums settle who is limited.
    """
    whole = Window.partitionBy()
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    place = (F.row_number().over(in_order) - 1) % len(weights)
    weighed = sources.withColumn("weight", F.array(*map(F.lit, weights))[place.cast("int")])
    weighed = (weighed.withColumn("limit", max_copies * F.col("source_size"))
               .withColumn("total", F.sum("source_size").over(whole)))
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before, after = by_limit.rowsBetween(Window.unboundedPreceding, -1), by_limit.rowsBetween(0, Window.unboundedFollowing)
    left = F.col("total") - F.coalesce(F.sum("limit").over(before), F.lit(0))
    limited = weighed.withColumn("limited", F.col("limit") / F.col("weight") <= left / F.sum("weight").over(after))
    taken = F.coalesce(F.sum(F.when(F.col("limited"), F.col("limit"))).over(whole), F.lit(0))
    share = (F.col("total") - taken) * F.col("weight") / F.sum(F.when(~F.col("limited"), F.col("weight"))).over(whole)
    return limited.select("source", "source_size",
                          F.when(F.col("limited"), F.col("limit")).otherwise(share).cast("double").alias("target"))


def _offset(source: Column, seed: int) -> Column:
    """The source's random start in (0, 1), the same in every run with a seed.
    It is a multiple of 1/2048, so sums of whole copies stay exact."""
    return (F.pmod(F.xxhash64(F.lit(seed), source), F.lit(1024)) * 2 + 1) / 2048


def mix_plan(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
             weights: tuple[float, ...] = WEIGHTS, max_copies: int = MAX_COPIES, seed: int = 0) -> DataFrame:
    """How often each document is taken: ``id_col``, ``size`` (words),
    ``source_size``, ``target`` (words the source should give), ``copies`` (0
    to ``max_copies``), ``taken`` (``size * copies``) and ``source``.

    The same documents and seed give the same plan, however they are
    partitioned. Rows equal in id, source and text are one document. NULL texts
    have size 0; a NULL source is a source of its own.
    """
    return _versioned_plan(docs, id_col, text_col, source_col, weights, max_copies, seed).drop("version")


def _versioned_plan(docs: DataFrame, id_col: str, text_col: str, source_col: str, weights: tuple[float, ...] = WEIGHTS,
                    max_copies: int = MAX_COPIES, seed: int = 0) -> DataFrame:
    """``mix_plan`` with ``version``, a hash of the text that tells apart rows
    that share an id."""
    sized = cut_lineage(docs.select(
        F.col(id_col).alias("id"), F.col(source_col).alias("source"), F.xxhash64(text_col).alias("version"),
        F.regexp_count(F.coalesce(F.col(text_col), F.lit("")), F.lit(WORD)).cast("long").alias("size")).distinct())
    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, max_copies)
    blocks = cut_lineage(sized.repartitionByRange("source", "size", "id", "version").withColumn("block", F.spark_partition_id()))
    along = Window.partitionBy("source").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    bases = (blocks.groupBy("source", "block").agg(F.count("*").alias("rows"))
             .withColumn("base", F.coalesce(F.sum("rows").over(along), F.lit(0)))
             .join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
             .select(F.col("source").alias("base_source"), F.col("block").alias("base_block"), "base", "source_size", "target"))
    within = Window.partitionBy("block", "source").orderBy("size", "id", "version")
    place = F.col("base") + F.row_number().over(within)
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(1.0)
    offset = _offset(F.col("source"), seed)
    copies = F.floor(place * rate + offset) - F.floor((place - 1) * rate + offset)
    return (blocks.join(bases, (F.col("block") == F.col("base_block")) & F.col("source").eqNullSafe(F.col("base_source")))
            .withColumn("copies", copies.cast("int"))
            .select(F.col("id").alias(id_col), "size", "source_size", "target", "copies",
                    (F.col("size") * F.col("copies")).alias("taken"), "source", "version"))


def mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", **options) -> DataFrame:
    """The mixed corpus: ``docs`` with every row as often as ``mix_plan`` takes
    it, all columns kept. Rows equal in id, source and text are taken as one."""
    plan = _versioned_plan(docs, id_col, text_col, source_col, **options)
    plan = plan.where("copies > 0").select(F.struct(F.col(id_col), F.col("source"), F.col("version")).alias("taken_key"), "copies")
    rows = docs.select(F.struct("*").alias("row"), F.struct(
        F.col(id_col), F.col(source_col).alias("source"), F.xxhash64(text_col).alias("version")).alias("key")).dropDuplicates(["key"])
    # The keys are never NULL themselves, and NULLs inside them are equal.
    return (rows.join(plan, F.col("key") == F.col("taken_key"))
            .select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*"))
