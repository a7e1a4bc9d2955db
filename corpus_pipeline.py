"""Prepares the ``documents`` table for training, stage by stage.

Each stage takes ``(spark, docs, sf_dir)`` and returns a DataFrame, which is
written as Parquet and read again as the next stage's ``docs``. All stages but
the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalog_analytics.llm.byte_bpe import ByteBpe
from catalog_analytics.llm.language import keep_identified, learn_models
from catalog_analytics.llm.line_dedup import drop_repeated_lines
from catalog_analytics.llm.mixing import mix
from catalog_analytics.llm.near_duplicates import near_duplicates
from catalog_analytics.llm.queries import vocabulary
from catalog_analytics.sources.snapshots import scratch_location
from catalog_analytics.sources.tables import read_table


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents in none of the languages that the labels name."""
    return keep_identified(docs, learn_models(docs))


def drop_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take out lines that an earlier document has. A document that had a text
    and has nothing left is a copy of earlier ones and goes."""
    lines = drop_repeated_lines(docs)
    return lines.where("n_removed = 0 or trim(row.text) != ''").select("row.*").withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares most five-word shingles.
    Documents with a NULL id are in no group and stay."""
    kept = near_duplicates(docs).where("kept").select("doc_id").distinct()
    return docs.join(kept, "doc_id", "left_semi").unionByName(docs.where("doc_id is null"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take documents as often as their source's target asks for."""
    return mix(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The training rows: every document's token ids."""
    bpe = ByteBpe(vocabulary("byte_bpe_multi_50k.tiktoken"))
    return bpe.encode(docs).select("row.doc_id", "row.lang", "row.source", "ids", F.size("ids").cast("long").alias("n_tokens"))


STAGES = [
    ("language", identify_language),
    ("lines", drop_lines),
    ("near duplicates", drop_near_duplicates),
    ("mix", mix_sources),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``. Intermediate tables go to a fresh folder
    in the shared folder named by ``spark.checkpoint.dir``."""
    docs = read_table(spark, sf_dir, "documents")
    folder = scratch_location(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
