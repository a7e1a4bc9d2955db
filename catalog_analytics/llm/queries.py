"""The corpus operators applied to the stored tables.

Every function takes ``(spark, root)``, where ``root`` holds ``documents.parquet``,
``pages.parquet`` and ``embeddings.parquet``, reads its whole table and returns one
row per document, page, vector or search result. Files that an operator writes go to a fresh folder in
the shared folder named by ``spark.checkpoint.dir``. Vocabularies are read from
the folder in the environment variable ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.checkpoint import cut_lineage
from ..sources.snapshots import scratch_location
from ..sources.tables import read_table
from .byte_bpe import ByteBpe
from .joins import counted
from .language import identify_languages, learn_models
from .licenses import scan_licenses
from .line_dedup import drop_repeated_lines
from .mixing import mix_plan
from .near_duplicates import near_duplicates
from .quality import judge_quality
from .search import build_index, search
from .secrets import KNOWN, find_secrets
from .token_alignment import align_tokenizers
from .token_files import read_token_files, write_token_files
from .vector_codes import compress
from .warc import read_archive, write_archive

HELD_OUT = "crc32(cast({} as string)) % 5 = 0"


def vocabulary(name: str) -> str:
    """The path of a vocabulary file."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def license_scan(spark: SparkSession, root: str) -> DataFrame:
    """License phrases and statements of every document."""
    return scan_licenses(read_table(spark, root, "documents"))


def token_files(spark: SparkSession, root: str) -> DataFrame:
    """Every document's place, length and checksum in the corpus's token files."""
    folder = scratch_location(spark, "tokens")
    write_token_files(read_table(spark, root, "documents"), folder, vocabulary("word_bpe_49k.json"))
    return read_token_files(spark, folder)


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """The ten best matches of every document whose id is divisible by 50."""
    documents = read_table(spark, root, "documents")
    return search(build_index(documents), documents.where("doc_id % 50 = 0"))


def byte_bpe_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Every document encoded and decoded: number of ids, and digests of the
    ids as little-endian unsigned 32-bit integers and of the decoded bytes."""
    bpe = ByteBpe(vocabulary("byte_bpe_multi_50k.tiktoken"))
    encoded = bpe.encode(read_table(spark, root, "documents")).select("row.doc_id", "ids")
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(bpe.packed(F.col("ids")), 256).alias("ids_sha256"),
                          F.sha2(bpe.decode(F.col("ids")), 256).alias("decoded_sha256"))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share four fifths of their word pairs."""
    return near_duplicates(read_table(spark, root, "documents"), width=2)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from the labelled documents that
    are not held out. A fifth of all, chosen by checksum of the id, is."""
    documents = read_table(spark, root, "documents")
    models = learn_models(documents.where("not " + HELD_OUT.format("doc_id")))
    found = identify_languages(documents.select("doc_id", "text"), models)
    return found.select("row.doc_id", F.expr(HELD_OUT.format("row.doc_id")).alias("held_out"),
                        F.col("found.language").alias("lang_pred"), "found.score", "found.rejected")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality measures and the verdict on every document."""
    return judge_quality(read_table(spark, root, "documents"))


def documents_without_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document's text without the lines that an earlier one has."""
    return drop_repeated_lines(read_table(spark, root, "documents")).select("row.doc_id", "row.text", "n_lines", "n_removed")


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How often each document is taken when sources are mixed by weight."""
    return mix_plan(read_table(spark, root, "documents"))


def web_archive(spark: SparkSession, root: str) -> DataFrame:
    """Every page's record, read back from a new archive of all pages."""
    folder = scratch_location(spark, "archive")
    write_archive(read_table(spark, root, "pages"), folder)
    return read_archive(spark, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def secret_scan(spark: SparkSession, root: str) -> DataFrame:
    """Secrets of every document: how many of each known form, a digest of
    their places, and the places of all, as ``kind:start:end``."""
    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind):
        return F.size(F.filter("known", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    found = find_secrets(read_table(spark, root, "documents").select("doc_id", "text"))
    return found.select("row.doc_id", *map(number, KNOWN), F.sha2(listed(F.col("known")), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def vector_codes(spark: SparkSession, root: str) -> DataFrame:
    """Every vector's code in hexadecimal, its error and that of all vectors
    with its label, and a digest of the codebooks."""
    found = compress(read_table(spark, root, "embeddings").select("vec_id", "label", "embedding"))
    components = ",".join(str(n) for book in found.codebooks for n in book.ravel().tolist())
    codes = cut_lineage(found.vectors.select("row.vec_id", "row.label", F.lower(F.hex("code")).alias("code"), "error"))
    by_label = counted(codes.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error")))
    return codes.join(by_label, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", "code", "error", "label_error",
        F.lit(hashlib.sha256(components.encode()).hexdigest()).alias("codebooks_sha256"))


def tokenizer_alignment(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of two tokenizers correspond in every document, with a
    digest of their groups."""
    found = align_tokenizers(read_table(spark, root, "documents").select("doc_id", "text"),
                             vocabulary("byte_bpe_50k.json"), vocabulary("piece_bpe_32k.model"))
    return found.select("row.doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum",
                        F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256"))
