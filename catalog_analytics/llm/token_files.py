"""Token ids in flat binary files for memory-mapped reading.

Each shard is a pair of files: ``<shard>.ids`` holds the token ids of its
documents one after another as little-endian unsigned 16-bit integers, and
``<shard>.offsets`` holds where each document starts, counted in ids from the
start of the shard, as little-endian signed 64-bit integers, with the shard's
length as the last entry. ``documents`` and ``shards`` are Parquet tables: the
document ids in file order, and every shard's base, the number of ids in all
shards before it, from a prefix sum over the shards.

Documents are range-partitioned by id and sorted, so the shards in their order
hold the documents in ascending order (NULL ids first). A task writes its files
under a name of its own and renames them when they are complete, so a repeated
or lost task leaves no half-written shard.

The folder must be one that the driver and all executors see under the same
local path, since memory mapping needs files.
"""

from __future__ import annotations

import json
import os
import re
import uuid
import zlib
from collections.abc import Callable, Iterator
from string import punctuation
from urllib.parse import unquote, urlparse

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .worker import keep

END_ID = 1
ID_TYPE, OFFSET_TYPE = np.dtype("<u2"), np.dtype("<i8")
CHECKSUM_TYPE = np.dtype("<u4")
#: Pieces between white space, or words in them, after which a worker forgets
#: its older ones. They repeat, and the tokenizer never joins text across them.
REMEMBERED = 700_000
#: Steps before the model for which words can be told apart here: texts are
#: lower-cased, and each match of the pattern is encoded by itself.
NORMALIZERS = [{"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}, {"type": "Lowercase"}]
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
#: The same pattern for lower-cased text of printable ASCII and the letters of Latin-1.
LATIN = "À-ÖØ-öø-ÿ"
LATIN_PIECE = re.compile(f"[!-~{LATIN}]+")
LATIN_WORD = re.compile(f"[a-z{LATIN}]+|'(?:s|t|re|ve|m|ll|d)|[0-9]|[^a-z0-9{LATIN}]+")


def local_path(folder: str) -> str:
    """The path under which a ``file:`` folder is mounted."""
    parts = urlparse(folder)
    if parts.scheme not in ("", "file"):
        raise ValueError(f"memory-mapped files need a mounted folder, not {folder}")
    return unquote(parts.path)


class _Memory(dict):
    """What ``make`` gives for every key asked for lately."""

    def __init__(self, make: Callable):
        super().__init__()
        self._make = make
        self._older: dict = {}

    def __missing__(self, key):
        if len(self) >= REMEMBERED:
            self._older = dict(self)
            self.clear()
        found = self._older.get(key)
        self[key] = found = self._make(key) if found is None else found
        return found


class PieceEncoder:
    """Encodes texts piece by piece with a tokenizer that drops white space. The
    name of a special token in a text becomes that token, as in the library.

    Most new pieces are known words with other punctuation. Where the tokenizer
    splits text by ``PATTERN``, pieces of Latin letters are split here, and only
    new words go to the tokenizer's model."""

    def __init__(self, tokenizer_file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        self._tokenizer = Tokenizer.from_file(tokenizer_file)
        if self._tokenizer.get_vocab_size() > 2 ** (8 * ID_TYPE.itemsize):
            raise ValueError(f"{tokenizer_file} has more ids than {ID_TYPE} holds")
        steps = json.loads(self._tokenizer.to_str())
        split, level = ({}, {}, *((steps["pre_tokenizer"] or {}).get("pretokenizers") or []))[-2:]
        self._splits = (
            (steps["normalizer"] or {}).get("normalizers") == NORMALIZERS
            and split == {"type": "Split", "pattern": {"Regex": PATTERN}, "behavior": "Removed", "invert": True}
            and level.get("type") == "ByteLevel" and not level["add_prefix_space"] and not level["use_regex"])
        self._special = re.compile("|".join(re.escape(token["content"]) for token in steps["added_tokens"]) or "(?!)")
        as_bytes = ByteLevel(add_prefix_space=False, use_regex=False)
        self._letters = [as_bytes.pre_tokenize_str(chr(code))[0][0] for code in range(0x100)]
        self._model = self._tokenizer.model
        self._words = _Memory(self._encode_word)
        self._pieces = _Memory(self._encode_piece)

    def _encode_word(self, word: str) -> bytes:
        found = self._model.tokenize(word if word.isascii() else word.translate(self._letters))
        return b"".join([token.id.to_bytes(ID_TYPE.itemsize, "little") for token in found])

    def _encode_piece(self, piece: bytes) -> bytes:
        text = piece.decode()
        if not self._splits or not LATIN_PIECE.fullmatch(text) or self._special.search(text):
            return np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, ID_TYPE).tobytes()
        text = text.lower()
        word = text.rstrip(punctuation)
        if word.isalpha():  # most pieces are one word and what follows it
            return self._words[word] + self._words[text[len(word):]]
        return b"".join(map(self._words.__getitem__, LATIN_WORD.findall(text)))

    def encode(self, text: str) -> bytes:
        """The ids of one text in the files' format."""
        return b"".join(map(self._pieces.__getitem__, text.encode().split()))  # at ASCII white space only


def _shard_writer(folder: str, tokenizer_file: str):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId()
        name = f"{folder}/{shard:06d}"
        own = f"{name}.{uuid.uuid4().hex}"
        encoder = keep(f"encoder of {tokenizer_file}", lambda: PieceEncoder(tokenizer_file))
        end = np.array([END_ID], ID_TYPE).tobytes()
        offsets = np.zeros(1, OFFSET_TYPE)
        with open(f"{own}.ids", "wb") as ids:
            for batch in batches:
                lengths = []
                for text in batch.column("text"):
                    encoded = encoder.encode(text.as_py() or "") + end
                    ids.write(encoded)
                    lengths.append(len(encoded) // ID_TYPE.itemsize)
                places = np.arange(len(offsets) - 1, len(offsets) - 1 + len(lengths))
                offsets = np.append(offsets, offsets[-1] + np.cumsum(lengths, dtype=OFFSET_TYPE))
                yield pa.record_batch({"id": batch.column("id"), "shard": pa.array([shard] * len(lengths), pa.int32()),
                                       "place": pa.array(places, pa.int64()), "n_tokens": pa.array(lengths, pa.int64())})
        with open(f"{own}.offsets", "wb") as out:
            out.write(offsets.tobytes())
        for kind in ("offsets", "ids"):
            os.replace(f"{own}.{kind}", f"{name}.{kind}")

    return write


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode every text, end it with ``END_ID`` and write all ids to the new
    folder ``folder``. NULL and empty texts have the end id only. Rows that
    repeat an id are all written, ordered by text."""
    mounted = local_path(folder)
    os.makedirs(f"{mounted}/tokens", exist_ok=True)
    ordered = (docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
               .repartitionByRange("id").sortWithinPartitions("id", "text"))
    (ordered.mapInArrow(_shard_writer(f"{mounted}/tokens", tokenizer_file), "id long, shard int, place long, n_tokens long")
     .write.parquet(f"{folder}/documents"))
    shards = docs.sparkSession.read.parquet(f"{folder}/documents").groupBy("shard").agg(
        F.sum("n_tokens").alias("length"), F.count("*").alias("n_docs"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    (shards.withColumn("base", F.coalesce(F.sum("length").over(before), F.lit(0)))
     .write.parquet(f"{folder}/shards"))


def _checksums(folder: str):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, base in zip(batch.column("shard").to_pylist(), batch.column("base").to_pylist()):
                offsets = np.memmap(f"{folder}/{shard:06d}.offsets", OFFSET_TYPE, "r")
                ids = np.memmap(f"{folder}/{shard:06d}.ids", ID_TYPE, "r")
                for first in range(0, len(offsets) - 1, 10_000):
                    bounds = offsets[first:first + 10_001]
                    yield pa.record_batch({
                        "of_shard": pa.array([shard] * (len(bounds) - 1), pa.int32()),
                        "of_place": pa.array(range(first, first + len(bounds) - 1), pa.int64()),
                        "start": pa.array(base + bounds[:-1]), "n_tokens": pa.array(np.diff(bounds)),
                        "ids_crc32": pa.array([zlib.crc32(ids[a:b].astype(CHECKSUM_TYPE)) for a, b in zip(bounds[:-1], bounds[1:])], pa.int64())})

    return read


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """One row per stored document, read from the mapped files: ``doc_id``,
    ``start`` (ids of all documents before it), ``n_tokens`` with the end id,
    and ``ids_crc32``, the checksum of its ids as little-endian unsigned 32-bit
    integers."""
    shards = spark.read.parquet(f"{folder}/shards").select("shard", "base")
    spread = shards.repartition(max(1, shards.count()))
    found = spread.mapInArrow(_checksums(f"{local_path(folder)}/tokens"),
                              "of_shard int, of_place long, start long, n_tokens long, ids_crc32 long")
    names = spark.read.parquet(f"{folder}/documents").select("id", "shard", "place")
    return (found.join(names, (F.col("of_shard") == F.col("shard")) & (F.col("of_place") == F.col("place")))
            .select(F.col("id").alias("doc_id"), "start", "n_tokens", "ids_crc32"))
