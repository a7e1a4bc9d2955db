"""The tokenizer alignment against a plain version that compares all tokens of
a text, and the perfect hash against a dictionary."""

import os
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from catalog_analytics.llm.perfect_hash import PerfectHash, build
from catalog_analytics.llm.token_alignment import ByteLevelTokenizer, PieceTokenizer, align_tokenizers

FILES = "byte_bpe_50k.json", "piece_bpe_32k.model"
TEXTS = [None, "", " ", "one", "a b c", "Größe café 日本語 🎉　x", "don't I'LL  we've\t\n", "<s> </s> <|endoftext|> <0x41> ▁x", "\x00\x01",
         "1234567 ### !!", " ".join(f"w{i % 700}" for i in range(5_000)), "a b c", "the licence of thé"]


@pytest.fixture(scope="module")
def files():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in FILES]


def cut(text, files):
    """(id, start, end) of both tokenizers' tokens, empty where bytes differ."""
    byte_level, pieces = Tokenizer.from_file(files[0]), sentencepiece.SentencePieceProcessor(model_file=files[1])
    byte_level.encode_special_tokens = True
    known = ByteLevelTokenizer(files[0]).bytes, PieceTokenizer(files[1]).bytes
    sides = []
    for ids, tokens in zip((byte_level.encode(" " + (text or ""), add_special_tokens=False).ids, pieces.encode(text or "")), known):
        if not text or b"".join(tokens[i] for i in ids) != (" " + text).encode():
            return [], []
        ends = np.cumsum([len(tokens[i]) for i in ids]).tolist()
        sides.append(list(zip(ids, [0, *ends], ends)))
    return sides


def expected(texts, files):
    cuts = [cut(text, files) for text in texts]
    links = []
    for a, b in cuts:
        links.append([(i, j) for i, start, end in a for j, from_, to in b if start < to and from_ < end] if len(a) < 200 else None)
        if links[-1] is None:  # the long text: tokens in order
            found, at = [], 0
            for i, start, end in a:
                while b[at][2] <= start:
                    at += 1
                found += [(i, j) for j, from_, to in b[at:at + 50] if start < to and from_ < end]
            links[-1] = found
    count = Counter(pair for found in links for pair in set(found))
    highest = {}
    for (i, _), n in count.items():
        highest[i] = max(n, highest.get(i, 0))
    for (a, b), found in zip(cuts, links):
        shared = sorted({end for *_, end in a} & {end for *_, end in b})
        groups = [",".join(str(i) for i, _, end in a if start < end <= stop) + "|" + ",".join(str(j) for j, _, end in b if start < end <= stop)
                  for start, stop in zip([0, *shared], shared)]
        yield (len(a), len(b), len(groups), len(found), sum(count[p] == highest[p[0]] for p in found), sum(count[p] for p in found), ";".join(groups))


@pytest.mark.parametrize("slice_pairs", [2 ** 24, 300])
def test_alignment(spark, files, slice_pairs):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "id long, text string").withColumn("a", F.lit("clash")).repartition(3)
    found = {row.row.id: tuple(row)[1:] for row in align_tokenizers(docs, *files, slice_pairs=slice_pairs).collect()}
    for number, wanted in enumerate(expected(TEXTS, files)):
        assert found[number] == wanted, TEXTS[number]


def test_no_documents(spark, files):
    assert align_tokenizers(spark.createDataFrame([], "id long, text string"), *files).count() == 0
    assert align_tokenizers(spark.createDataFrame([(1, None)], "id long, text string"), *files).first().groups == ""


def test_byte_level_ids_of_every_character(files):
    """All characters get the ids of the library the file is made for."""
    library, own = Tokenizer.from_file(files[0]), ByteLevelTokenizer(files[0])
    library.encode_special_tokens = True
    texts = ["".join(f"a{chr(c)}1{chr(c)} " for c in range(start, start + 64) if not 0xD800 <= c < 0xE000) for start in range(0, 0x32000, 64)]
    wanted = library.encode_batch([" " + text for text in texts], add_special_tokens=False)
    different = [hex(at * 64) for at, (ids, found) in enumerate(zip(own.encode(texts), wanted)) if ids != found.ids]
    assert different == []


def test_perfect_hash(spark):
    keys = np.unique(np.random.default_rng(3).integers(0, 2 ** 32, 50_000))
    frame = spark.createDataFrame([(int(k), int(k) % 7) for k in keys], "key long, bucket int")
    hash_ = PerfectHash.of(build(frame).toPandas())
    assert sorted(hash_.find(keys, keys % 7)) == list(range(len(keys)))
    others = np.setdiff1d(np.arange(10_000), keys)
    assert (hash_.find(others, others % 7) == -1).all()
    assert (hash_.find(keys, keys % 7 + 7) == -1).all()
