"""The queries over stored tables, against plain Python versions."""

import hashlib
import random
import re

import numpy as np
import pytest

from catalog_analytics.llm import queries
from .test_vector_codes import exhaustive


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_vector_codes(spark, data_dir):
    stored = spark.read.parquet(f"{data_dir}/odd/embeddings.parquet").toPandas()
    stored = stored[stored["embedding"].map(lambda v: v is not None and all(abs(x) < float("inf") for x in v))].sort_values("vec_id")
    vectors = np.floor(np.stack(stored["embedding"]).astype(float) * 256).astype(int)
    codes, errors, books = exhaustive(vectors, 16, 64, 2)
    found = {row.vec_id: row for row in queries.vector_codes(spark, f"{data_dir}/odd").collect()}
    assert set(found) == set(stored["vec_id"])
    labels = stored["label"].fillna(-1).to_numpy()
    for vec_id, label, code, error in zip(stored["vec_id"], labels, codes.tolist(), errors.tolist()):
        row = found[vec_id]
        assert (row.code, row.error, row.label_error) == (bytes(code).hex(), error, errors[labels == label].sum())
        assert row.codebooks_sha256 == digest(",".join(str(n) for book in books for n in book.ravel().tolist()))


PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}


def test_license_scan(spark, tmp_path):
    """Phrases among words of phrases, in texts of up to 60,000 words."""
    chance = random.Random(8)
    vocabulary = ["cc", "BY", "general", "Public", "license", "all", "rights", "reserved", "é", "x1"]
    texts = [None, "", "cc", *[" ".join(chance.choices(vocabulary, k=n)) for n in (2, 3, 30, 500, 60_000)]]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    for row in queries.license_scan(spark, str(tmp_path)).collect():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]+", lambda m: m[0].lower(), texts[row.doc_id] or ""))
        places = [(i, label) for phrase, label in PHRASES.items() for i in range(len(words)) if words[i:i + phrase.count(" ") + 1] == phrase.split()]
        assert (row.n_words, row.n_base) == (len(words), len(places))
        assert (row.first_word, row.last_word) == ((min(places)[0], max(places)[0]) if places else (None, None))
        assert row.base_labels == ",".join(sorted({label for _, label in places}))


def linked(a, b):
    return bool(a and b) and 100 * len(a & b) >= 80 * len(a | b)


def test_near_duplicate_documents(spark, tmp_path):
    """Edits of one text, of which most pairs lie close to the threshold."""
    chance = random.Random(1)
    texts = {1000: None, 1001: "", 1002: "One", 1003: "one", 1004: "a b", 1005: "A  b", 1006: "b a"}
    for i in range(300):
        words = [f"w{k}" for k in range(200)]
        for _ in range(chance.randrange(1, 20)):
            words[chance.randrange(200)] = f"x{chance.randrange(10 ** 6)}"
        texts[i] = " ".join(words)
    spark.createDataFrame(list(texts.items()), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    sets = {}
    for i, text in texts.items():
        words = (text or "").lower().split()
        sets[i] = {tuple(words[k:k + 2]) for k in range(max(1, len(words) - 1))} if words else set()
    component = {}
    for i in sorted(texts):
        if i not in component:
            open_ = [i]
            while open_:
                a = open_.pop()
                if a not in component:
                    component[a] = i
                    open_ += [b for b in texts if b not in component and linked(sets[a], sets[b])]
    found = queries.near_duplicate_documents(spark, str(tmp_path)).collect()
    assert {row.doc_id: (row.n_shingles, row.component_id, row.kept) for row in found} == {
        i: (len(sets[i]), component[i], component[i] == i) for i in texts}
