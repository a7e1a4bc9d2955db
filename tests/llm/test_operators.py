"""The corpus operators on small built rows, against plain Python versions.

All texts are made up for the tests.
"""

import hashlib
import os
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from catalog_analytics.llm import line_dedup
from catalog_analytics.llm.byte_bpe import SPLIT, ByteBpe, fast_splitter
from catalog_analytics.llm.language import count_trigrams, identify_languages, keep_identified, learn_models
from catalog_analytics.llm.licenses import scan_licenses
from catalog_analytics.llm.line_dedup import drop_repeated_lines
from catalog_analytics.llm.mixing import mix, mix_plan
from catalog_analytics.llm.near_duplicates import _between_groups, _sketches, near_duplicates, shingle_set
from catalog_analytics.llm.quality import judge_quality
from catalog_analytics.llm.search import Queries, best_in_shard, build_index, search
from catalog_analytics.llm.token_files import PieceEncoder, read_token_files, write_token_files
from catalog_analytics.llm.warc import read_archive, write_archive
from catalog_analytics.operators.checkpoint import cut_lineage
from corpus_pipeline import drop_near_duplicates

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LONG = " ".join(f"w{i % 700}" for i in range(20_000))
TEXTS = [None, "", " \n ", "one", "a b c", LONG, "Größe café 日本語 🎉　x", "don't I'LL  we've\t\n", "1234567 ### !!", "x<|endoftext|>y <|startoftext|>"]


def documents(spark, rows):
    """Rows of (doc_id, text, lang, source) and a column with a clashing name."""
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    return frame.withColumn("size", F.lit("other")).withColumn("id", F.lit(-1))


@pytest.fixture(scope="module")
def odd(spark):
    rows = [(i, text, "en" if i % 2 else None, None if i % 3 else "a") for i, text in enumerate(TEXTS)]
    return documents(spark, [*rows, rows[4], (None, "null id " * 6, None, None)])


@pytest.fixture(scope="module")
def empty(spark):
    return documents(spark, [])


def collected(frame, key="doc_id"):
    return {row[key]: row for row in frame.collect()}


def test_licenses(spark, odd, empty):
    found = collected(scan_licenses(documents(spark, [
        (1, "All rights reserved. CC-BY and the GNU General, Public License! all rights RESERVED", None, None),
        (2, "Licensed under the Apache License, Version 2.0.", None, None),
        (3, "This work is licensed under the GNU General Public License, version 3", None, None),
        (4, "Licensed under the Mozilla license", None, None)])))
    assert (found[1].n_base, found[1].first_word, found[1].last_word, found[1].base_labels) == (4, 0, 11, "cc-by,gpl,reserved")
    assert (found[2].n_base, found[2].first_word, found[2].labels, found[2].score) == (0, None, "apache-2.0", 1.0)
    assert found[3].labels == "gpl,gpl-3.0"
    assert found[4].labels == "" and found[4].score == 0
    assert scan_licenses(odd).count() == len(TEXTS) + 1  # the repeated row is one document
    assert scan_licenses(empty).count() == 0


def test_quality(spark, odd, empty):
    repeated = "a b c d e f a b c d e g h"
    found = collected(judge_quality(documents(spark, [(1, repeated, "en", "s"), (2, "x y\n\nx y\nz #$", "en", "s"),
                                                      (3, " ".join(f"word{i}" for i in range(30)), "en", "s")])))
    assert (found[1].n_words, found[1].n_repeat_words, found[1].base_failed) == (13, 10, True)
    assert (found[2].n_symbols, found[2].n_dup_lines, found[2].word_chars) == (2, 1, 7)
    assert found[3].kept and not found[3].base_failed
    assert judge_quality(odd).count() == odd.count() and judge_quality(empty).count() == 0


def test_mixing_meets_targets_and_reruns_agree(spark, odd, empty):
    docs = documents(spark, [(i, "w " * (i % 9 + 1), None, source) for source, n in (("a", 40), ("b", 4000), (None, 900))
                             for i in range(n * 10, n * 11)])
    plan = mix_plan(docs)
    sums = {r.source: r for r in plan.groupBy("source").agg(F.sum("size").alias("size"), F.sum("taken").alias("taken"),
                                                            F.max("target").alias("target"), F.max("copies").alias("copies")).collect()}
    assert sums["a"].taken == sums["a"].target == 3 * sums["a"].size
    total = sum(r["size"] for r in sums.values())
    assert sum(r.target for r in sums.values()) == pytest.approx(total)
    assert all(abs(r.taken - r.target) <= 20 for r in sums.values()) and max(r.copies for r in sums.values()) == 3
    assert plan.exceptAll(mix_plan(docs.repartition(7))).count() == 0
    assert mix(docs).count() == plan.agg(F.sum("copies")).first()[0] and mix(docs).columns == docs.columns
    unnamed = documents(spark, [(None, text, None, "a") for text in ("one two", "three four", "three four")])
    assert mix_plan(unnamed).count() == 2 and {r.text for r in mix(unnamed).collect()} == {"one two", "three four"}
    assert mix_plan(odd).count() == len(TEXTS) + 1 and mix(empty).count() == 0


def test_archive_round_trip(spark, scratch):
    long_page, short_page = "<p>é</p>" * 20, "<p>x</p>"
    pages = spark.createDataFrame([(3, "u3", long_page), (1, "u1", long_page), (2, "u2", short_page), (4, "u4", short_page),
                                   (5, None, None), (None, "u6", long_page)], "page_id long, url string, html string")
    write_archive(pages, f"{scratch}/archive")
    records = read_archive(spark, f"{scratch}/archive")
    found = collected(records, "page_id")
    assert {i: (r.record_type, r.refers_to) for i, r in found.items()} == {
        1: ("response", None), 2: ("response", None), 3: ("revisit", 1), 4: ("response", None), 5: ("response", None), None: ("revisit", 1)}
    assert all(bytes(found[i].payload).decode() == (html or "") and found[i].url == url for i, url, html in map(tuple, pages.collect()))
    assert found[3].payload_digest == hashlib.sha256(long_page.encode()).hexdigest()
    assert spark.read.parquet(f"{scratch}/archive/payloads").count() == 3


def test_token_files_hold_what_the_tokenizer_gives(spark, odd, scratch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    write_token_files(odd, f"{scratch}/tokens", path)
    tokenizer = Tokenizer.from_file(path)
    start, expected = 0, []
    for doc_id, text in sorted(((r.doc_id, r.text) for r in odd.collect()), key=lambda r: (r[0] is not None, r[0] or 0)):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    found = [tuple(r) for r in read_token_files(spark, f"{scratch}/tokens").orderBy("start").collect()]
    assert found == expected


def test_known_words_with_other_punctuation_are_not_encoded_again():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encoder, tokenizer = PieceEncoder(path), Tokenizer.from_file(path)
    for text in ("Garçon, garçon. GARÇON!", "(garçon) 'garçon'", "it's IT'S ,'s 2nd a<|endoftext|>b <|ENDOFTEXT|>", "e\u0301a\u0327, İx ŉ Σας. 漢字!x ½²ª"):
        assert encoder.encode(text) == np.array(tokenizer.encode(text, add_special_tokens=False).ids, "<u2").tobytes()
    assert [word for word in encoder._words if "gar" in word] == ["garçon"]


def test_byte_bpe_equals_tiktoken_and_round_trips(odd, empty):
    bpe = ByteBpe(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    plain = tiktoken.Encoding("plain", pat_str=PATTERN, mergeable_ranks=bpe.ranks, special_tokens={})
    rows = bpe.encode(odd).select("row.text", "ids", bpe.decode(F.col("ids")).alias("decoded")).collect()
    assert len(rows) == odd.count()
    for row in rows:
        assert row.ids == plain.encode_ordinary(row.text or "")
        assert bytes(row.decoded).decode() == (row.text or "")
    unremembered = bpe.encode(odd, remembered_words=0).select("row.text", "ids").collect()
    assert all(row.ids == plain.encode(row.text or "") for row in unremembered)
    assert bpe.encode(empty).count() == 0


def test_fast_splitter_cuts_like_the_split_pattern():
    every = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x11000)]))
    random = np.random.default_rng(3)
    alphabet = [*"  \n\t'stmdrevl aé1²٣.#!", "\u3000", "\x85", "\x1c", "\u2028", "\u200b", "日", "ñ", "𝒳", "🎉"]
    cut = fast_splitter()
    for text in [every[:0xF000], every, *("".join(random.choice(alphabet, 15)) for _ in range(5000)), *filter(None, TEXTS)]:
        assert cut(text) == regex.findall(SPLIT, text)


def test_workers_get_few_whole_texts_at_once(spark, odd):
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    bpe = ByteBpe(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    for before, after in (("10000", "1000"), ("0", "1000"), ("7", "7")):
        for use in (bpe.encode, near_duplicates, count_trigrams, lambda docs: identify_languages(docs, None)):
            spark.conf.set(setting, before)
            use(odd)
            assert spark.conf.get(setting) == after
    spark.conf.unset(setting)


def test_near_duplicates_equal_brute_force(spark, odd):
    random = np.random.default_rng(5)
    rows, base = [], [f"v{random.integers(10_000)}" for _ in range(120)]
    for i in range(60):
        words = list(base) if i % 3 else [f"v{random.integers(10_000)}" for _ in range(50)]
        for place in random.integers(0, len(words), i % 13):
            words[place] = "edited"
        rows.append((i, " ".join(words), None, None))
    sets = {i: set(shingle_set(text, 2).tolist()) for i, text, _, _ in rows}
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    found = collected(near_duplicates(documents(spark, rows), width=2))
    assert {i: r.component_id for i, r in found.items()} == group
    assert drop_near_duplicates(spark, odd, "").where("doc_id is null").count() == 1
    edge = collected(near_duplicates(odd))
    assert edge[0].n_shingles == 0 and edge[0].kept and edge[1].kept and edge[3].n_shingles == 1


def test_pairs_of_a_large_bucket_are_formed_in_several_tasks(spark):
    labels = {i: 0 if i < 40 else i // 2 for i in range(300)}
    shared = spark.createDataFrame([(7, i) for i in labels] + [(8, 1), (8, 50), (9, 60), (9, 61)], "bucket long, id long")
    pairs = _between_groups(shared, spark.createDataFrame(list(labels.items()), "node long, label long"))
    assert re.search(r"hashpartitioning\(bucket#\w+, slice#\w+", pairs._jdf.queryExecution().executedPlan().toString())
    assert {frozenset(pair) for pair in pairs.collect()} == {frozenset((a, b)) for a in labels for b in labels if labels[a] != labels[b]}


def test_sketches_do_not_depend_on_the_batch():
    texts = pa.record_batch({"id": pa.array(range(len(TEXTS))), "text": pa.array(TEXTS)})
    together, = _sketches(2, 1)([texts])
    for i in range(len(TEXTS)):
        alone, = _sketches(2, 1)([texts.slice(i, 1)])
        assert alone.equals(together.slice(i, 1))
    row = together.slice(4, 1).to_pylist()[0]
    assert row["n_shingles"] == 2 and len(row["bands"]) == 64 and len(row["signature"]) == 8
    assert together.column("n_shingles").to_pylist()[:3] == [0, 0, 0]
    nothing, = _sketches(2, 1)([texts.slice(0, 0)])
    assert len(nothing) == 0 and nothing.schema == together.schema


def test_languages_of_held_out_sentences(spark, odd):
    samples = {"en": "the cat sat on the mat and looked at the birds that were singing in the old tree near the house",
               "de": "die katze sitzt auf der matte und schaut auf die vögel die im alten baum neben dem haus singen"}
    docs = documents(spark, [(i, " ".join(text.split()[i % 7:]), lang, None) for lang, text in samples.items() for i in range(40)])
    models = learn_models(docs)
    tests = documents(spark, [(1, "the birds sat in that house", None, None), (2, "der vögel baum und das haus", None, None),
                              (3, "12 ?", None, None), (4, None, None, None), (5, "Привет мир как дела", None, None)])
    found = {r.doc_id: r for r in identify_languages(tests, models).select("row.doc_id", "found.*").collect()}
    assert [found[i].language for i in (1, 2, 3, 4)] == ["en", "de", "und", "und"]
    assert found[5].rejected and all(0 <= r.score <= 1 for r in found.values())
    assert keep_identified(docs, models).count() == 80 and identify_languages(odd, models).count() == odd.count()
    nothing = learn_models(docs.where("lang is null"))
    assert nothing is None and learn_models(docs.limit(0)) is None
    assert {r.found.language for r in identify_languages(tests, nothing).collect()} == {"und"}
    assert {r.doc_id for r in keep_identified(tests, nothing).collect()} == {1, 2, 5}


def test_languages_keep_rare_trigrams_and_accept_what_few_texts_show(spark):
    han = "".join(chr(0x4E00 + i * 7919 % 20_000) for i in range(20_000))
    rare = "kissa istuu matolla ja katsoo lintuja jotka laulavat vanhassa puussa talon lähellä"
    docs = documents(spark, [(1, han, "zh", None), (2, han[::-1], "zh", None), (3, rare, "fi", None), (4, rare, "fi", None)])
    models = learn_models(docs)
    assert models.languages == ["fi", "zh"] and len(models.trigrams[0]) > 40_000 and len(models.characters[0]) > 20_000
    tests = documents(spark, [(1, "kissa katsoo lintuja ja istuu puussa talon lähellä", None, None), (2, "Привет мир как дела", None, None)])
    assert [r.doc_id for r in keep_identified(tests, models).collect()] == [1]


def test_repeated_and_edited_lines_go(spark, odd, empty):
    line = "one two three four five six seven eight nine ten eleven"
    rows = [(1, f"{line}\nshort line\nkept only here by the first text", None, None),
            (2, f"{line.replace('six', 'SIX')}\nshort line\n{line} twelve", None, None),
            (3, f"{line.replace('two ', '')}\n{line.replace('two', '2').replace('ten', '10')}", None, None),
            (4, line, None, None)]
    found = {r.doc_id: r for r in drop_repeated_lines(documents(spark, rows)).select("row.*", "n_removed").collect()}
    assert found[1].text == rows[0][1] and found[2].text == "short line" and found[4].text == ""
    assert found[3].text == line.replace("two", "2").replace("ten", "10") and found[3].n_removed == 1
    short = documents(spark, [(1, "read more about our news", None, None), (2, "read more about the news\nread more", None, None)])
    assert {r.text for r in drop_repeated_lines(short).select("row.text").collect()} == {"read more about our news", "read more"}
    assert drop_repeated_lines(odd).count() == odd.count() and drop_repeated_lines(empty).count() == 0


def test_only_keys_that_lines_share_are_kept(spark, monkeypatch):
    stored = []

    def store(table):
        stored.append(cut_lineage(table))
        return stored[-1]

    monkeypatch.setattr(line_dedup, "cut_lineage", store)
    rows = [(i, "one two three four " + " ".join(f"w{i}x{j}" for j in range(4)), None, None) for i in range(50)]
    edited = (50, rows[0][1].replace("w0x3", "other"), None, None)
    removed = drop_repeated_lines(documents(spark, [*rows, edited])).where("n_removed > 0").select("row.doc_id").collect()
    assert [r.doc_id for r in removed] == [50]
    # Both lines have the same key without the last word, and without its place too.
    assert [table.count() for table in stored if "key" in table.columns] == [4]


def test_search_equals_scores_of_all_documents(spark, odd, empty):
    random = np.random.default_rng(3)
    texts = [" ".join(f"t{w}" for w in random.zipf(1.4, 30) % 200) for _ in range(300)]
    docs = documents(spark, [(i, text, None, None) for i, text in enumerate(texts)])
    found = search(build_index(docs), docs.where("doc_id % 50 = 0"), k=5).collect()
    counts = [{w: text.split().count(w) for w in set(text.split())} for text in texts]
    frequency = {w: sum(w in c for c in counts) for c in counts for w in c}
    for query in range(0, 300, 50):
        scores = [sum(n * np.log1p((300 - frequency[w] + 0.5) / (frequency[w] + 0.5)) * c[w] * 2.2 / (c[w] + 1.2)
                      for w, n in counts[query].items() if w in c) for c in counts]
        best = sorted((r.rank, r.score) for r in found if r.query_id == query)
        assert [s for _, s in best] == pytest.approx(sorted(scores, reverse=True)[:5], abs=2e-6)
    assert search(build_index(empty), odd).count() == 0 and search(build_index(odd), empty).count() == 0


def test_a_shard_returns_few_of_many_copies(spark):
    docs = documents(spark, [(i, "same few words", None, None) for i in range(400)] + [(400, "other words", None, None)])
    found = search(build_index(docs.repartition(90)), docs.where("doc_id % 50 = 0"), k=3).collect()
    best = {query: [r.doc_id for r in sorted(found, key=lambda r: r.rank) if r.query_id == query] for query in range(0, 401, 50)}
    assert best.pop(400) == [400, 0, 1] and all(ids == [0, 1, 2] for ids in best.values())

    shard = {"ids": np.arange(400)[::-1], "lengths": np.ones(400, np.int32), "terms": np.array([7]), "offsets": np.array([0, 400]),
             "posting_docs": np.arange(400), "posting_times": np.ones(400)}
    query = Queries(np.array([5]), np.array([0, 1]), np.array([0]), np.array([2.0]), np.array([7]), np.array([0]))
    last = np.zeros(1), np.array([1000])
    assert [ids.tolist() for _, ids, _ in best_in_shard(shard, query, 1.0, 3, *last)] == [[0, 1, 2]]
    assert last[1][0] == 2 and [ids.tolist() for _, ids, _ in best_in_shard(shard, query, 1.0, 3, *last)] == [[0, 1]]
