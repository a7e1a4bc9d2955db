"""Buildable sets, price periods and price matches on hand-worked rows and
against plain Python versions."""

import datetime as dt
import json
import random
import re

from catalog_analytics import jobs
from catalog_analytics.operators.edit_distance import close_texts
from catalog_analytics.plans.drift import response_field_drift
from catalog_analytics.plans.parts import buildable_sets, part_alternate_groups
from catalog_analytics.plans.prices import price_match_audit
from catalog_analytics.plans.trends import set_price_periods
from catalog_analytics.sources.tables import RESPONSE_SCHEMA


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(row[-1] + 1, last[j] + 1, last[j - 1] + (x != y)))
    return row[-1]


def test_a_collection_builds_with_interchangeable_parts(spark):
    sets = spark.createDataFrame([("own-1",), ("all-1",), ("half-1",), ("none-1",), ("spares-1",)], "set_num string")
    inventories = spark.createDataFrame([(1, 1, "own-1"), (2, 1, "all-1"), (3, 1, "half-1"), (4, 1, "none-1"), (5, 1, "spares-1"),
                                         (6, 1, "fig-1"), (7, 2, "all-1")], "id long, version long, set_num string")
    lines = spark.createDataFrame([
        (1, "brick", 1, 3, "False"), (1, "brick", 1, 1, "True"), (1, "axle-b", 4, 2, "False"),
        (2, "brick", 1, 99, "False"),  # an outdated version
        (7, "brick", 1, 2, "False"), (7, "brick", 1, 2, "False"), (7, "axle-c", 4, 2, "False"), (7, "brick", 1, 9, "True"),
        (3, "axle-a", 4, 1, "False"), (3, "axle-b", 4, 2, "False"), (3, "axle-a", 9999, 3, "False"),
        (4, "plate", 1, 5, ""), (5, "brick", 1, 5, "True"), (5, "plate", 1, 0, "False"), (6, "brick", 1, 1, "False")],
        "inventory_id long, part_num string, color_id long, quantity long, is_spare string")
    parts = spark.createDataFrame([("brick",), ("plate",), ("axle-a",), ("axle-b",)], "part_num string")
    links = spark.createDataFrame([("A", "axle-a", "axle-b"), ("M", "axle-c", "axle-b"), ("P", "brick", "plate")],
                                  "rel_type string, child_part_num string, parent_part_num string")
    owned = spark.createDataFrame([("own-1",), ("own-1",)], "set_num string")
    found = buildable_sets(owned, sets, inventories, lines, part_alternate_groups(parts, links))
    assert {tuple(row) for row in found.collect()} == {("all-1", 6, 6, 0, 1.0), ("half-1", 6, 2, 2, 2 / 6), ("none-1", 5, 0, 1, 0.0)}


def test_chosen_sets_are_owned(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    everything = [row.set_num for row in jobs.stage_sets(spark, root).collect()]
    assert jobs.buildable_sets_from_collection(spark, root, everything).count() == 0
    assert {row.available_pieces for row in jobs.buildable_sets_from_collection(spark, root, []).collect()} == {0}


def test_price_periods(spark):
    months = [dt.date(2024, m, 1) for m in (1, 2, 4, 5, 6, 7)]
    rows = [(1, months[i], price) for i, price in enumerate([10.0, 10.0, 10.0, None, None, 10.0])]
    rows += [rows[0], (1, months[3], None), (1, months[5], 9.0), (1, None, 5.0), (2, months[0], 0.0)]
    staged = spark.createDataFrame([(i, m, p, None, None, None, None) for i, m, p in rows],
                                   "brickset_set_id long, price_date date, de_retail_price_eur double, us_retail_price_usd double, "
                                   "uk_retail_price_gbp double, ca_retail_price_cad double, pl_retail_price_pln double")
    found = set_price_periods(staged).where("country = 'de'").drop("country").collect()
    assert {tuple(row) for row in found} == {(1, 10.0, months[0], months[3], 3), (1, None, months[3], months[5], 2),
                                             (1, 10.0, months[5], None, 1), (2, 0.0, months[0], None, 1)}
    assert set_price_periods(staged).where("country = 'us'").count() == 2


def test_close_texts_finds_every_pair(spark):
    """All pairs of made-up texts, short and empty ones and emoji included."""
    chance = random.Random(5)
    texts = ["", "a", "ab", "🎉", "é🎉", "a🎉b"] + ["".join(chance.choice("abé🎉") for _ in range(chance.randrange(9))) for _ in range(150)]
    frame = spark.createDataFrame([(t, i % 2) for i, t in enumerate(texts)], "text string, g int")
    for most in (0, 1, 2, 3):
        pairs = close_texts(frame, frame.withColumnRenamed("text", "other_text"), ["g"], most).select("g", "text", "other_text", "distance")
        found = {tuple(row) for row in pairs.collect()}
        assert found == {(i % 2, a, b, edits(a, b)) for i, a in enumerate(texts) for b in texts[i % 2::2] if edits(a, b) <= most}


def test_wrong_prices_and_better_ones(spark):
    sets = spark.createDataFrame([("10-1", "Fire  Station ", 2000), ("11-1", "Castle", 2001), ("fig-1", "Pirate", 2002), ("fig-2", "Wizard", 2002),
                                  ("12", "Boat", 2003), ("13-1", "Boat", 2003), ("14-1", "Boat", None)], "set_num string, name string, year long")
    prices = spark.createDataFrame([("10", "fire station", 2000), ("11", "Castle", 1999), ("fig", "Knight", 2002), ("77", "pirates", 2002), ("76", "Pirat", 2002),
                                    ("12", None, 2003), ("9", "Boats", 2003), ("80", "boat", 2003), ("14", "Boat", None)],
                                   "set_num string, set_name string, release_year long")
    assert {tuple(row) for row in price_match_audit(sets, prices).collect()} == {
        ("10-1", "10", 0, True, None), ("11-1", "11", 0, False, None), ("fig-1", "fig", 5, False, "76"), ("fig-2", "fig", 6, False, None),
        ("12", "12", None, False, "80"), ("14-1", "14", 0, False, None)}


def test_price_matches_of_all_sets(spark, data_dir):
    for folder in ("sf0.001", "odd"):
        root = f"{data_dir}/{folder}"
        prices = [(p.set_num, p.release_year, p.set_name and re.sub(" +", " ", p.set_name.lower()).strip(" "))
                  for p in jobs.dedupe_set_prices(spark, root).select("set_num", "release_year", "set_name").collect()]
        by_number = {number: (year, name) for number, year, name in prices}
        found = {row.set_num: tuple(row)[1:] for row in jobs.price_match_audit(spark, root).collect()}
        expected = {}
        for row in jobs.stage_sets(spark, root).collect():
            number, name = row.set_num.split("-")[0], re.sub(" +", " ", row.set_name.lower()).strip(" ")
            if number in by_number:
                year, given = by_number[number]
                distance = None if given is None else edits(name, given)
                fits = distance is not None and distance <= 2 and year == row.release_year and year is not None
                near = [(edits(name, other), n) for n, y, other in prices if not fits and other is not None and y == row.release_year
                        and y is not None and abs(len(other) - len(name)) <= 2]
                better = min((pair for pair in near if pair[0] <= 2), default=(0, None))[1]
                expected[row.set_num] = (number, distance, fits, better)
        assert found == expected


def test_every_field_and_type_is_listed(spark):
    noon = dt.datetime(2024, 5, 2, 12)
    bodies = [{"a": 1, "A": "x", "list": [1, None, {"b": [True]}, "s", []], "ü": {}}, {"a": None, "list": [2, 3]}, {"a": 10 ** 400, "é": 0.5}]
    rows = [("k", 1, 200, None, json.dumps(body), noon + dt.timedelta(days=i)) for i, body in enumerate(bodies)]
    rows += [("k", 1, 200, None, '{"a": 1, "\\u00e9": -1e3}', noon), ("k", 1, 500, None, '{"z": 1}', noon)]
    rows += [("k", 1, 200, None, body, noon) for body in ("[1]", "1", "", "{", '{"z": NaN}', '{"z": 1} x', None, "[" * 100_000)]
    found = {(r.field_path, r.value_type): tuple(r)[2:] for r in response_field_drift(spark.createDataFrame(rows, RESPONSE_SCHEMA)).collect()}
    day = noon.date()
    later = day + dt.timedelta(days=1), day + dt.timedelta(days=2)
    assert found == {
        ("a", "number"): (3, 3, day, later[1]), ("a", "null"): (1, 1, later[0], later[0]), ("A", "string"): (1, 1, day, day),
        ("list", "array"): (2, 2, day, later[0]), ("list[]", "number"): (3, 2, day, later[0]), ("list[]", "null"): (1, 1, day, day),
        ("list[]", "object"): (1, 1, day, day), ("list[]", "string"): (1, 1, day, day), ("list[]", "array"): (1, 1, day, day),
        ("list[].b", "array"): (1, 1, day, day), ("list[].b[]", "boolean"): (1, 1, day, day), ("ü", "object"): (1, 1, day, day),
        ("é", "number"): (2, 2, day, later[1])}
