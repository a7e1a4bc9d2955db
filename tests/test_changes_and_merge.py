"""Snapshot comparison and set-by-set review merges on rows built here."""

import datetime as dt

from catalog_analytics.plans.changes import snapshot_changes
from catalog_analytics.plans.reviews import merge_review_batch
from catalog_analytics.sources.tables import REVIEW_SCHEMA


def test_snapshot_changes(spark):
    ddl = "set_num string, name string, num_parts long, inserted_at string"
    before = spark.createDataFrame([("1-1", "A", 10, "t0"), ("2-1", "B", None, "t0"), ("3-1", "C", 5, "t0")], ddl)
    after = spark.createDataFrame([("1-1", "A", 10, "t1"), ("2-1", "B", 7, "t1"), ("4-1", "D", 1, "t1")], ddl)
    got = {r.set_num: (r.change, list(r.changed_columns)) for r in snapshot_changes(before, after, "set_num").collect()}
    assert got == {"2-1": ("changed", ["num_parts"]), "3-1": ("removed", []), "4-1": ("added", [])}


def test_review_merge_replaces_whole_sets_and_is_idempotent(spark):
    def rows(items):
        return spark.createDataFrame([(s, u, None, None, None, None, None, f) for s, u, f in items], REVIEW_SCHEMA)
    stored = rows([("a", "a1", "2024-01-01"), ("a", "a2", "2024-01-02"), ("b", "b1", "2024-01-01"),
                   (None, "n1", None)])
    batch = rows([("a", "a3", "2024-08-01"), (None, "n2", None), ("c", "c1", "2024-08-02")])
    once = merge_review_batch(stored, batch)
    twice = merge_review_batch(once, batch)
    expected = [("a", "a3"), ("b", "b1"), ("c", "c1"), (None, "n2")]
    assert sorted(((r.set_num, r.review_url) for r in once.collect()), key=str) == sorted(expected, key=str)
    assert sorted(map(tuple, twice.collect()), key=str) == sorted(map(tuple, once.collect()), key=str)


def test_version_history_of_several_exports(spark, scratch):
    """Sets that change, go and come back, and an export applied twice."""
    from catalog_analytics.plans.changes import apply_export
    spark.sql(f"CREATE DATABASE versions_test LOCATION '{scratch}/versions_test.db'")

    def week(day, *sets):
        rows = [(n, name, 2020, None, 1, "", dt.datetime(2024, 1, day, 7, i)) for i, (n, name) in enumerate(sets)]
        export = spark.createDataFrame(rows, "set_num string, name string, year long, theme_id long, num_parts long, img_url string, inserted_at timestamp")
        stored = apply_export(spark, export, f"{scratch}/versions", "versions_test").collect()
        return {(r.set_num, r.name, r.valid_from.day, r.valid_to and r.valid_to.day) for r in stored}

    week(1, ("a", "A"), ("b", "B"))
    week(8)
    second = week(15, ("a", "A "), ("c", "C"))
    assert second == {("a", "A", 1, 15), ("a", "A ", 15, None), ("b", "B", 1, 15), ("c", "C", 15, None)}
    assert week(15, ("a", "A "), ("c", "C")) == second
    assert week(22, ("a", "A "), ("b", "B")) == {("a", "A", 1, 15), ("a", "A ", 15, None), ("b", "B", 1, 15), ("b", "B", 22, None), ("c", "C", 15, 22)}
