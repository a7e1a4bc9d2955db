"""Approximate queries stay within their stated error against exact answers
computed by DuckDB over the same tables."""

import math

import pytest

from catalog_analytics import jobs

from .helpers import duckdb_frame, duckdb_over

FOLDERS = ["sf0.01", "odd"]


def _rank_ok(sorted_values, q, value):
    n = len(sorted_values)
    target = max(1, math.ceil(q * n))
    slack = n // 100
    lo, hi = max(1, target - slack), min(n, target + slack)
    return value in sorted_values[lo - 1:hi]


@pytest.mark.parametrize("folder", FOLDERS)
def test_theme_rating_quartiles_within_rank_allowance(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    got = jobs.approx_theme_rating_quantiles(spark, root).toPandas()
    con = duckdb_over(root)
    exact = duckdb_frame(con, """
        SELECT s.theme_id, list_sort(list(TRY_CAST(r.rating_converted AS DOUBLE))) AS vals
        FROM reviews r LEFT JOIN catalog_sets s ON s.set_num = r.set_num
        WHERE regexp_full_match(r.rating_converted, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?')
        GROUP BY s.theme_id""")
    by_theme = {(None if t != t else t): list(v) for t, v in zip(exact.theme_id, exact.vals)}
    assert len(got) == len(by_theme)
    for row in got.itertuples():
        key = None if row.theme_id != row.theme_id else row.theme_id
        vals = by_theme[key]
        assert row.n_ratings == len(vals)
        assert row.p25 <= row.p50 <= row.p75
        for q, v in ((0.25, row.p25), (0.5, row.p50), (0.75, row.p75)):
            assert _rank_ok(vals, q, v)


@pytest.mark.parametrize("folder", FOLDERS)
def test_distinct_parts_per_theme_within_five_percent(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    got = {r.root_theme_id: r for r in jobs.approx_distinct_parts_per_theme(spark, root).collect()}
    exact_roots = {r.theme_id: r.root_theme_id
                   for r in jobs.theme_ancestry(spark, root).where("status <> 'cycle'").collect()}
    con = duckdb_over(root)
    lines = duckdb_frame(con, """
        SELECT s.theme_id, p.part_num FROM inventory_parts p
        JOIN inventories i ON i.id = p.inventory_id JOIN catalog_sets s ON s.set_num = i.set_num""")
    groups: dict = {}
    for theme, part in zip(lines.theme_id, lines.part_num):
        theme = None if theme != theme else theme
        groups.setdefault(exact_roots.get(theme), []).append(part)
    assert set(got) == set(groups)
    for root_id, parts in groups.items():
        assert got[root_id].line_count == len(parts)
        exact = len(set(parts))
        assert abs(got[root_id].distinct_parts - exact) <= 0.05 * exact


def test_profile_counts_exact_and_distinct_close(spark, data_dir):
    root = f"{data_dir}/odd"
    got = jobs.profile_raw_columns(spark, root).toPandas()
    con = duckdb_over(root)
    for row in got.itertuples():
        exact = con.execute(
            f'SELECT count(*), count(*) FILTER (WHERE "{row.column_name}" IS NULL), '
            f'count(DISTINCT "{row.column_name}") FROM {row.table_name}').fetchall()[0]
        assert row.row_count == exact[0]
        assert row.null_count == exact[1]
        assert abs(row.distinct_values - exact[2]) <= 0.05 * exact[2]


@pytest.mark.parametrize("folder", FOLDERS)
def test_theme_price_quantiles_within_rank_allowance(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    got = jobs.approx_theme_price_quantiles(spark, root).collect()
    values: dict = {}
    for r in jobs.dedupe_set_prices(spark, root).select("theme_name", "lowest_international_retail_price_eur").collect():
        if r[1] is not None:
            values.setdefault(r[0], []).append(r[1])
    assert {r.theme_name for r in got} == set(values)
    for r in got:
        vals = sorted(values[r.theme_name])
        assert r.n_sets == len(vals)
        assert r.p50 <= r.p90
        assert _rank_ok(vals, 0.5, r.p50) and _rank_ok(vals, 0.9, r.p90)


def test_theme_price_trends_within_rank_allowance(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    got = jobs.theme_price_trends(spark, root).collect()
    values: dict = {}
    prices = jobs.dedupe_set_prices(spark, root).select(
        "theme_name", "release_year", "n_pieces", "lowest_international_retail_price_eur").collect()
    for theme, year, pieces, low in prices:
        if low is not None and pieces is not None and pieces > 0:
            values.setdefault((theme, year), []).append(low / pieces)
    assert {(r.theme_name, r.release_year) for r in got} == set(values)
    for r in got:
        vals = sorted(values[(r.theme_name, r.release_year)])
        assert r.priced_sets == len(vals)
        assert r.p25_price_per_piece <= r.median_price_per_piece <= r.p75_price_per_piece
        for q, v in ((0.25, r.p25_price_per_piece), (0.5, r.median_price_per_piece), (0.75, r.p75_price_per_piece)):
            assert _rank_ok(vals, q, v)
