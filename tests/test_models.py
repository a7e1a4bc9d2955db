"""Statistical models: exact solutions checked against dense solves, and
learned models checked against their quality laws on held-out rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from catalog_analytics import jobs
from catalog_analytics.functions.casts import text_to_double
from catalog_analytics.functions.urls import url_host


def test_site_bias_matches_dense_ridge_solution(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    got = {r.set_num: r for r in jobs.site_bias_adjusted_ratings(spark, root).collect()}
    obs = (spark.read.parquet(f"{root}/reviews.parquet")
           .select("set_num", F.coalesce(url_host("review_url"), F.lit("-")).alias("host"),
                   text_to_double("rating_converted").alias("r"))
           .where("r IS NOT NULL").toPandas())
    mu = obs.r.mean()
    sets = sorted(obs.set_num.unique())
    hosts = sorted(obs.host.unique())
    si = {s: i for i, s in enumerate(sets)}
    hi = {h: len(sets) + i for i, h in enumerate(hosts)}
    size = len(sets) + len(hosts)
    a = np.eye(size)
    b = np.zeros(size)
    for s, h, r in zip(obs.set_num, obs.host, obs.r):
        i, j = si[s], hi[h]
        a[i, i] += 1
        a[j, j] += 1
        a[i, j] += 1
        a[j, i] += 1
        b[i] += r - mu
        b[j] += r - mu
    x = np.linalg.solve(a, b)
    assert set(got) == set(sets)
    for s in sets:
        assert got[s].set_effect == pytest.approx(x[si[s]], abs=1e-7)
        assert got[s].adjusted_rating == pytest.approx(mu + x[si[s]], abs=1e-7)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_review_rating_model_beats_mean(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    out = jobs.predict_review_rating(spark, root).toPandas()
    reviews = spark.read.parquet(f"{root}/reviews.parquet")
    labelled = (reviews.select("review_url", "snippet", text_to_double("rating_converted").alias("y"))
                .where("snippet IS NOT NULL AND snippet <> 'None' AND y IS NOT NULL"))
    held = F.coalesce(F.substring("review_url", -1, 1).isin("0", "1"), F.lit(False))
    assert len(out) == labelled.where(held).count()
    mean_train = labelled.where(~held).agg(F.avg("y")).first()[0]
    assert out.predicted.notna().all()
    mae = np.mean(np.abs(out.actual - out.predicted))
    assert mae <= 0.85 * np.mean(np.abs(out.actual - mean_train))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_price_model_beats_median(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    out = jobs.predict_set_price_eur(spark, root).toPandas()
    rows = jobs.dedupe_set_prices(spark, root).where("de_retail_price_eur > 0 AND n_pieces IS NOT NULL")
    held = F.substring("set_num", -1, 1).isin("3", "7")
    assert len(out) == rows.where(held).count()
    train = np.array([r[0] for r in rows.where(~held).select("de_retail_price_eur").collect()])
    assert (out.predicted > 0).all()
    mae = np.mean(np.abs(out.actual - out.predicted))
    assert mae <= 0.6 * np.mean(np.abs(out.actual - np.median(train)))


def test_clusters_are_stable_lloyd_partitions(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    out = jobs.cluster_sets_by_profile(spark, root).toPandas()
    sets = spark.read.parquet(f"{root}/catalog_sets.parquet").toPandas()
    prices = jobs.dedupe_set_prices(spark, root).select("set_num", "lowest_international_retail_price_eur").toPandas()
    lowest = dict(zip(prices.set_num, prices.lowest_international_retail_price_eur))
    pts = []
    for s, n, y in zip(sets.set_num, sets.num_parts, sets.year):
        p = lowest.get(s.split("-")[0])
        if n is not None and n > 0 and y == y and y is not None and p is not None and p > 0:
            pts.append((s, np.log1p(n), float(y), np.log(p)))
    names = [p[0] for p in pts]
    feats = np.array([p[1:] for p in pts])
    z = (feats - feats.mean(axis=0)) / feats.std(axis=0)
    assert sorted(out.set_num) == sorted(names)
    label = dict(zip(out.set_num, out.cluster))
    lab = np.array([label[n] for n in names])
    assert set(lab) == set(range(8))
    centres = np.array([z[lab == c].mean(axis=0) for c in range(8)])
    d = ((z[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)
    nearest = d.argmin(axis=1)
    assert (d[np.arange(len(z)), lab] <= d[np.arange(len(z)), nearest] + 1e-9).all()


def test_sliced_rank_equals_window_rank(spark):
    import random

    from pyspark.sql import Window

    from catalog_analytics.operators.selection import rank_within_groups
    rng = random.Random(1)
    rows = [("hot", float(rng.randint(0, 300))) for _ in range(3000)]
    rows += [("cold", float(rng.randint(0, 5))) for _ in range(40)] + [(None, 1.0), (None, 1.0), (None, 0.5)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = rank_within_groups(df, ["g"], "v", "r", "n", slices=16)
    want = df.select("g", "v", F.rank().over(Window.partitionBy("g").orderBy("v")).cast("int").alias("r"),
                     F.count("*").over(Window.partitionBy("g")).alias("n"))
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)


def _profiled(spark, rows):
    """Clusters of made-up sets given as (set number, parts, year, price)."""
    from catalog_analytics.plans.models import cluster_sets_by_profile
    sets = spark.createDataFrame([r[:3] for r in rows], "set_num string, num_parts long, year long")
    prices = spark.createDataFrame([(r[0].split("-")[0], r[3]) for r in rows],
                                   "set_num string, lowest_international_retail_price_eur double")
    return {r.set_num: r.cluster for r in cluster_sets_by_profile(sets, prices).collect()}


def test_fewer_different_sets_than_clusters(spark):
    rows = [(f"{10 * kind + copy}-1", 10 ** (kind + 1), 1990 + kind, 5.0 * (kind + 1))
            for kind in range(4) for copy in range(5)]
    got = _profiled(spark, rows)
    assert len(got) == 20
    by_kind = [{got[f"{10 * kind + copy}-1"] for copy in range(5)} for kind in range(4)]
    assert all(len(c) == 1 for c in by_kind) and len(set.union(*by_kind)) == 4


def test_one_pass_serves_many_cluster_steps(spark, monkeypatch):
    from catalog_analytics.plans import models
    random = np.random.default_rng(4)
    rows = [(f"{i}-1", int(n), int(year), float(price)) for i, (n, year, price) in enumerate(zip(
        random.lognormal(5, 1, 3000) + 1, random.integers(1960, 2024, 3000), random.lognormal(3, 1, 3000)))]
    passes = []
    nearest = models._nearest
    monkeypatch.setattr(models, "_nearest", lambda *args: passes.append(1) or nearest(*args))
    whole = _profiled(spark, rows)
    assert len(whole) == 3000 and len(passes) <= 3
    monkeypatch.setattr(models, "BORDER_POINTS", 100)
    assert _profiled(spark, rows) == whole
