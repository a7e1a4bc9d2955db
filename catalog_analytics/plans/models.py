"""Statistical models over reviews, prices and sets.

* ``rating_scale_calibration`` -- least-squares line per reviewing site from
  each site's own scale to the converted score, from centred sums.
* ``site_bias_adjusted_ratings`` -- ridge-penalised additive model
  rating = mu + set effect + site effect, fitted jointly by
  conjugate gradient over per (set, site) cells.
* ``predict_review_rating`` -- ridge regression on hashed TF-IDF features of
  the snippet text.
* ``predict_set_price_eur`` -- ridge regression of the log German euro price on
  log size, figures, year and workbook categories.
* ``cluster_sets_by_profile`` -- k-means on standardised size, year and price,
  refined with Lloyd steps until assignments are stable.

Only model parameters whose number is bounded by the model (coefficients, k
centroids) and, for clusters, at most ``BORDER_POINTS`` points reach the driver
between iterations.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF, IDF, OneHotEncoder, RegexTokenizer, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.casts import text_to_double
from ..functions.keys import base_set_number
from ..functions.urls import url_host
from ..operators.checkpoint import cut_lineage

NULL_HOST = "\u0000no host"


# Calibration ---------------------------------------------------------------------

def rating_scale_calibration(raw_reviews: DataFrame) -> DataFrame:
    """Per site with at least two observations and a non-constant own scale:
    slope and intercept of converted = intercept + slope * original, and r2."""
    obs = (raw_reviews.select(url_host("review_url").alias("host"),
                              text_to_double("rating_original").alias("x"),
                              text_to_double("rating_converted").alias("y"))
           .where(F.col("x").isNotNull() & F.col("y").isNotNull())
           .withColumn("g", F.coalesce("host", F.lit(NULL_HOST))))
    means = obs.groupBy("g").agg(F.count("*").alias("n"), F.avg("x").alias("mx"), F.avg("y").alias("my"),
                                 F.min("x").alias("x_lo"), F.max("x").alias("x_hi"),
                                 F.min("y").alias("y_lo"), F.max("y").alias("y_hi"))
    sums = (obs.join(means, "g")
            .groupBy("g", "host", "n", "mx", "my", "x_lo", "x_hi", "y_lo", "y_hi")
            .agg(F.sum((F.col("x") - F.col("mx")) ** 2).alias("sxx"),
                 F.sum((F.col("x") - F.col("mx")) * (F.col("y") - F.col("my"))).alias("sxy"),
                 F.sum((F.col("y") - F.col("my")) ** 2).alias("syy")))
    slope = F.col("sxy") / F.col("sxx")
    return (sums.where((F.col("n") >= 2) & (F.col("x_lo") < F.col("x_hi")))
            .select("host", "n", slope.alias("slope"), (F.col("my") - slope * F.col("mx")).alias("intercept"),
                    F.when(F.col("y_lo") == F.col("y_hi"), F.lit(None).cast("double"))
                    .otherwise(F.least(F.lit(1.0), (F.col("sxy") * F.col("sxy")) / (F.col("sxx") * F.col("syy"))))
                    .alias("r2")))


# Site bias ----------------------------------------------------------------------

def site_bias_adjusted_ratings(raw_reviews: DataFrame, tolerance: float = 1e-13) -> DataFrame:
    """Set ratings adjusted for site harshness: minimises the squared error of
    rating - mu - s[set] - h[site] plus the squares of all effects.

    Ratings are first reduced to (set, site) cells of count and residual sum.
    Eliminating the set effects leaves a symmetric positive definite system
    with one unknown per site, solved by conjugate gradient: every step is
    one distributed pass over the cells, and the method finishes in at most
    as many steps as there are sites. The set effects then follow in one pass.
    Vectors over sites stay DataFrames. Raises if the solver does not converge.
    """
    obs = (raw_reviews.select("set_num", F.coalesce(url_host("review_url"), F.lit(NULL_HOST)).alias("host"),
                              text_to_double("rating_converted").alias("r"))
           .where(F.col("r").isNotNull()))
    empty = obs.select("set_num", F.lit(0).cast("long").alias("n_ratings"),
                       *[F.lit(None).cast("double").alias(c) for c in ("raw_mean", "adjusted_rating", "set_effect")])
    mu = obs.agg(F.avg("r")).first()[0]
    if mu is None:
        return empty.limit(0)
    cells = cut_lineage(obs.groupBy("set_num", "host")
                        .agg(F.count("*").alias("n"), F.sum(F.col("r") - F.lit(mu)).alias("e")))
    per_set = cut_lineage(cells.groupBy("set_num").agg(F.sum("n").alias("n_j"), F.sum("e").alias("e_j")))
    per_host = cut_lineage(cells.groupBy("host").agg(F.sum("n").alias("n_k"), F.sum("e").alias("e_k")))
    h = _site_effects(cells, per_set, per_host, tolerance)
    spread = (cells.join(h, "host").groupBy("set_num").agg(F.sum(F.col("n") * F.col("h")).alias("nh"))
              .join(per_set, "set_num")
              .select("set_num", ((F.col("e_j") - F.col("nh")) / (F.col("n_j") + 1)).alias("s")))
    raw = obs.groupBy("set_num").agg(F.count("*").alias("n_ratings"), F.avg("r").alias("raw_mean"))
    return (raw.join(spread, "set_num")
            .select("set_num", "n_ratings", "raw_mean", (F.lit(mu) + F.col("s")).alias("adjusted_rating"),
                    F.col("s").alias("set_effect")))


def _apply_site_system(cells: DataFrame, per_set: DataFrame, per_host: DataFrame, v: DataFrame) -> DataFrame:
    """``(host, av)``: the reduced system applied to the site vector ``(host, v)``:
    (n_k + 1) v_k - sum over sets j of n_jk * (sum_l n_jl v_l) / (n_j + 1)."""
    t = (cells.join(v, "host").groupBy("set_num").agg(F.sum(F.col("n") * F.col("v")).alias("nv"))
         .join(per_set, "set_num").select("set_num", (F.col("nv") / (F.col("n_j") + 1)).alias("t")))
    back = cells.join(t, "set_num").groupBy("host").agg(F.sum(F.col("n") * F.col("t")).alias("x"))
    return (per_host.join(v, "host").join(back, "host", "left")
            .select("host", ((F.col("n_k") + 1) * F.col("v") - F.coalesce("x", F.lit(0.0))).alias("av")))


def _site_rhs(cells: DataFrame, per_set: DataFrame, per_host: DataFrame) -> DataFrame:
    """``(host, b)``: residual sum of each site minus what the set effects absorb."""
    shrunk = per_set.select("set_num", (F.col("e_j") / (F.col("n_j") + 1)).alias("t"))
    back = cells.join(shrunk, "set_num").groupBy("host").agg(F.sum(F.col("n") * F.col("t")).alias("x"))
    return per_host.join(back, "host", "left").select(
        "host", (F.col("e_k") - F.coalesce("x", F.lit(0.0))).alias("b"))


def _site_effects(cells: DataFrame, per_set: DataFrame, per_host: DataFrame, tolerance: float) -> DataFrame:
    """Conjugate gradient with every vector a ``(host, value)`` DataFrame; only
    scalars (dot products) reach the driver. Each step is checkpointed once."""
    state = cut_lineage(_site_rhs(cells, per_set, per_host).select(
        "host", F.lit(0.0).alias("h"), F.col("b").alias("r"), F.col("b").alias("p")))
    sites, scale = state.agg(F.count("*"), F.sum(F.col("r") * F.col("r"))).first()
    left = scale or 0.0
    # Exact arithmetic needs one step per site at most; rounding may add some.
    for _ in range(2 * sites + 20):
        if left <= tolerance * tolerance * (scale or 0.0):
            return state.select("host", "h")
        ap = _apply_site_system(cells, per_set, per_host, state.select("host", F.col("p").alias("v")))
        step = cut_lineage(state.join(ap, "host"))
        alpha = left / step.agg(F.sum(F.col("p") * F.col("av"))).first()[0]
        residual = F.col("r") - alpha * F.col("av")
        before, left = left, step.agg(F.sum(residual * residual)).first()[0]
        state = step.select("host", (F.col("h") + alpha * F.col("p")).alias("h"), residual.alias("r"),
                            (residual + (left / before) * F.col("p")).alias("p"))
    raise RuntimeError(f"site effects did not converge: squared residual {left} of {scale}")


# Text model -----------------------------------------------------------------------

def predict_review_rating(raw_reviews: DataFrame, features: int = 1 << 18, reg: float = 0.1) -> DataFrame:
    """Predict converted ratings of held-out reviews (URL ending in 0 or 1)
    from snippet words, trained on the other labelled reviews only."""
    labelled = (raw_reviews.select("set_num", "review_url", "snippet",
                                   text_to_double("rating_converted").alias("label"))
                .where(F.col("snippet").isNotNull() & (F.col("snippet") != "None") & F.col("label").isNotNull()))
    held = F.coalesce(F.substring("review_url", -1, 1).isin("0", "1"), F.lit(False))
    train, test = labelled.where(~held), labelled.where(held)
    pipeline = Pipeline(stages=[
        RegexTokenizer(inputCol="snippet", outputCol="words", pattern=r"\W+", toLowercase=True),
        HashingTF(inputCol="words", outputCol="tf", numFeatures=features),
        IDF(inputCol="tf", outputCol="features"),
        LinearRegression(featuresCol="features", labelCol="label", regParam=reg, elasticNetParam=0.0,
                         maxIter=200)])
    model = pipeline.fit(train)
    return model.transform(test).select("set_num", "review_url", F.col("label").alias("actual"),
                                        F.col("prediction").alias("predicted"))


# Price model ----------------------------------------------------------------------

PRICE_CATEGORIES = ["theme_group", "category", "packaging_type"]
PRICE_MODEL_COLUMNS = ["de_retail_price_eur", "n_pieces", "n_minifigs", "release_year", *PRICE_CATEGORIES]


def predict_set_price_eur(set_prices: DataFrame, reg: float = 0.05) -> DataFrame:
    """Predict the German euro price of held-out sets (set number ending in 3
    or 7), trained on the other sets only. A ridge regression of the log
    price on log pieces, log figures, year and one-hot workbook categories;
    price grows close to a power of the piece count, which the log-log form
    captures with few parameters. Predictions are exponentiated, so always
    positive."""
    rows = (set_prices.where((F.col("de_retail_price_eur") > 0) & F.col("n_pieces").isNotNull())
            .select("set_num", F.col("de_retail_price_eur").alias("actual"),
                    F.log1p(F.greatest(F.col("n_pieces").cast("double"), F.lit(0.0))).alias("log_pieces"),
                    F.log1p(F.greatest(F.coalesce(F.col("n_minifigs").cast("double"), F.lit(0.0)), F.lit(0.0)))
                    .alias("log_figures"),
                    ((F.coalesce(F.col("release_year").cast("double"), F.lit(2000.0)) - 2000.0) / 25.0).alias("year"),
                    *[F.coalesce(F.col(c), F.lit("(none)")).alias(c) for c in PRICE_CATEGORIES])
            .withColumn("label", F.log("actual")))
    held = F.substring("set_num", -1, 1).isin("3", "7")
    train, test = rows.where(~held), rows.where(held)
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep") for c in PRICE_CATEGORIES]
    encoder = OneHotEncoder(inputCols=[f"{c}_ix" for c in PRICE_CATEGORIES],
                            outputCols=[f"{c}_oh" for c in PRICE_CATEGORIES], handleInvalid="keep")
    assembler = VectorAssembler(inputCols=["log_pieces", "log_figures", "year",
                                           *[f"{c}_oh" for c in PRICE_CATEGORIES]], outputCol="features")
    regression = LinearRegression(featuresCol="features", labelCol="label", regParam=reg, elasticNetParam=0.0)
    model = Pipeline(stages=[*indexers, encoder, assembler, regression]).fit(train)
    return model.transform(test).select("set_num", "actual", F.exp("prediction").alias("predicted"))


# Clustering -----------------------------------------------------------------------

# Squared distances up to this are rounding errors of equal points.
SAME_POINT = 1e-18
# So many points nearest to a border between clusters are followed at a time.
BORDER_POINTS = 20_000


def cluster_sets_by_profile(catalog_sets: DataFrame, set_prices: DataFrame, k: int = 8, seed: int = 5) -> DataFrame:
    """Eight clusters of priced catalog sets by standardised log size, year
    and log lowest price. k-means|| seeds and fits the centroids; Lloyd
    steps then run until no point changes cluster, so every point sits in
    the cluster with the nearest centroid, ties to the lower number. A pass
    over all points serves many steps (see ``_lloyd_steps``). Emptied
    clusters restart at the points farthest from their centroids; with fewer
    than ``k`` different points there are as many clusters as points."""
    priced = (set_prices.where(F.col("lowest_international_retail_price_eur") > 0)
              .select(F.col("set_num").alias("base"), F.col("lowest_international_retail_price_eur").alias("p")))
    pts = (catalog_sets.where((F.col("num_parts") > 0) & F.col("year").isNotNull())
           .withColumn("base", base_set_number("set_num"))
           .join(priced, "base")
           .select("set_num", F.log1p(F.col("num_parts").cast("double")).alias("f0"),
                   F.col("year").cast("double").alias("f1"), F.log("p").alias("f2")))
    stats = pts.agg(*[F.avg(f"f{i}").alias(f"m{i}") for i in range(3)],
                    *[F.stddev_pop(f"f{i}").alias(f"s{i}") for i in range(3)]).first()
    z = pts.select("set_num", *[
        ((F.col(f"f{i}") - F.lit(stats[f"m{i}"])) / F.lit(stats[f"s{i}"] or 1.0)).alias(f"z{i}") for i in range(3)])
    z = cut_lineage(z)
    vec = VectorAssembler(inputCols=["z0", "z1", "z2"], outputCol="features").transform(z)
    fitted = KMeans(k=k, seed=seed, maxIter=100, tol=0.0, featuresCol="features").fit(vec)
    centres = {i: list(map(float, c)) for i, c in enumerate(fitted.clusterCenters())}

    # Every step lowers the squared distances, so this ends.
    stable = False
    while not stable:
        assigned = _nearest(z, centres)
        totals = {r.cluster: np.array([r.n, r.s0, r.s1, r.s2]) for r in assigned.groupBy("cluster").agg(
            F.count("*").alias("n"), *[F.sum(f"z{d}").alias(f"s{d}") for d in range(3)]).collect()}
        empty = [c for c in range(k) if c not in totals]
        if empty:
            means = {c: (t[1:] / t[0]).tolist() for c, t in totals.items()}
            far = (assign_distance(assigned, means).where(F.col("dist") > SAME_POINT).groupBy("z0", "z1", "z2")
                   .agg(F.max("dist").alias("dist"), F.min("set_num").alias("set_num"))
                   .orderBy(F.desc("dist"), "set_num").limit(len(empty)).collect())
            if far:
                centres = means | {c: [p.z0, p.z1, p.z2] for c, p in zip(empty, far)}
                continue
        border = assigned.select("z0", "z1", "z2", "cluster", "gap").orderBy("gap").limit(BORDER_POINTS).toPandas()
        centres, stable = _lloyd_steps(centres, totals, border.to_numpy(float))
    return assigned.select("set_num", F.col("cluster").cast("int").alias("cluster"))


def _nearest(points: DataFrame, centres: dict) -> DataFrame:
    """Points with the number of their nearest centroid, and as ``gap`` how much
    farther away the second nearest is."""
    near = F.array_sort(F.array(*[
        F.struct(sum((F.col(f"z{d}") - F.lit(c[d])) ** 2 for d in range(3)).alias("d"), F.lit(i).alias("i"))
        for i, c in sorted(centres.items())]))
    second = F.sqrt(near[1]["d"]) if len(centres) > 1 else F.lit(float("inf"))
    return points.select("set_num", "z0", "z1", "z2", near[0]["i"].alias("cluster"), (second - F.sqrt(near[0]["d"])).alias("gap"))


def _lloyd_steps(centres: dict, totals: dict, border: np.ndarray) -> tuple[dict, bool]:
    """Lloyd steps for all points that move only those in ``border``.

    ``totals`` has the number and sums of each cluster's points, ``border`` the
    points with the least gap, their clusters and gaps. No other point changes
    cluster until some centroid has moved by half of the largest of these gaps,
    and then the steps end. Returns the centroids, and whether the first step
    left every point where it was."""
    numbers = sorted(totals)
    start = np.array([centres[c] for c in numbers])
    points, gaps = np.column_stack([np.ones(len(border)), border[:, :3]]), border[:, 4]
    cluster = np.searchsorted(numbers, border[:, 3])

    def sums() -> np.ndarray:
        return np.column_stack([np.bincount(cluster, column, len(numbers)) for column in points.T])

    all_sums = np.array([totals[c] for c in numbers])
    others = all_sums - sums()
    reach = gaps.max() if all_sums[:, 0].sum() > len(border) else np.inf
    last, steps = start, 0
    while True:
        current = others + sums() if steps else all_sums
        if (current[:, 0] < 0.5).any():  # the next pass finds a new place for the empty cluster
            return dict(zip(numbers, last.tolist())), False
        means = current[:, 1:] / current[:, :1]
        if ((means - last) ** 2).sum(axis=1).max() <= SAME_POINT:
            return dict(zip(numbers, means.tolist())), steps == 0
        if 2 * np.sqrt(((means - start) ** 2).sum(axis=1).max()) >= reach:
            return dict(zip(numbers, means.tolist())), False
        moved = ((points[:, None, 1:] - means) ** 2).sum(axis=2).argmin(axis=1)
        if (moved == cluster).all():
            return dict(zip(numbers, means.tolist())), steps == 0
        cluster, last, steps = moved, means, steps + 1


def assign_distance(assigned: DataFrame, means: dict) -> DataFrame:
    """Each point's squared distance to the centroid of its cluster."""
    c_map = {c: F.array(*[F.lit(v) for v in m]) for c, m in means.items()}
    centre = F.lit(None).cast("array<double>")
    for c, arr in c_map.items():
        centre = F.when(F.col("cluster") == c, arr).otherwise(centre)
    return assigned.withColumn("_c", centre).withColumn(
        "dist", sum((F.col(f"z{d}") - F.col("_c")[d]) ** 2 for d in range(3)))


__all__ = ["rating_scale_calibration", "site_bias_adjusted_ratings", "predict_review_rating",
           "predict_set_price_eur", "cluster_sets_by_profile"]
