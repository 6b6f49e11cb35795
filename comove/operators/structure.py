"""Principal components, asset clusters, silhouettes and a 2-D map per market.

The expensive part of each method is a pair table over all days (the
covariance of returns, or distances between correlation rows); Spark builds
it with joins and grouped aggregates.  What is left per market is an N × N
problem (N is at most a few dozen assets), solved with NumPy inside one
``applyInPandas`` group per market, so markets are solved in parallel and no
market's data passes through the driver.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comove.functions.columns import capitalize
from comove.operators.classify import training_partitions
from comove.operators.correlation import by_market, mirror, pair_join

M = "market_id"

PCA_OUTPUT = "market_id long, kind string, component string, asset string, value double"
LABEL_OUTPUT = "market_id long, k int, asset string, cluster int"
MAP_OUTPUT = "market_id long, asset string, dim1 double, dim2 double, stress_start double, stress_end double"


def _spread(df: DataFrame) -> DataFrame:
    """Spread per-market groups over a fixed number of tasks before a grouped solve."""
    return df.repartition(training_partitions(df.sparkSession), M)


def covariance_cells(returns: DataFrame) -> DataFrame:
    """Sample covariance of every ordered asset pair, plus each market's day count."""
    r = by_market(returns.select(M, "ts", "asset", "ret"))
    pairs = pair_join(r, [M, "ts"], ["ret"])
    upper = pairs.groupBy(M, "asset_a", "asset_b").agg(F.covar_samp("ret_a", "ret_b").alias("cov"))
    cells = mirror(upper, [M], "cov")
    days = r.groupBy(M).agg(F.countDistinct("ts").alias("n_days"))
    return cells.join(days, M)


def _square(pdf: pd.DataFrame, value: str):
    """An N × N array in alphabetical asset order from long cells."""
    wide = pdf.pivot_table(index="asset_a", columns="asset_b", values=value, aggfunc="first")
    assets = sorted(set(pdf["asset_a"]) | set(pdf["asset_b"]))
    wide = wide.reindex(index=assets, columns=assets)
    return assets, wide.to_numpy(dtype=float)


def _pca_group(k: int):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        market = int(pdf[M].iloc[0])
        assets, cov = _square(pdf, "cov")
        cov = np.nan_to_num(cov)
        n_comp = int(min(k, len(assets), int(pdf["n_days"].iloc[0])))
        vals, vecs = np.linalg.eigh((cov + cov.T) / 2)
        order = np.argsort(vals)[::-1]
        vals, vecs = np.clip(vals[order], 0.0, None), vecs[:, order]
        total = vals.sum()
        out = []
        for c in range(n_comp):
            name = f"PC{c + 1}"
            v = vecs[:, c]
            if v[np.argmax(np.abs(v))] < 0:
                v = -v
            out.append((market, "variance", name, None, float(vals[c] / total) if total > 0 else 0.0))
            out.extend((market, "loading", name, a, float(x)) for a, x in zip(assets, v))
        return pd.DataFrame(out, columns=[M, "kind", "component", "asset", "value"])
    return run


def principal_components(returns: DataFrame, k: int = 5) -> DataFrame:
    """Variance shares and unit loadings of the first ``k`` components per market.

    PCA of the centred, unscaled day × asset matrix: eigen-decomposition of
    the sample covariance.  The largest-magnitude entry of each loading
    vector is made positive.
    """
    return covariance_cells(returns).groupBy(M).applyInPandas(_pca_group(k), PCA_OUTPUT)


def variance_shares(components: DataFrame) -> DataFrame:
    return (components.where(F.col("kind") == "variance")
            .select(M, "component", F.col("value").alias("explained_variance_ratio")))


def loadings(components: DataFrame) -> DataFrame:
    return (components.where(F.col("kind") == "loading")
            .select(M, "asset", "component", F.col("value").alias("loading")))


def _kmeans_once(X, k, rng, max_iter=300):
    """Lloyd's algorithm from a k-means++ start; returns (inertia, labels)."""
    n = len(X)
    centres = [X[rng.integers(n)]]
    for _ in range(1, k):
        d2 = np.min(((X[:, None, :] - np.asarray(centres)[None]) ** 2).sum(-1), axis=1)
        centres.append(X[rng.choice(n, p=d2 / d2.sum())] if d2.sum() > 0 else X[rng.integers(n)])
    centres = np.asarray(centres, dtype=float)
    labels = None
    for _ in range(max_iter):
        d2 = ((X[:, None, :] - centres[None]) ** 2).sum(-1)
        new = np.argmin(d2, axis=1)
        for c in range(k):
            if not (new == c).any():
                far = int(np.argmax(d2[np.arange(n), new]))
                new[far] = c
        if labels is not None and np.array_equal(new, labels):
            break
        labels = new
        centres = np.asarray([X[labels == c].mean(axis=0) for c in range(k)])
    inertia = float(((X - centres[labels]) ** 2).sum())
    return inertia, labels


def kmeans_labels(X, k, n_init=10, seed=42):
    """Best of ``n_init`` k-means runs; clusters numbered by their first member."""
    rng = np.random.default_rng(seed)
    best = None
    for _ in range(n_init):
        inertia, labels = _kmeans_once(X, k, rng)
        if best is None or inertia < best[0] - 1e-12:
            best = (inertia, labels)
    labels = best[1]
    first = {}
    for lab in labels:
        first.setdefault(int(lab), len(first))
    return np.asarray([first[int(lab)] for lab in labels])


def _kmeans_group(ks, n_init: int, seed: int):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        market = int(pdf[M].iloc[0])
        assets, X = _square(pdf, "corr")
        X = np.nan_to_num(X)
        out = []
        for k in ks(len(assets)):
            labels = kmeans_labels(X, k, n_init, seed)
            out.extend((market, k, a, int(c)) for a, c in zip(assets, labels))
        return pd.DataFrame(out, columns=[M, "k", "asset", "cluster"])
    return run


def kmeans_clusters(matrix: DataFrame, k: int = 2, n_init: int = 10, seed: int = 42) -> DataFrame:
    """Cluster assets by their correlation-matrix rows; ``k`` capped at the asset count."""
    labels = _spread(matrix).groupBy(M).applyInPandas(
        _kmeans_group(lambda n: [min(k, n)], n_init, seed), LABEL_OUTPUT)
    return labels.select(M, "asset", "cluster")


def kmeans_sweep(matrix: DataFrame, max_k: int = 6, n_init: int = 10, seed: int = 42) -> DataFrame:
    """Labels for every k from 2 to min(max_k, assets - 1)."""
    return _spread(matrix).groupBy(M).applyInPandas(
        _kmeans_group(lambda n: list(range(2, min(max_k, n - 1) + 1)), n_init, seed), LABEL_OUTPUT)


def point_distances(matrix: DataFrame) -> DataFrame:
    """Euclidean distance between every two assets' correlation-matrix rows."""
    cells = matrix.select(M, F.col("asset_a").alias("asset"), F.col("asset_b").alias("j"),
                          F.coalesce("corr", F.lit(0.0)).alias("v"))
    a = cells.select(M, "j", F.col("asset").alias("i"), F.col("v").alias("vi"))
    b = cells.select(M, "j", F.col("asset").alias("o"), F.col("v").alias("vo"))
    return (a.join(b, [M, "j"]).groupBy(M, "i", "o")
            .agg(F.sqrt(F.sum((F.col("vi") - F.col("vo")) ** 2)).alias("d")))


def silhouette_scores(distances: DataFrame, labels: DataFrame, keys=(M,)) -> DataFrame:
    """Mean silhouette per labelling: (b - a) / max(a, b), 0 for singletons.

    ``labels`` has ``keys`` (at least ``market_id``), ``asset`` and
    ``cluster``; only labellings with 2 <= clusters <= assets - 1 score.
    """
    keys = list(keys)
    own = labels.select(*keys, F.col("asset").alias("i"), F.col("cluster").alias("ci"))
    other = labels.select(*keys, F.col("asset").alias("o"), F.col("cluster").alias("co"))
    sizes = labels.groupBy(*keys, "cluster").agg(F.count(F.lit(1)).alias("size"))
    to_cluster = (own.join(distances, [M, "i"]).join(other, keys + ["o"])
                  .groupBy(*keys, "i", "ci", "co").agg(F.sum("d").alias("dsum"))
                  .join(sizes.withColumnRenamed("cluster", "co"), keys + ["co"]))
    per_point = to_cluster.groupBy(*keys, "i").agg(
        F.max(F.when(F.col("co") == F.col("ci"), F.col("size"))).alias("own_size"),
        F.max(F.when(F.col("co") == F.col("ci"), F.try_divide(F.col("dsum"), F.col("size") - 1))).alias("a"),
        F.min(F.when(F.col("co") != F.col("ci"), F.try_divide(F.col("dsum"), F.col("size")))).alias("b"))
    s = F.when(F.col("own_size") <= 1, F.lit(0.0)).otherwise(
        F.coalesce(F.try_divide(F.col("b") - F.col("a"), F.greatest("a", "b")), F.lit(0.0)))
    n_clusters = labels.groupBy(*keys).agg(F.countDistinct("cluster").cast("int").alias("n_clusters"),
                                           F.count(F.lit(1)).alias("n_assets"))
    scores = per_point.groupBy(*keys).agg(F.avg(s).alias("score"))
    return (scores.join(n_clusters, keys)
            .where((F.col("n_clusters") >= 2) & (F.col("n_clusters") <= F.col("n_assets") - 1))
            .select(*keys, "n_clusters", "score"))


def _smacof(delta, rng, max_iter=200_000, eps=1e-6, patience=200):
    """Lower the stress until ``patience`` steps gain less than a share ``eps``; raises if they never do."""
    n = len(delta)
    X = rng.uniform(size=(n, 2))
    iu = np.triu_indices(n, 1)

    def stress(Y):
        d = np.sqrt(((Y[:, None] - Y[None]) ** 2).sum(-1))
        return float(((d - delta)[iu] ** 2).sum()), d

    start, d = stress(X)
    current = earlier = start
    for step in range(1, max_iter + 1):
        with np.errstate(divide="ignore", invalid="ignore"):
            ratio = np.where(d > 0, delta / d, 0.0)
        B = -ratio
        np.fill_diagonal(B, 0.0)
        np.fill_diagonal(B, -B.sum(axis=1))
        X = B @ X / n
        current, d = stress(X)
        if step % patience == 0:
            if earlier - current <= eps * earlier or current < 1e-20:
                return X, start, current
            earlier = current
    raise RuntimeError(f"the map of {n} points didn't settle in {max_iter} steps")


def _mds_group(seed: int):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        market = int(pdf[M].iloc[0])
        assets, D = _square(pdf, "distance")
        D = np.nan_to_num((D + D.T) / 2, nan=1.0)
        np.fill_diagonal(D, 0.0)
        X, start, end = _smacof(D, np.random.default_rng(seed))
        return pd.DataFrame({M: market, "asset": assets, "dim1": X[:, 0], "dim2": X[:, 1],
                             "stress_start": start, "stress_end": end})
    return run


def mds_map(distances: DataFrame, seed: int = 42) -> DataFrame:
    """Metric MDS (SMACOF) of each market's correlation distances into two dimensions.

    Also returns the raw stress at the seeded start and at the end.
    """
    return _spread(distances).groupBy(M).applyInPandas(_mds_group(seed), MAP_OUTPUT)


def cluster_members(labels: DataFrame, assets: DataFrame) -> DataFrame:
    """Size and ', '-joined capitalised members of each cluster, in asset order."""
    known = labels.join(assets.select(M, "asset").distinct(), [M, "asset"], "left_semi")
    grouped = known.groupBy(M, "cluster").agg(
        F.count(F.lit(1)).alias("size"),
        F.array_sort(F.collect_list(F.struct("asset", capitalize("asset").alias("name")))).alias("_m"))
    return grouped.select(M, "cluster", "size",
                          F.array_join(F.transform("_m", lambda x: x["name"]), ", ").alias("members"))

