"""Splitting a market's assets into two groups by several methods, and which split is the clearest."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from comove.operators.structure import _spread, _square, kmeans_labels, point_distances, silhouette_scores

M = "market_id"

#: Scores this close are equally good.
TIE = 1e-9


def average_linkage(distance: np.ndarray, k: int = 2) -> np.ndarray:
    """Merge the two groups with the smallest mean distance across them until ``k`` are left."""
    labels = np.arange(len(distance))
    apart = distance.astype(float).copy()
    np.fill_diagonal(apart, np.inf)
    sizes = np.ones(len(distance))
    for _ in range(len(distance) - k):
        a, b = sorted(np.unravel_index(np.argmin(apart), apart.shape))
        merged = (sizes[a] * apart[a] + sizes[b] * apart[b]) / (sizes[a] + sizes[b])
        apart[a], apart[:, a] = merged, merged
        apart[a, a] = apart[b] = apart[:, b] = np.inf
        sizes[a] += sizes[b]
        labels[labels == b] = a
    return labels


def spectral_labels(corr: np.ndarray, k: int = 2, n_init: int = 10, seed: int = 42) -> np.ndarray:
    """k-means on the leading eigenvectors of the normalised graph Laplacian.

    Correlation is the similarity of two assets; a negative one counts as none.
    """
    similar = np.clip(corr, 0.0, None)
    scale = 1 / np.sqrt(similar.sum(axis=1))
    _, vectors = np.linalg.eigh(np.eye(len(corr)) - scale[:, None] * similar * scale)
    return kmeans_labels(scale[:, None] * vectors[:, :k], k, n_init, seed)


def _split_in_two(n_init: int, seed: int):
    methods = {
        "kmeans": lambda corr: kmeans_labels(corr, 2, n_init, seed),
        "hierarchical": lambda corr: average_linkage(1 - corr),
        "spectral": lambda corr: spectral_labels(corr, 2, n_init, seed),
    }

    def run(cells: pd.DataFrame) -> pd.DataFrame:
        assets, corr = _square(cells, "corr")
        found = []
        if len(assets) >= 3 and not np.isnan(corr).any():
            for name, method in methods.items():
                labels = method(corr)
                found += [(cells[M].iloc[0], name, a, int(c)) for a, c in zip(assets, labels != labels[0])]
        return pd.DataFrame(found, columns=[M, "method", "asset", "cluster"])
    return run


def two_groups(matrix: DataFrame, n_init: int = 10, seed: int = 42) -> DataFrame:
    """Each market's assets in two clusters by k-means, hierarchical and spectral clustering.

    The alphabetically first asset is in cluster 0.  Markets with fewer than
    three assets or an undefined correlation have no rows.
    """
    return _spread(matrix).groupBy(M).applyInPandas(
        _split_in_two(n_init, seed), "market_id long, method string, asset string, cluster int")


def compare_groupings(matrix: DataFrame, labels: DataFrame) -> DataFrame:
    """``labels`` with their method's silhouette, and whether no other method of the market beats it."""
    scores = silhouette_scores(point_distances(matrix), labels, keys=(M, "method"))
    best = F.max("score").over(Window.partitionBy(M))
    rated = scores.withColumn("is_best", F.col("score") >= best - TIE)
    return (labels.join(rated, [M, "method"])
            .select(M, "method", "asset", "cluster", "score", "is_best"))
