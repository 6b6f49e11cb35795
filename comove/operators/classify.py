"""Stress classification per market, thresholding and the classification report.

Every market gets its own forest.  MLlib fits one model per DataFrame, and a
loop over markets in the driver would not scale with the number of markets.
Instead the train and test rows are grouped by ``market_id`` and each group
trains its forest inside one ``applyInPandas`` task.  A group holds only that
market's daily features (hundreds of rows), so the per-task work is bounded.
The tree learner is a small vectorised CART (weighted Gini, bootstrap,
random feature subsets, fully grown trees).
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from comove.operators.features import FEATURES

M = "market_id"

FOREST_OUTPUT = ("market_id long, kind string, ts timestamp, label string, p_stress double, "
                 "feature string, importance double")


def _best_split(x: np.ndarray, y: np.ndarray, w: np.ndarray):
    """Lowest weighted child Gini split of one feature: (impurity, threshold) or None."""
    order = np.argsort(x, kind="mergesort")
    xs, ys, ws = x[order], y[order], w[order]
    distinct = xs[:-1] < xs[1:]
    if not distinct.any():
        return None
    cw = np.cumsum(ws)[:-1]
    c1 = np.cumsum(ws * ys)[:-1]
    total, total1 = ws.sum(), (ws * ys).sum()
    rw, r1 = total - cw, total1 - c1
    with np.errstate(divide="ignore", invalid="ignore"):
        pl, pr = c1 / cw, r1 / rw
        gl = 2 * pl * (1 - pl)
        gr = 2 * pr * (1 - pr)
        child = np.where(distinct, cw * gl + rw * gr, np.inf)
    i = int(np.argmin(child))
    if not np.isfinite(child[i]):
        return None
    return child[i], 0.5 * (xs[i] + xs[i + 1])


def _grow_tree(X, y, w, rng, max_features):
    """One fully grown tree as arrays (feature, threshold, left, right, p_stress) and importances."""
    feat, thr, left, right, prob = [], [], [], [], []
    imp = np.zeros(X.shape[1])
    stack = [(np.arange(len(y)), None, False)]
    while stack:
        idx, parent, is_left = stack.pop()
        node = len(feat)
        if parent is not None:
            (left if is_left else right)[parent] = node
        feat.append(-1), thr.append(0.0), left.append(-1), right.append(-1)
        wn, yn = w[idx], y[idx]
        total, total1 = wn.sum(), (wn * yn).sum()
        prob.append(total1 / total if total > 0 else 0.0)
        if len(idx) < 2 or total1 <= 0 or total1 >= total:
            continue
        parent_imp = total * 2 * (total1 / total) * (1 - total1 / total)
        best, tried = None, 0
        for f in rng.permutation(X.shape[1]):
            if tried >= max_features and best is not None:
                break
            found = _best_split(X[idx, f], yn, wn)
            if found is None:
                continue
            tried += 1
            if best is None or found[0] < best[0]:
                best = (found[0], found[1], f)
        if best is None:
            continue
        child_imp, threshold, f = best
        feat[node], thr[node] = int(f), float(threshold)
        imp[f] += parent_imp - child_imp
        goes_left = X[idx, f] <= threshold
        stack.append((idx[~goes_left], node, False))
        stack.append((idx[goes_left], node, True))
    tree = tuple(np.asarray(a) for a in (feat, thr, left, right, prob))
    return tree, imp


def _predict_tree(tree, X):
    feat, thr, left, right, prob = tree
    node = np.zeros(len(X), dtype=int)
    active = feat[node] >= 0
    while active.any():
        rows = np.nonzero(active)[0]
        n = node[rows]
        go_left = X[rows, feat[n]] <= thr[n]
        node[rows] = np.where(go_left, left[n], right[n])
        active = feat[node] >= 0
    return prob[node]


def fit_forest(X, y, w, n_trees=100, seed=42, max_features=None):
    """Bootstrap forest; returns (trees, normalised impurity importances)."""
    rng = np.random.default_rng(seed)
    n, d = X.shape
    max_features = max_features or max(1, int(math.sqrt(d)))
    trees, imps = [], []
    for _ in range(n_trees):
        counts = np.bincount(rng.integers(0, n, n), minlength=n)
        keep = np.nonzero(counts)[0]
        tree, imp = _grow_tree(X[keep], y[keep], w[keep] * counts[keep], rng, max_features)
        trees.append(tree)
        if imp.sum() > 0:
            imps.append(imp / imp.sum())
    importance = np.mean(imps, axis=0) if imps else np.zeros(d)
    if importance.sum() > 0:
        importance = importance / importance.sum()
    return trees, importance


def _forest_group(n_trees: int, seed: int):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        market = int(pdf[M].iloc[0])
        pdf = pdf.sort_values("ts", kind="mergesort")
        train, test = pdf[pdf["split"] == "train"], pdf[pdf["split"] == "test"]
        y = (train["label"] == "stress").to_numpy(dtype=float)
        if y.sum() == 0:
            return pd.DataFrame([{M: market, "kind": "skipped", "ts": None, "label": None,
                                  "p_stress": None, "feature": None, "importance": None}])
        X = train[FEATURES].to_numpy(dtype=float)
        trees, importance = fit_forest(X, y, train["weight"].to_numpy(dtype=float), n_trees, seed)
        Xt = test[FEATURES].to_numpy(dtype=float)
        p = np.mean([_predict_tree(t, Xt) for t in trees], axis=0) if len(Xt) else np.zeros(0)
        scores = pd.DataFrame({M: market, "kind": "score", "ts": test["ts"].to_numpy(),
                               "label": test["label"].to_numpy(), "p_stress": p,
                               "feature": None, "importance": np.nan})
        imps = pd.DataFrame({M: market, "kind": "importance", "ts": pd.NaT, "label": None,
                             "p_stress": np.nan, "feature": FEATURES, "importance": importance})
        return pd.concat([scores, imps], ignore_index=True)
    return run


def train_forests(split: DataFrame, weights: DataFrame, n_trees: int = 100, seed: int = 42) -> DataFrame:
    """Train one forest per market and score its test rows.

    ``split`` has the features, ``label`` and ``split``; ``weights`` the
    training weights.  Test labels are carried through but never used.
    Returns rows of kind 'score', 'importance' and 'skipped'.
    """
    rows = (split.join(weights.select(M, "ts", "weight"), [M, "ts"], "left")
            .select(M, "ts", "label", "split", "weight", *FEATURES))
    spread = rows.repartition(training_partitions(rows.sparkSession), M)
    return spread.groupBy(M).applyInPandas(_forest_group(n_trees, seed), FOREST_OUTPUT)


def training_partitions(spark) -> int:
    """Partitions for CPU-heavy per-market groups.

    The input of a grouped fit is small in bytes but costly per group, so
    adaptive execution would coalesce it into very few tasks; a fixed count
    (which it leaves alone) keeps every core busy.
    """
    return max(spark.sparkContext.defaultParallelism * 2,
               int(spark.conf.get("spark.sql.shuffle.partitions", "200")))


def scores_of(trained: DataFrame) -> DataFrame:
    return trained.where(F.col("kind") == "score").select(M, "ts", "label", "p_stress")


def importances_of(trained: DataFrame) -> DataFrame:
    w = Window.partitionBy(M).orderBy("importance", "feature")
    return (trained.where(F.col("kind") == "importance")
            .select(M, "feature", "importance", F.row_number().over(w).cast("int").alias("rank")))


def skipped_of(trained: DataFrame) -> DataFrame:
    return trained.where(F.col("kind") == "skipped").select(
        M, F.lit("no stress label among training rows").alias("reason"))


def threshold(scored: DataFrame, cutoff: float = 0.35, prob: str = "p_stress") -> DataFrame:
    """'stress' when the probability is at least ``cutoff``, else 'normal'."""
    return scored.withColumn("prediction", F.when(F.col(prob) >= cutoff, "stress").otherwise("normal"))


def latest_scores(scores: DataFrame) -> DataFrame:
    """One scoring per (market, day): latest ``scored_at``, then largest ``score_id``."""
    best = F.max(F.struct("scored_at", "score_id", "p_stress")).alias("b")
    return (scores.groupBy(M, "score_day").agg(best)
            .select(M, "score_day", F.col("b.p_stress").alias("p_stress")))


def threshold_predictions(scores: DataFrame, cutoff: float = 0.35) -> DataFrame:
    """Predictions from the latest non-null score of each market and day."""
    latest = latest_scores(scores).where(F.col("p_stress").isNotNull())
    return threshold(latest, cutoff).select(M, "score_day", "p_stress", "prediction")


def _support_weighted(c: str) -> F.Column:
    return F.sum(F.col(c) * F.col("support")) / F.sum("support")


def classification_report(df: DataFrame, truth: str = "label", prediction: str = "prediction") -> DataFrame:
    """Per market: precision, recall, F1 and support per class, accuracy, macro and weighted means.

    A row adds one to its true class's support and to that class's true
    positives or false negatives, and a false positive to its predicted class.
    Classes are those seen in truth or prediction; 0/0 gives 0.
    """
    t, p = F.col(truth), F.col(prediction)
    hit = (t == p).cast("long")
    as_truth = df.select(M, t.alias("class_name"), hit.alias("tp"), (1 - hit).alias("fn"),
                         F.lit(0).cast("long").alias("fp"), F.lit(1).cast("long").alias("support"))
    as_pred = df.select(M, p.alias("class_name"), F.lit(0).cast("long").alias("tp"),
                        F.lit(0).cast("long").alias("fn"), (1 - hit).alias("fp"),
                        F.lit(0).cast("long").alias("support"))
    counts = (as_truth.unionByName(as_pred).groupBy(M, "class_name")
              .agg(*[F.sum(c).alias(c) for c in ("tp", "fn", "fp", "support")]))
    prec = F.coalesce(F.try_divide(F.col("tp").cast("double"), F.col("tp") + F.col("fp")), F.lit(0.0))
    rec = F.coalesce(F.try_divide(F.col("tp").cast("double"), F.col("tp") + F.col("fn")), F.lit(0.0))
    per_class = counts.select(M, "class_name", prec.alias("precision"), rec.alias("recall"), "support")
    per_class = per_class.withColumn("f1", F.coalesce(F.try_divide(
        2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall")), F.lit(0.0)))
    totals = df.groupBy(M).agg(F.count(F.lit(1)).alias("n"), F.sum(hit).alias("correct"))
    accuracy = totals.select(M, F.lit("accuracy").alias("class_name"), F.lit(None).cast("double").alias("precision"),
                             F.lit(None).cast("double").alias("recall"),
                             (F.col("correct") / F.col("n")).alias("f1"), F.col("n").alias("support"))
    means = per_class.groupBy(M).agg(
        F.avg("precision").alias("mp"), F.avg("recall").alias("mr"), F.avg("f1").alias("mf"),
        _support_weighted("precision").alias("wp"), _support_weighted("recall").alias("wr"), _support_weighted("f1").alias("wf"),
        F.sum("support").alias("n"))
    macro = means.select(M, F.lit("macro avg").alias("class_name"), F.col("mp").alias("precision"),
                         F.col("mr").alias("recall"), F.col("mf").alias("f1"), F.col("n").alias("support"))
    weighted = means.select(M, F.lit("weighted avg").alias("class_name"), F.col("wp").alias("precision"),
                            F.col("wr").alias("recall"), F.col("wf").alias("f1"), F.col("n").alias("support"))
    cols = [M, "class_name", "precision", "recall", "f1", "support"]
    return (per_class.select(*cols).unionByName(accuracy.select(*cols))
            .unionByName(macro.select(*cols)).unionByName(weighted.select(*cols)))
