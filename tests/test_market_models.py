"""Portfolios, groupings and the pooled classifier on made-up markets with known answers."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from comove.operators import groupings, portfolio
from comove.operators.features import FEATURES

START = dt.datetime(2023, 1, 1, tzinfo=dt.timezone.utc)


def returns_of(spark, markets: dict[int, np.ndarray]):
    rows = [(m, START + dt.timedelta(days=i), "abcdefgh"[j], float(x))
            for m, rets in markets.items() for (i, j), x in np.ndenumerate(rets)]
    return spark.createDataFrame(rows, "market_id long, ts timestamp, asset string, ret double").repartition(4)


def series_of(frame) -> dict:
    return {(r.market_id, (r.ts - START.replace(tzinfo=None)).days): (r.min_var_ret, r.equal_ret)
            for r in frame.collect()}


def test_minimum_variance_equals_solving_the_covariance(spark, monkeypatch):
    monkeypatch.setattr(portfolio, "ROWS_PER_GROUP", 25)
    rng = np.random.default_rng(7)
    markets = {1: rng.normal(scale=0.02, size=(120, 4)) @ rng.normal(size=(4, 4)), 2: rng.normal(size=(60, 2)),
               3: rng.normal(size=(30, 3))}
    found = series_of(portfolio.portfolio_returns(returns_of(spark, markets), 30))
    want = {}
    for m, rets in markets.items():
        for t in range(30, len(rets)):
            best = np.linalg.solve(np.cov(rets[t - 30:t].T), np.ones(rets.shape[1]))
            want[m, t] = best @ rets[t] / best.sum(), rets[t].mean()
    assert found.keys() == want.keys()
    np.testing.assert_allclose([found[k] for k in want], list(want.values()), rtol=1e-8, atol=1e-12)
    early = series_of(portfolio.portfolio_returns(returns_of(spark, {1: markets[1][:50]}), 30))
    assert early == {k: v for k, v in found.items() if k[0] == 1 and k[1] < 50}


def test_rows_without_a_single_best_portfolio():
    rng = np.random.default_rng(8)
    a, b, flat = *rng.normal(size=(2, 90)), np.full(90, 0.01)
    for dependent in ([a, b, a], [a, a + 0.5], [a, b, (a + b) / 2], [flat, a, flat]):
        assert np.isnan(portfolio.minimum_variance_weights(np.array([dependent]))).all()
    np.testing.assert_allclose(portfolio.minimum_variance_weights(np.array([[a, flat, b]])), [[0, 1, 0]], atol=1e-12)
    assert portfolio.minimum_variance_weights(a[None, None]).tolist() == [[1.0]]
    assert np.isnan(portfolio.minimum_variance_weights(rng.normal(size=(1, 6, 5)))).all()


def test_portfolio_volatility_by_regime(spark):
    days = [(1, START + dt.timedelta(days=i)) for i in range(5)]
    series = spark.createDataFrame([(*d, float(i), 2.0 * i) for i, d in enumerate(days)],
                                   "market_id long, ts timestamp, min_var_ret double, equal_ret double")
    flags = spark.createDataFrame([(*d, i == 4) for i, d in enumerate(days)],
                                  "market_id long, ts timestamp, is_stress boolean")
    found = {r.regime: tuple(r)[2:] for r in portfolio.volatility_by_regime(series, flags).collect()}
    assert found == {"normal": (4, pytest.approx(1.290994), pytest.approx(2.581989)), "stress": (1, None, None)}


def matrix_of(spark, markets: dict[int, np.ndarray]):
    rows = [(m, "abcdefgh"[i], "abcdefgh"[j], None if np.isnan(x) else float(x))
            for m, corr in markets.items() for (i, j), x in np.ndenumerate(corr)]
    return spark.createDataFrame(rows, "market_id long, asset_a string, asset_b string, corr double")


def test_all_methods_find_clear_groups(spark):
    group = np.array([0, 1, 0, 1, 1, 0])
    clear = np.where(group[:, None] == group, 0.9, -0.1)
    np.fill_diagonal(clear, 1.0)
    undefined = clear.copy()
    undefined[0, 1] = undefined[1, 0] = np.nan
    matrix = matrix_of(spark, {1: clear, 2: undefined, 3: clear[:2, :2]})
    rows = groupings.compare_groupings(matrix, groupings.two_groups(matrix)).collect()
    assert len(rows) == 18 and {r.market_id for r in rows} == {1}
    assert all(r.cluster == group["abcdef".index(r.asset)] and r.is_best and r.score > 0.8 for r in rows)


def test_a_method_that_splits_worse_is_not_best(spark):
    corr = np.array([[1, .9, .2, .1], [.9, 1, .1, .2], [.2, .1, 1, .9], [.1, .2, .9, 1]])
    matrix = matrix_of(spark, {1: corr})
    labels = spark.createDataFrame([(1, m, a, c) for m, cs in (("good", (0, 0, 1, 1)), ("bad", (0, 1, 1, 1)))
                                    for a, c in zip("abcd", cs)],
                                   "market_id long, method string, asset string, cluster int")
    assert {(r.method, r.is_best) for r in groupings.compare_groupings(matrix, labels).collect()} == {
        ("good", True), ("bad", False)}


def test_average_linkage_merges_by_mean_distance():
    rng = np.random.default_rng(9)
    for size in (3, 5, 8):
        distance = rng.random((size, size))
        distance = distance + distance.T
        groups = [[i] for i in range(size)]
        while len(groups) > 2:
            a, b = min(((a, b) for a in range(len(groups)) for b in range(a)),
                       key=lambda ab: distance[np.ix_(groups[ab[0]], groups[ab[1]])].mean())
            groups[b] += groups.pop(a)
        labels = groupings.average_linkage(distance)
        assert {frozenset(np.flatnonzero(labels == c)) for c in set(labels)} == set(map(frozenset, groups))
