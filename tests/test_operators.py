"""Operators on small hand-built inputs with known answers, and NumPy/pandas cross-checks."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal, localcontext

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from comove.operators import classify, correlation, features, panel, regimes, stats, structure
from comove.sources import snapshots
from comove.sources.ticks import hourly_prices

M = 7


def day(i: int) -> dt.datetime:
    return dt.datetime(2023, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(days=i - 1)


def long_frame(spark, series: dict[str, list], start: int = 1, value: str = "ret", days=None):
    rows = []
    for asset, values in series.items():
        for i, v in enumerate(values):
            rows.append((M, day(days[i] if days else start + i), asset, None if v is None else float(v)))
    return spark.createDataFrame(rows, f"market_id long, ts timestamp, asset string, {value} double")


def by_ts(df, *cols):
    return [tuple(r) for r in df.orderBy("ts", *[c for c in ("asset", "asset_a", "asset_b") if c in df.columns])
            .select(*cols).collect()]


def test_align_then_returns_span_lost_days(spark):
    prices = long_frame(spark, {"A": [100, 110, 121, 133.1], "B": [10, 20, None, 10]}, value="price")
    prices = prices.where(~((F.col("asset") == "B") & F.col("price").isNull()))
    rets = panel.returns_panel(panel.align_panel(prices).select("market_id", "asset", "ts", "price"))
    got = {(r.ts.day, r.asset): r.ret for r in rets.collect()}
    assert got[(2, "A")] == pytest.approx(0.10) and got[(2, "B")] == pytest.approx(1.0)
    assert got[(4, "A")] == pytest.approx(0.21) and got[(4, "B")] == pytest.approx(-0.5)
    assert len(got) == 4


def test_null_and_zero_prices(spark):
    prices = long_frame(spark, {"A": [1, None, 2, 0, 0, 3]}, value="price")
    rets = panel.simple_returns(prices)
    assert [r.ret for r in rets.orderBy("ts").collect()] == [None, 0.0, 1.0, -1.0, None, None]


def test_fill_gaps_forward_then_backward(spark):
    prices = long_frame(spark, {"A": [None, 2, None, 4], "B": [None, None, None, None]}, value="price")
    got = by_ts(panel.fill_gaps(prices), "asset", "price")
    assert [p for a, p in got if a == "A"] == [2.0, 2.0, 2.0, 4.0]
    assert [p for a, p in got if a == "B"] == [None] * 4


def test_moments_with_bias_corrections(spark):
    s = stats.summary_statistics(long_frame(spark, {"A": [1, 2, 3, 4, 10]})).first()
    assert s.n == 5 and s.std == pytest.approx(3.535534, abs=1e-6)
    assert s.skew == pytest.approx(1.697056, abs=1e-6) and s.kurtosis == pytest.approx(3.152, abs=1e-9)
    assert (s.q25, s.q50, s.q75) == (2.0, 3.0, 4.0)


def test_constant_series_moments_are_zero(spark):
    s = stats.summary_statistics(long_frame(spark, {"A": [2, 2, 2, 2]})).first()
    assert s.skew == 0.0 and s.kurtosis == 0.0 and s.std == 0.0


def test_expanding_quantile_interpolates(spark):
    vol = long_frame(spark, {"x": [1, 2, 3, 4, 10]}, value="downside_vol").drop("asset")
    got = [r.threshold for r in regimes.expanding_quantile(vol, 0.85, 5).orderBy("ts").collect()]
    assert got[:4] == [None] * 4 and got[4] == pytest.approx(6.4)


def test_expanding_quantile_equals_sorting_every_prefix(spark):
    rng = np.random.default_rng(4)
    series = {1: np.round(rng.normal(size=3000), 2), 2: rng.normal(size=40), 3: np.zeros(0)}
    gaps = {(1, i) for i in range(0, 3000, 7)}
    rows = [(m, day(i), None if (m, i) in gaps else float(x)) for m, xs in series.items() for i, x in enumerate(xs)]
    rng.shuffle(rows)
    vol = spark.createDataFrame([(int(m), t, x) for m, t, x in rows], "market_id long, ts timestamp, downside_vol double")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 100)
    try:
        found = {(r.market_id, r.ts): r.threshold for r in regimes.expanding_quantile(vol, 0.85, 30).collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert len(found) == 3040
    for m, xs in series.items():
        for i in range(len(xs)):
            known = [x for j, x in enumerate(xs[:i + 1]) if (m, j) not in gaps]
            got = found[m, day(i).replace(tzinfo=None)]
            assert got is None if len(known) < 30 else got == pytest.approx(np.quantile(known, 0.85), rel=1e-12)


def test_hourly_price_is_that_of_the_last_valid_tick(spark):
    at = dt.datetime(2023, 1, 1, 5, tzinfo=dt.timezone.utc)
    later = at + dt.timedelta(minutes=59, seconds=59)
    rows = [(1, "a", at, 10.0), (2, "a", later, 11.0), (3, "a", later, 12.0), (4, "a", later, None),
            (5, "a", later, float("nan")), (6, "a", later, float("inf")), (7, "a", later, 0.0), (8, "b", later, -1.0),
            (9, "b", at + dt.timedelta(hours=1), 7.0)]
    found = hourly_prices(spark.createDataFrame(
        [(i, M, a, t, p) for i, a, t, p in rows],
        "tick_id long, market_id long, asset string, ticked_at timestamp, price double"))
    assert sorted((r.asset, r.ts.hour, r.price) for r in found.collect()) == [("a", 5, 12.0), ("b", 6, 7.0)]


def test_rolling_correlation_window_three(spark):
    rets = long_frame(spark, {"x": [1, 2, 3, 4], "y": [1, 3, 2, 5]})
    got = by_ts(correlation.rolling_correlation(rets, 3).where("asset_a = 'x' AND asset_b = 'y'"), "corr")
    assert [round(c, 6) for (c,) in got] == [0.5, 0.654654]


def test_ewma_correlation_span_three(spark):
    rets = long_frame(spark, {"x": [1, 2, 3, 4], "y": [1, 3, 2, 5]})
    got = by_ts(correlation.ewma_correlation(rets, 3).where("asset_a = 'x' AND asset_b = 'y'"), "corr")
    assert [round(c, 6) for (c,) in got] == [1.0, 0.175412, 0.834810]


def test_cells_of_a_series_are_neither_sorted_nor_shuffled(spark):
    rets = long_frame(spark, {"x": [1, 2, 3, 4], "y": [1, 3, 2, 5]})
    for series in (correlation.rolling_correlation(rets, 3), correlation.ewma_correlation(rets, 3)):
        plan = series._jdf.queryExecution().sparkPlan().toString()
        unfolded = plan.index("posexplode")
        assert "Window" not in plan and "Sort" not in plan[:unfolded] and "Exchange" not in plan[:unfolded]


def test_flat_asset_removes_whole_days(spark):
    rets = long_frame(spark, {"x": [1, 2, 3, 4], "y": [1, 3, 2, 5], "z": [0, 0, 0, 1]})
    for series in (correlation.rolling_correlation(rets, 3), correlation.ewma_correlation(rets, 3)):
        days = {r.ts.day for r in series.select("ts").distinct().collect()}
        assert days == {4}
        assert series.count() == 9


def test_ewma_matches_pandas_on_long_series(spark):
    rng = np.random.default_rng(1)
    n = 9000
    x, y = rng.normal(size=n), rng.normal(size=n)
    y = 0.6 * x + 0.8 * y
    rets = long_frame(spark, {"x": list(x), "y": list(y)})
    got = np.array([c for (c,) in by_ts(correlation.ewma_correlation(rets, 60)
                                        .where("asset_a = 'x' AND asset_b = 'y'"), "corr")])
    frame = pd.DataFrame({"x": x, "y": y})
    want = frame["x"].ewm(span=60).corr(frame["y"]).to_numpy()[1:]
    assert correlation.ewma_block_size(60) < n
    np.testing.assert_allclose(got, want, atol=1e-9)


@pytest.mark.parametrize("row", [0, 3, 150])
def test_ewma_survives_an_extreme_return(spark, row):
    rng = np.random.default_rng(5)
    x, y = rng.normal(scale=0.03, size=(2, 1100))
    y += x
    x[row] = 1e6
    got = np.array([c for (c,) in by_ts(correlation.ewma_correlation(long_frame(spark, {"x": list(x), "y": list(y)}))
                                        .where("asset_a = 'x' AND asset_b = 'y'"), "corr")])
    with localcontext() as context:
        context.prec = 50
        keep, want = 1 - Decimal(2) / 61, []
        sums = [Decimal(0)] * 6
        for a, b in zip(map(Decimal, x.tolist()), map(Decimal, y.tolist())):
            sums = [keep * s + z for s, z in zip(sums, (1, a, b, a * a, b * b, a * b))]
            _, ma, mb, maa, mbb, mab = [s / sums[0] for s in sums]
            spread = (maa - ma * ma) * (mbb - mb * mb)
            want.append(float((mab - ma * mb) / spread.sqrt()) if spread else None)
    np.testing.assert_allclose(got, want[1:], atol=1e-9)


def test_rolling_matches_pandas(spark):
    rng = np.random.default_rng(2)
    x, y = rng.normal(size=400), rng.normal(size=400)
    rets = long_frame(spark, {"x": list(x), "y": list(x * 0.3 + y)})
    got = np.array([c for (c,) in by_ts(correlation.rolling_correlation(rets, 90)
                                        .where("asset_a = 'x' AND asset_b = 'y'"), "corr")])
    frame = pd.DataFrame({"x": x, "y": x * 0.3 + y})
    want = frame["x"].rolling(90).corr(frame["y"]).to_numpy()[89:]
    np.testing.assert_allclose(got, want, atol=1e-9)


def flags_frame(spark, flags, days=None, vol=True):
    rows = [(M, day(days[i] if days else i + 1), 0.1 if vol else None, None, bool(f)) for i, f in enumerate(flags)]
    return spark.createDataFrame(rows, "market_id long, ts timestamp, downside_vol double, threshold double, "
                                       "is_stress boolean")


def test_spike_and_open_run(spark):
    flags = flags_frame(spark, [0, 1, 0, 1, 1, 0, 1, 1])
    tl = regimes.regime_timeline(flags, 2)
    got = sorted((r.kind, r.start_ts.day, r.end_ts.day) for r in tl.collect())
    assert got == [("normal", 1, 3), ("normal", 6, 6), ("stress", 4, 5), ("stress", 7, 8)]
    counts = regimes.regime_counts(flags, regimes.stress_periods(flags, 2)).first()
    assert (counts.stress_days, counts.normal_days, counts.n_stress_periods) == (5, 3, 2)


def test_run_across_missing_days(spark):
    flags = flags_frame(spark, [1, 1, 0], days=[1, 5, 6])
    got = [(r.start_ts.day, r.end_ts.day, r.n_rows) for r in regimes.stress_periods(flags, 3).collect()]
    assert got == [(1, 5, 2)]


def test_no_stress_gives_one_normal_interval(spark):
    flags = flags_frame(spark, [0, 0, 0, 0])
    got = [(r.kind, r.start_ts.day, r.end_ts.day) for r in regimes.regime_timeline(flags).collect()]
    assert got == [("normal", 1, 4)]


def test_interval_labels_and_default(spark):
    periods = spark.createDataFrame([(M, "stress", day(4), day(5))],
                                    "market_id long, kind string, start_ts timestamp, end_ts timestamp")
    days = spark.createDataFrame([(M, day(i)) for i in range(3, 7)], "market_id long, ts timestamp")
    got = [r.label for r in features.label_by_intervals(days, periods).orderBy("ts").collect()]
    assert got == ["normal", "stress", "stress", "normal"]


def test_window_labels_latest_entry_wins_and_bad_windows_quarantined(spark):
    windows = spark.createDataFrame([
        (1, M, " Stress", day(1), day(3), "analyst", day(10)),
        (2, M, "normal ", day(2), None, "analyst", day(11)),
        (3, M, "bogus", day(1), day(9), "analyst", day(12)),
        (4, M, "stress", day(5), day(4), "analyst", day(13)),
    ], "window_id long, market_id long, kind string, start_ts timestamp, end_ts timestamp, source string, "
       "created_at timestamp")
    days = spark.createDataFrame([(M, day(i)) for i in range(1, 5)], "market_id long, ts timestamp")
    got = [(r.label, r.window_id) for r in features.label_days_by_window(days, windows).orderBy("ts").collect()]
    assert got == [("stress", 1), ("normal", 2), ("normal", 2), ("normal", 2)]
    _, rejected = features.clean_windows(windows)
    assert sorted(r.window_id for r in rejected.collect()) == [3, 4]


def test_market_correlation_and_dispersion(spark):
    cells = {("a", "b"): 0.8, ("a", "c"): 0.2, ("b", "c"): 0.5}
    rows = []
    for a in "abc":
        for b in "abc":
            rows.append((M, day(1), a, b, 1.0 if a == b else cells.get((a, b), cells.get((b, a)))))
    series = spark.createDataFrame(rows, "market_id long, ts timestamp, asset_a string, asset_b string, corr double")
    value = correlation.market_correlation(series.drop("ts")).first().value
    assert value == pytest.approx(0.5)
    means = correlation.asset_mean_correlation(series, "rolling")
    daily = means.groupBy("ts").agg(F.avg("mean_corr").alias("m"), F.stddev_samp("mean_corr").alias("d")).first()
    assert daily.m == pytest.approx(0.666667, abs=1e-6) and daily.d == pytest.approx(0.1, abs=1e-9)


def test_band_edges(spark):
    df = spark.createDataFrame([(0.70,), (0.50,), (0.71,)], "v double")
    from comove.functions.columns import correlation_band
    assert [r.b for r in df.select(correlation_band("v").alias("b")).collect()] == ["high", "weak", "very high"]


def test_chronological_split_eleven_rows(spark):
    df = spark.createDataFrame([(M, day(i)) for i in range(1, 12)], "market_id long, ts timestamp")
    got = [r.split for r in features.chronological_split(df).orderBy("ts").collect()]
    assert got == ["train"] * 8 + ["test"] * 3


def test_balanced_weights_sum_per_class(spark):
    df = spark.createDataFrame([(M, day(i), "stress" if i < 3 else "normal") for i in range(1, 11)],
                               "market_id long, ts timestamp, label string")
    w = features.balanced_weights(df).groupBy("label").agg(F.sum("weight").alias("s")).collect()
    assert all(r.s == pytest.approx(5.0) for r in w)


def test_threshold_and_report(spark):
    rows = [(M, "stress", 0.35), (M, "stress", 0.2), (M, "normal", 0.9), (M, "normal", 0.1), (M, "normal", 0.0)]
    df = classify.threshold(spark.createDataFrame(rows, "market_id long, label string, p_stress double"))
    assert [r.prediction for r in df.collect()] == ["stress", "normal", "stress", "normal", "normal"]
    rep = {r.class_name: r for r in classify.classification_report(df).collect()}
    assert rep["stress"].f1 == pytest.approx(0.5) and rep["normal"].f1 == pytest.approx(0.666667, abs=1e-6)
    assert rep["accuracy"].f1 == pytest.approx(0.6) and rep["accuracy"].precision is None


def test_silhouette_with_singleton(spark):
    points = {"p0": 0.0, "p1": 1.0, "p2": 2.0, "p3": 10.0}
    rows = [(M, a, "d", v) for a, v in points.items()]
    matrix = spark.createDataFrame(rows, "market_id long, asset_a string, asset_b string, corr double")
    labels = spark.createDataFrame([(M, a, 0 if a != "p3" else 1) for a in points],
                                   "market_id long, asset string, cluster int")
    s = structure.silhouette_scores(structure.point_distances(matrix), labels).first()
    assert s.score == pytest.approx(0.637847, abs=1e-6) and s.n_clusters == 2


def test_kmeans_labels_are_numbered_by_first_member():
    X = np.array([[0.0, 0.0], [10.0, 10.0], [0.1, 0.0], [10.0, 9.9]])
    assert list(structure.kmeans_labels(X, 2)) == [0, 1, 0, 1]


def test_pca_matches_numpy(spark):
    rng = np.random.default_rng(3)
    data = rng.normal(size=(200, 4)) @ rng.normal(size=(4, 4))
    rets = long_frame(spark, {f"a{j}": list(data[:, j]) for j in range(4)})
    comps = structure.principal_components(rets, 4)
    got = [r.explained_variance_ratio for r in structure.variance_shares(comps).orderBy("component").collect()]
    vals = np.sort(np.linalg.eigvalsh(np.cov(data.T)))[::-1]
    np.testing.assert_allclose(got, vals / vals.sum(), atol=1e-10)
    load = structure.loadings(comps).toPandas().pivot(index="asset", columns="component", values="loading")
    gram = load.to_numpy().T @ load.to_numpy()
    np.testing.assert_allclose(gram, np.eye(4), atol=1e-10)


def test_mds_never_raises_stress(spark):
    rng = np.random.default_rng(4)
    pts = rng.normal(size=(6, 2))
    rows = [(M, f"a{i}", f"a{j}", float(np.linalg.norm(pts[i] - pts[j]))) for i in range(6) for j in range(6)]
    dist = spark.createDataFrame(rows, "market_id long, asset_a string, asset_b string, distance double")
    out = structure.mds_map(dist).collect()
    assert all(r.stress_end <= r.stress_start for r in out)
    assert out[0].stress_end < 1e-6


def test_forest_separates_planted_classes():
    rng = np.random.default_rng(5)
    X = rng.normal(size=(300, 8))
    y = (X[:, 2] > 0.3).astype(float)
    trees, imp = classify.fit_forest(X, y, np.ones(300), n_trees=30, seed=1)
    p = np.mean([classify._predict_tree(t, X) for t in trees], axis=0)
    assert ((p >= 0.5) == (y == 1)).mean() > 0.97
    assert imp.argmax() == 2 and imp.sum() == pytest.approx(1.0)


def test_snapshot_cleaning_rules(spark):
    # Made-up feed rows for the test: copies, a correction, bad day texts and bad prices.
    rows = [
        (1, M, "Coin ", "2023-01-01 00:00:00 UTC", 5.0, day(1), "feeds/x/7/coin.csv"),
        (1, M, "Coin ", "2023-01-01 00:00:00 UTC", 5.0, day(1), "feeds/x/7/coin.csv"),
        (2, M, "coin", "2023-01-01", 6.0, day(3), "feeds/x/7/coin.csv"),
        (3, M, "coin", "2023-01-02T00:00:00+00:00", float("nan"), day(2), "feeds/x/7/coin.csv"),
        (4, M, "coin", "2023-01-03 00:05:00 UTC", 1.0, day(3), "feeds/x/7/coin.csv"),
        (5, M, "coin", "2023-02-30", 1.0, day(3), "feeds/x/7/coin.csv"),
        (6, M, "coin", "2023-01-04", -2.0, day(4), "feeds/x/7/coin.csv"),
        (7, M, "coin", "2023-01-05", 0.0, day(5), "feeds/x/7/coin.csv"),
    ]
    snaps = spark.createDataFrame(rows, "snap_id long, market_id long, asset string, snapped_at string, "
                                        "price double, ingested_at timestamp, source_file string")
    clean = {(r.ts.day, r.price, r.snap_id) for r in snapshots.clean_snapshots(snaps).collect()}
    assert clean == {(1, 6.0, 2), (2, None, 3), (4, None, 6), (5, 0.0, 7)}
    assert sorted(r.snap_id for r in snapshots.quarantined(snaps).collect()) == [4, 5]
    assert snapshots.normalize_prices(snaps).count() == len(rows)


def test_merge_is_idempotent_and_equals_full_clean(spark):
    rows = [(i, M, "coin", f"2023-01-0{1 + i % 3}", float(i), day(i), "f/coin.csv") for i in range(1, 9)]
    snaps = spark.createDataFrame(rows, "snap_id long, market_id long, asset string, snapped_at string, "
                                        "price double, ingested_at timestamp, source_file string")
    early, late = snapshots.split_at_cutoff(snaps, day(4))
    once = snapshots.merge_snapshot_batch(snapshots.clean_snapshots(early), late)
    twice = snapshots.merge_snapshot_batch(once, late)
    full = snapshots.clean_snapshots(snaps)
    assert sorted(once.collect()) == sorted(full.collect()) == sorted(twice.collect())


def test_rolling_beta_matches_numpy_and_nulls_a_flat_market(spark):
    rng = np.random.default_rng(5)
    n, window = 40, 10
    a, b = rng.normal(0, 0.02, n), rng.normal(0, 0.03, n)
    a[25:25 + window], b[25:25 + window] = 0.01, -0.01
    got = {(r.asset, r.ts.date()): r.beta
           for r in stats.rolling_beta(long_frame(spark, {"a": a, "b": b}), window).collect()}
    assert len(got) == 2 * (n - window + 1)
    m = (a + b) / 2
    for i in range(window - 1, n):
        frame = slice(i - window + 1, i + 1)
        flat = np.var(m[frame], ddof=1) == 0
        for name, x in (("a", a), ("b", b)):
            value = got[(name, day(1 + i).date())]
            if flat:
                assert value is None
            else:
                want = np.cov(x[frame], m[frame], ddof=1)[0, 1] / np.var(m[frame], ddof=1)
                assert value == pytest.approx(want, rel=1e-9, abs=1e-12)


def test_volatility_ratio_ranks_and_missing_regimes(spark):
    vols = spark.createDataFrame(
        [(M, "normal", "a", 0.01, 5), (M, "stress", "a", 0.03, 5),
         (M, "normal", "b", 0.02, 5), (M, "stress", "b", 0.08, 5),
         (M, "normal", "c", 0.0, 5), (M, "stress", "c", 0.05, 5),
         (M, "normal", "d", 0.01, 5)],
        "market_id long, regime string, asset string, vol double, n long")
    got = {r.asset: (r.ratio, r.rank) for r in regimes.volatility_ratio(vols).collect()}
    assert got["b"] == (pytest.approx(4.0), 1) and got["a"] == (pytest.approx(3.0), 2)
    assert got["c"] == (None, None) and got["d"] == (None, None)


def test_regime_transition_windows_and_gaps(spark):
    # Days 1..30 with day 13 missing; one pair whose correlation is the day number.
    days = [d for d in range(1, 31) if d != 13]
    rows = [(M, day(d), x, y, float(d) if x != y else 1.0) for d in days for x in "ab" for y in "ab"]
    series = spark.createDataFrame(rows, "market_id long, ts timestamp, asset_a string, asset_b string, corr double")
    stress = spark.createDataFrame([(M, day(15), day(17), 3), (M, day(3), day(4), 2)],
                                   "market_id long, start_ts timestamp, end_ts timestamp, n_rows long")
    got = {r.start_ts.day: r for r in regimes.regime_transition(series, stress, 10).collect()}
    late, early = got[15], got[3]
    before = [d for d in range(5, 15) if d in days]
    assert late.n_before == len(before) and late.before_corr == pytest.approx(np.mean(before))
    assert late.n_after == 10 and late.after_corr == pytest.approx(np.mean(range(15, 25)))
    assert late.change == pytest.approx(late.after_corr - late.before_corr)
    assert early.n_before == 2 and early.before_corr == pytest.approx(1.5)
    assert early.n_after == 10 and early.after_corr == pytest.approx(np.mean(range(3, 13)))


def test_interval_labels_clip_to_each_markets_days(spark):
    noon = dt.timedelta(hours=12)
    periods = spark.createDataFrame(
        [(M, "stress", day(-30), day(2)), (M, "stress", day(4) + noon, None), (8, "stress", day(1), day(1))],
        "market_id long, kind string, start_ts timestamp, end_ts timestamp")
    days = spark.createDataFrame([(M, day(i)) for i in (1, 2, 3, 4, 5, 9)] + [(9, day(1))],
                                 "market_id long, ts timestamp")
    got = [(r.market_id, r.ts.day, r.label)
           for r in features.label_by_intervals(days, periods).orderBy("market_id", "ts").collect()]
    assert got == [(M, 1, "stress"), (M, 2, "stress"), (M, 3, "normal"), (M, 4, "normal"),
                   (M, 5, "stress"), (M, 9, "stress"), (9, 1, "normal")]


def test_hot_redelivered_record_collapses_before_the_shuffle(spark):
    # Made-up feed rows for the test: one record delivered 20,000 times, its later correction, and a quiet series.
    hot = [(1, M, "coin", "2023-01-01", 5.0, day(1), "f/coin.csv")] * 20000
    rows = hot + [(2, M, "coin", "2023-01-01", 6.0, day(2), "f/coin.csv"),
                  (3, M, "other", "2023-01-01", 1.0, day(1), "f/other.csv")]
    snaps = spark.createDataFrame(rows, "snap_id long, market_id long, asset string, snapped_at string, "
                                        "price double, ingested_at timestamp, source_file string").repartition(8)
    clean = snapshots.clean_snapshots(snaps)
    assert sorted((r.asset, r.price, r.snap_id) for r in clean.collect()) == [("coin", 6.0, 2), ("other", 1.0, 3)]
    plan = clean._jdf.queryExecution().executedPlan().toString()
    assert plan.rfind("partial_max") > plan.rfind("ENSURE_REQUIREMENTS")


def test_zero_filled_returns_adds_only_missing_cells(spark):
    rets = long_frame(spark, {"a": [0.1, None, 0.3], "b": [0.5], "c": [0.2, 0.4]}, days=[1, 2, 4])
    got = sorted((r.ts.day, r.asset, r.ret) for r in panel.zero_filled_returns(rets).collect())
    assert got == [(1, "a", 0.1), (1, "b", 0.5), (1, "c", 0.2), (2, "a", 0.0), (2, "b", 0.0), (2, "c", 0.4),
                   (4, "a", 0.3), (4, "b", 0.0), (4, "c", 0.0)]


def test_winner_key_orders_extreme_times_and_ids(spark):
    early = dt.datetime(1965, 3, 1, 12, 0, 0, 123456, tzinfo=dt.timezone.utc)
    big = 2 ** 63 - 1
    rows = [
        (M, "a", day(1), 1.0, -5, early), (M, "a", day(1), 2.0, -7, early),           # tie on time: -5 wins
        (M, "b", day(1), 3.0, big, day(2)), (M, "b", day(1), 4.0, big - 1, day(2)),   # largest id wins
        (M, "c", day(1), None, 1, day(3)), (M, "c", day(1), 6.0, 2, day(2)),          # later null price wins
        (M, "d", day(1), 7.0, -(2 ** 63), early), (M, "d", day(1), 8.0, 0, early - dt.timedelta(days=9000)),
    ]
    df = spark.createDataFrame(rows, "market_id long, asset string, ts timestamp, price double, snap_id long, "
                                     "ingested_at timestamp")
    got = {r.asset: (r.price, r.snap_id, r.ingested_at) for r in snapshots.pick_latest(df).collect()}
    assert got["a"][:2] == (1.0, -5) and got["a"][2].replace(tzinfo=dt.timezone.utc) == early
    assert got["b"][:2] == (3.0, big)
    assert got["c"][:2] == (None, 1)
    assert got["d"][:2] == (7.0, -(2 ** 63)) and got["d"][2].replace(tzinfo=dt.timezone.utc) == early
