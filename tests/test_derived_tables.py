"""Features, cluster tables, quartiles and matrix files on small inputs with known answers."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from comove.operators import correlation, features, panel, stats, structure
from comove.sources import files

START = dt.datetime(2023, 1, 1, tzinfo=dt.timezone.utc)
SERIES = "market_id long, ts timestamp, asset_a string, asset_b string, corr double"


def series_of(spark, values: dict[int, float]):
    """A two-asset correlation series with the given off-diagonal value on each day."""
    return spark.createDataFrame([(1, START + dt.timedelta(days=d), a, b, 1.0 if a == b else v)
                                  for d, v in values.items() for a in "xy" for b in "xy"], SERIES)


def days_of(rows) -> list[int]:
    return sorted((r.ts - START.replace(tzinfo=None)).days for r in rows)


@pytest.fixture(scope="module")
def both(spark):
    return (series_of(spark, {d: d / 10 for d in range(1, 8)}), series_of(spark, {d: 0.5 for d in (0, 1, 2, 4, 5, 6, 7)}))


def test_common_days_and_lags_count_rows_not_calendar_days(both):
    rolling, ewma = both
    days = features.common_timestamps(rolling, ewma)
    assert days_of(days.collect()) == [1, 2, 4, 5, 6, 7]
    rows = features.lag_features(correlation.asset_mean_correlation(rolling, "rolling"), days).orderBy("ts").collect()
    means = [(1 + d / 10) / 2 for d in (1, 2, 4, 5, 6, 7)]
    for i, row in enumerate(rows):
        assert row.value == pytest.approx(means[i])
        for lag in (1, 2, 3):
            assert row[f"lag{lag}"] == (pytest.approx(means[i - lag]) if i >= lag else None)
        assert row.change == (pytest.approx(means[i] - means[i - 1]) if i else None)


def test_correlation_features_have_all_lags(both):
    rolling, ewma = (correlation.asset_mean_correlation(s, name) for s, name in zip(both, ("rolling", "ewma")))
    rows = features.correlation_features(rolling, ewma).orderBy("ts").collect()
    assert days_of(rows) == [5, 6, 7]
    first = rows[0].asDict()
    assert [first[name] for name in features.FEATURES] == pytest.approx([0.75, 0.75, 0.0, 0.0, 0.7, 0.6, 0.55, 0.05])


def test_cluster_members_are_named_in_asset_order(spark):
    labels = spark.createDataFrame([(1, "zed", 0), (1, "aBC", 0), (1, "mid", 1), (1, "gone", 1)],
                                   "market_id long, asset string, cluster int")
    assets = spark.createDataFrame([(1, a) for a in ("zed", "aBC", "mid", "mid")], "market_id long, asset string")
    found = {r.cluster: (r["size"], r.members) for r in structure.cluster_members(labels, assets).collect()}
    assert found == {0: (2, "Abc, Zed"), 1: (1, "Mid")}


def test_sweep_scores_planted_groups_best(spark):
    group = np.array([0, 0, 1, 1, 2, 2])
    corr = np.where(group[:, None] == group, 0.95, 0.05)
    np.fill_diagonal(corr, 1.0)
    matrix = spark.createDataFrame([(1, "abcdef"[i], "abcdef"[j], float(x)) for (i, j), x in np.ndenumerate(corr)],
                                   "market_id long, asset_a string, asset_b string, corr double")
    sweep = structure.kmeans_sweep(matrix, 6, 10, 42).checkpoint()
    scores = {r.k: r.score for r in structure.silhouette_scores(structure.point_distances(matrix), sweep,
                                                               keys=("market_id", "k")).collect()}
    assert sorted(scores) == [2, 3, 4, 5] and max(scores, key=scores.get) == 3 and scores[3] > 0.9


def test_variance_shares_of_zero_filled_returns(spark):
    rows = [(1, START + dt.timedelta(days=d), a, r) for d, (x, y) in enumerate([(0.1, None), (-0.1, 0.0), (0.2, None), (0.0, 0.3)])
            for a, r in (("x", x), ("y", y))]
    filled = panel.zero_filled_returns(spark.createDataFrame(rows, "market_id long, ts timestamp, asset string, ret double"))
    shares = structure.variance_shares(structure.principal_components(filled, 2)).orderBy("component").collect()
    values = np.linalg.eigvalsh(np.cov([[0.1, -0.1, 0.2, 0.0], [0, 0, 0, 0.3]]))[::-1]
    assert [r.explained_variance_ratio for r in shares] == pytest.approx(list(values / values.sum()))


def test_approximate_quartiles_stay_within_their_rank_error(spark):
    values = np.random.default_rng(6).permutation(2001) / 1000
    rows = spark.createDataFrame([(1, START + dt.timedelta(days=i), "x", float(v)) for i, v in enumerate(values)],
                                 "market_id long, ts timestamp, asset string, ret double")
    found = stats.approx_return_quartiles(rows).first()
    assert [found.q25, found.q50, found.q75] == pytest.approx([0.5, 1.0, 1.5], abs=0.02)


def test_matrix_files_in_both_layouts(spark, tmp_path):
    series = series_of(spark, {0: 0.25, 3: -0.5})
    files.write_matrix_series(series, f"{tmp_path}/stacked")
    back = files.read_matrix_series(spark, f"{tmp_path}/stacked")
    assert sorted(map(tuple, back.select(series.columns).collect())) == sorted(map(tuple, series.collect()))
    (tmp_path / "flat/market_id=1").mkdir(parents=True)
    (tmp_path / "flat/market_id=1/part.csv").write_text(f"{files.DAY},x_y,x_z\n2023-01-01,0.5,\n2023-01-02,none,-1\n")
    flat = files.read_matrix_series(spark, f"{tmp_path}/flat").orderBy("ts", "asset_b").collect()
    assert [(r.ts.day, r.asset_a, r.asset_b, r.corr) for r in flat] == [
        (1, None, "x_y", 0.5), (1, None, "x_z", None), (2, None, "x_y", None), (2, None, "x_z", -1.0)]


def test_matrix_files_are_written_and_read_without_shuffling_cells(spark, tmp_path):
    rng = np.random.default_rng(3)
    returns = spark.createDataFrame(
        [(m, START + dt.timedelta(days=d), a, float(rng.normal())) for m, assets in ((1, "xyz"), (2, "vw"))
         for a in assets for d in range(9)], "market_id long, ts timestamp, asset string, ret double")
    matrices = correlation.rolling_matrices(returns, 5)
    files.write_matrices(matrices, f"{tmp_path}/stacked")
    lines = [path.read_text().splitlines() for path in sorted(tmp_path.glob("stacked/market_id=*/*.txt"))]
    assert [found[0] for found in lines] == [f"{files.DAY},asset_a,x,y,z", f"{files.DAY},asset_a,v,w"]
    assert [[line[:12] for line in found[1:]] for found in lines] == [
        [f"2023-01-0{d},{a}" for d in range(5, 10) for a in assets] for assets in ("xyz", "vw")]

    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        back = files.read_matrix_series(spark, f"{tmp_path}/stacked")
        assert "SortMergeJoin" not in back._jdf.queryExecution().executedPlan().toString()
        want = correlation.rolling_correlation(returns, 5)
        assert sorted(map(tuple, back.collect())) == sorted(map(tuple, want.collect()))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
