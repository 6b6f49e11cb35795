"""Saved results are held to their stated columns, and a report survives the failure of any of its parts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from comove.plans import report, results, storage
from comove.session import run_dir
from comove.sources.snapshots import SchemaError

#: Made up for the tests: two assets of market 1 that always move together.
SAVED = {
    "returns": [(1, None, "corecoin", 0.1), (2, None, "x", 0.1)],
    "report_matrix": [(1, a, b, 1.0 if a == b else 0.8) for a in ("corecoin", "x") for b in ("corecoin", "x")],
    "stress_flags": [(1, None, 0.1, 0.2, False)],
    "regime_correlation": [(1, "normal", "corecoin", "x", 0.25), (1, "stress", "corecoin", "x", None)],
    "regime_volatility": [(1, "normal", "x", 0.5, 9), (1, "stress", "x", None, 1)],
    "kmeans_clusters": [(1, "corecoin", 0), (1, "x", 1)],
    "silhouette": [(1, 2, 0.5)],
    "report_variance_shares": [(1, "PC1", 0.9), (1, "PC2", 0.1)],
    "classification_report": [(1, "accuracy", None, None, 0.75, 4)],
}


@pytest.fixture
def saved(spark):
    root = run_dir(spark, "saved-results")
    for name, rows in SAVED.items():
        storage.write_table(spark.createDataFrame(rows, results.RESULTS[name]), root, name)
    return root


def read_report(spark, root):
    rows = {(r.market_id, r.section, r.metric, r.subject): r.value
            for r in storage.read_table(spark, root, "market_report").collect()}
    status = {(r.market_id, r.section): (r.status, r.error)
              for r in storage.read_table(spark, root, "report_status").collect()}
    return rows, status


def test_whole_report(spark, saved):
    report.write_report(spark, saved)
    rows, status = read_report(spark, saved)
    assert rows[1, "anchor", "most_correlated", "x"] == 0.8
    assert rows[1, "market", "market_correlation", "very high"] == 0.8
    assert rows[1, "regime", "increase", ""] == -0.25
    assert rows[1, "cluster", "size", "0: Corecoin"] == 1 and rows[1, "cluster", "pc1_share", ""] == 0.9
    assert rows[1, "classifier", "accuracy", ""] == 0.75
    assert {s for (m, _), (s, _) in status.items() if m == 1} == {"done"}
    assert {s for (m, _), (s, _) in status.items() if m == 2} == {"empty"} and len(status) == 10


@pytest.mark.parametrize("faulty", report.SECTIONS)
def test_any_part_may_fail_while_its_tasks_run(spark, saved, faulty):
    report.write_report(spark, saved)
    whole, _ = read_report(spark, saved)

    def broken(read, p):
        return [rows.withColumn("value", F.raise_error(F.lit("made-up fault")).cast("double"))
                for rows in report.SECTIONS[faulty](read, p)]

    report.write_report(spark, saved, sections=report.SECTIONS | {faulty: broken})
    rows, status = read_report(spark, saved)
    assert rows == {key: value for key, value in whole.items() if key[1] != faulty}
    for (market, section), (state, error) in status.items():
        assert state == ("failed" if section == faulty else "done" if market == 1 else "empty")
        assert ("made-up fault" in error) if section == faulty else error is None


def test_missing_result_fails_only_its_part(spark):
    root = run_dir(spark, "partly-saved")
    for name in set(SAVED) - {"silhouette"}:
        storage.write_table(spark.createDataFrame(SAVED[name], results.RESULTS[name]), root, name)
    report.write_report(spark, root)
    _, status = read_report(spark, root)
    assert status[1, "cluster"][0] == "failed" and "silhouette" in status[1, "cluster"][1]
    assert [s for s in report.SECTIONS if status[1, s][0] == "done"] == ["anchor", "market", "regime", "classifier"]


def test_regime_results_come_back_as_saved(spark, saved):
    cells, labels = results.regime_results(spark, saved)
    assert sorted(tuple(r) for r in cells.where("value IS NOT NULL").collect()) == [
        ("correlation", 1, "normal", "corecoin", "x", 0.25), ("volatility", 1, "normal", "x", "x", 0.5)]
    assert cells.count() == 4 and labels.count() == 2


def test_absent_results(spark):
    root = run_dir(spark, "no-results")
    labels = results.read_result(spark, root, "kmeans_clusters")
    assert labels.columns == ["market_id", "asset", "cluster"] and labels.count() == 0
    with pytest.raises(results.MissingResult, match="regime_volatility"):
        results.read_result(spark, root, "regime_volatility")


@pytest.mark.parametrize("columns", ["market_id long, asset string", "market_id long, asset string, cluster long",
                                     "market_id long, asset string, cluster int, extra int"])
def test_results_with_other_columns_are_refused(spark, columns):
    root = run_dir(spark, "other-columns")
    storage.write_table(spark.createDataFrame([], columns), root, "kmeans_clusters")
    with pytest.raises(SchemaError, match="kmeans_clusters"):
        results.read_result(spark, root, "kmeans_clusters")
