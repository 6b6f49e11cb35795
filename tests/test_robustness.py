"""Results that must hold for many markets, extreme returns, stopped writes and other time zones."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from comove.operators.correlation import ewma_correlation, rolling_correlation
from comove.plans import pipeline
from comove.sources import upsert
from comove.sources.files import PRICE_FILE_SCHEMA, read_price_files, read_wide_panel, write_wide
from comove.sources.upsert import CleanPriceTable
from comove.streaming.maintain import DerivedTable


def _returns(spark, values: np.ndarray):
    start = dt.datetime(2022, 1, 1, tzinfo=dt.timezone.utc)
    rows = [(1, start + dt.timedelta(days=i), name, float(v))
            for i, pair in enumerate(values) for name, v in zip("ab", pair)]
    return spark.createDataFrame(rows, "market_id long, ts timestamp, asset string, ret double")


def _series(frame) -> dict:
    rows = frame.where("asset_a = 'a' and asset_b = 'b'").select("ts", "corr").collect()
    return {row.ts: row["corr"] for row in rows}


def test_extreme_return_passes_through_both_series(spark):
    values = np.random.default_rng(4).normal(0, 0.02, (300, 2))
    shocked = values.copy()
    shocked[120] = 1e6
    days = [row.ts for row in _returns(spark, values).where("asset = 'a'").orderBy("ts").select("ts").collect()]
    rolling = _series(rolling_correlation(_returns(spark, shocked)))
    assert len(rolling) == 211
    for day in (100, 210, 299):
        assert rolling[days[day]] == pytest.approx(np.corrcoef(shocked[day - 89:day + 1].T)[0, 1], abs=1e-9)
    plain, weighted = (_series(ewma_correlation(_returns(spark, x))) for x in (values, shocked))
    assert len(weighted) == len(plain) == 299
    assert all(weighted[day] == pytest.approx(plain[day], abs=1e-12) for day in days[1:120])


def test_price_file_with_another_header_is_refused(spark, tmp_path):
    folder = tmp_path / "7"
    folder.mkdir()
    names = PRICE_FILE_SCHEMA.fieldNames()
    (folder / "coin.csv").write_text(",".join([*names[:2], "cap", "volume"]) + "\n2024-01-01,1.5,2,3\n")
    with pytest.raises(Exception, match="(?i)header"):
        read_price_files(spark, str(folder / "coin.csv")).collect()


def test_wide_file_keeps_days_in_other_time_zones(spark, tmp_path):
    panel = _returns(spark, np.array([[1.5, 2.5], [3.5, 4.5]])).withColumnRenamed("ret", "price").cache()
    expected = {(r.day, r.asset, r.price) for r in panel.select(F.unix_seconds("ts").alias("day"), "asset", "price").collect()}
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        write_wide(panel, str(tmp_path / "wide"), ["ts"], "asset", "price")
        found = read_wide_panel(spark, str(tmp_path / "wide")).select(F.unix_seconds("ts").alias("day"), "asset", "price")
        assert {tuple(row) for row in found.collect()} == expected
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def _feed(spark, price: float, snap_id: int):
    stamp = dt.datetime(2024, 1, 2, tzinfo=dt.timezone.utc) + dt.timedelta(hours=snap_id)
    return spark.createDataFrame(
        [(snap_id, 1, "coin", "2024-01-01", price, stamp, "feeds/usd/1/coin.csv")],
        "snap_id long, market_id long, asset string, snapped_at string, price double, ingested_at timestamp, "
        "source_file string")


def test_interrupted_upsert_is_finished_by_the_next(spark, tmp_path, monkeypatch):
    table = CleanPriceTable(spark, str(tmp_path), buckets=2)
    table.upsert(_feed(spark, 1.0, 1), "first")

    def stop(name):
        raise KeyboardInterrupt

    monkeypatch.setattr(table, "_publish", stop)
    with pytest.raises(KeyboardInterrupt):
        table.upsert(_feed(spark, 2.0, 2), "second")
    restarted = CleanPriceTable(spark, str(tmp_path), buckets=2)
    restarted.recover()
    assert [row.price for row in restarted.current().collect()] == [2.0]
    restarted.upsert(_feed(spark, 1.0, 1), "first")
    assert [row.price for row in restarted.current().collect()] == [2.0]


def test_upsert_leaves_stored_rows_in_place(spark, tmp_path):
    table = CleanPriceTable(spark, str(tmp_path), buckets=1)
    table.upsert(_feed(spark, 1.0, 1), "first")
    files = set((tmp_path / "prices").rglob("*.parquet"))
    table.upsert(_feed(spark, 2.0, 2).withColumn("asset", F.lit("other")), "second")
    assert files < set((tmp_path / "prices").rglob("*.parquet"))
    assert sorted((row.asset, row.price) for row in table.current().collect()) == [("coin", 1.0), ("other", 2.0)]


def test_many_upserts_to_a_bucket_are_merged(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(upsert, "MOST_FOLDERS", 2)
    table = CleanPriceTable(spark, str(tmp_path), buckets=1)
    for number, asset in [(4, "coin"), (1, "other"), (3, "coin"), (5, "other")]:
        table.upsert(_feed(spark, float(number), number).withColumn("asset", F.lit(asset)), f"batch-{number}")
        assert len(table._folders()[0]) <= 2
    assert sorted((row.asset, row.price) for row in table.current().collect()) == [("coin", 4.0), ("other", 5.0)]


def test_emptied_result_leaves_the_derived_table(spark, tmp_path):
    table = CleanPriceTable(spark, str(tmp_path), buckets=2)
    cheap = DerivedTable(spark, str(tmp_path), "cheap", lambda clean: clean.where("price < 5").select("market_id", "price"))
    for number, (price, left) in enumerate([(1.0, 1), (9.0, 0)], start=1):
        batch = _feed(spark, price, number)
        table.upsert(batch, f"batch-{number}")
        cheap.refresh(table, table.touched_buckets(batch), f"batch-{number}")
        assert cheap.current().count() == left


def test_a_stage_runs_only_after_those_it_reads_from():
    assert pipeline.required_stages("pca") == ["ingest", "returns", "pca"]
    assert pipeline.required_stages("clustering") == ["ingest", "returns", "describe", "clustering"]
    assert pipeline.required_stages("report") == [stage for stage in pipeline.STAGES if stage != "pca"]
