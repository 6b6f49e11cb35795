"""Flags known on each day equal those of a whole analysis per day."""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from comove.operators import panel, point_in_time, regimes
from comove.sources.snapshots import pick_latest

START = dt.datetime(2023, 1, 1, tzinfo=dt.timezone.utc)
WINDOW, Q, WARM_UP = 4, 0.6, 8
TYPED = "market_id long, asset string, ts timestamp, price double, snap_id long, ingested_at timestamp"


def made_up_feed(seed: int) -> list[tuple]:
    """Late, missing, early, corrected, repeated and empty records of two markets; one asset is listed later."""
    rng, rows = np.random.default_rng(seed), []
    for market, assets in ((1, "abc"), (2, "ab")):
        for asset in assets:
            for day in range(15 if asset == "c" else 0, 60):
                if rng.random() < 0.03:
                    continue
                price = None if rng.random() < 0.04 else float(np.exp(rng.normal(scale=0.1)))
                delay = rng.choice([0, 0, 0, 0, 0, 0, 1, 3, 9, -2])
                row = (market, asset, START + dt.timedelta(days=day), price, len(rows),
                       START + dt.timedelta(days=int(day + delay), hours=5))
                rows += [row] * int(rng.choice([1, 1, 1, 2]))
                if rng.random() < 0.1:
                    rows.append((*row[:3], float(rng.choice([0, 1, 3])), len(rows) + 1000,
                                 row[5] + dt.timedelta(days=int(rng.integers(0, 12)))))
    return rows


def test_replay_equals_one_analysis_per_day(spark):
    typed = spark.createDataFrame(made_up_feed(3), TYPED).repartition(5)
    versions = point_in_time.record_versions(typed, pick_latest)
    known = point_in_time.known_flags(versions, WINDOW, Q, WARM_UP)
    # Every view of a market is analysed as a market of its own.
    day = F.floor(F.unix_seconds("ingested_at") / 86400)
    first = int(START.timestamp()) // 86400
    views = typed.withColumn("view", F.explode(F.sequence(F.lit(first), F.lit(first + 75)))).where(day <= F.col("view"))
    views = views.withColumn("market_id", F.col("market_id") * 1_000_000 + F.col("view"))
    flags = regimes.stress_flags(panel.returns_panel(pick_latest(views)), WINDOW, Q, WARM_UP)
    seen = flags.where(F.unix_seconds("ts") / 86400 == F.col("market_id") % 1_000_000)
    want = {(r.market_id // 1_000_000, r.ts): r.is_stress for r in seen.collect()}
    got = {(r.market_id, r.ts): r.known_stress for r in known.collect()}
    assert got == want and len(got) > 45 and 5 < sum(got.values()) < len(got)


def test_later_records_change_no_known_flag(spark):
    rows = made_up_feed(4)
    cut = START + dt.timedelta(days=40)
    found = []
    for kept in (rows, [r for r in rows if r[5] < cut]):
        versions = point_in_time.record_versions(spark.createDataFrame(kept, TYPED), pick_latest)
        flags = point_in_time.known_flags(versions, WINDOW, Q, WARM_UP).where(F.col("ts") < F.lit(cut))
        found.append(sorted(tuple(r) for r in flags.collect()))
    assert found[0] == found[1] and found[0]


def test_comparison_keeps_days_of_either_side(spark):
    known = spark.createDataFrame([(1, START, True)], "market_id long, ts timestamp, known_stress boolean")
    final = spark.createDataFrame([(1, START + dt.timedelta(days=1), False)], "market_id long, ts timestamp, is_stress boolean")
    rows = point_in_time.compare_with_final(known, final).orderBy("ts").collect()
    assert [(r.known_stress, r.final_stress) for r in rows] == [(True, None), (None, False)]
