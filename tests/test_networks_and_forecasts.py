"""The correlation network, quarterly forecasts and changing groups, on made-up markets."""

from __future__ import annotations

import datetime as dt
from itertools import combinations

import numpy as np
import pytest

from comove.operators import group_changes, network
from comove.operators.features import FEATURES

START = dt.datetime(2023, 1, 1, tzinfo=dt.timezone.utc)
RETURNS = "market_id long, ts timestamp, asset string, ret double"


def day(i: int) -> dt.datetime:
    return START + dt.timedelta(days=i)


def plain_network(series: dict, min_days: int, above: float) -> dict:
    near = {name: set() for name in series}
    for a, b in combinations(series, 2):
        both = sorted(series[a].keys() & series[b].keys())
        x, y = (np.array([series[s][d] for d in both]) for s in (a, b))
        if len(both) >= min_days and np.ptp(x) > 0 and np.ptp(y) > 0 and np.corrcoef(x, y)[0, 1] > above:
            near[a].add(b)
            near[b].add(a)
    found = {}
    for name in series:
        group, open_ = {name}, [name]
        while open_:
            new = near[open_.pop()] - group
            group |= new
            open_ += new
        found[name] = (len(near[name]), len(group), *min(group))
    return found


@pytest.mark.parametrize("block", [4, 512])
def test_network_equals_comparing_every_pair(spark, block):
    rng, n = np.random.default_rng(5), 40
    common = rng.normal(size=(3, n))
    series = {}
    for i in range(18):
        values = common[i % 3] + rng.normal(size=n) * (0.6 + 0.05 * i)
        days = range(n) if i % 4 else range(i, n)
        series[(i // 3, "abc"[i % 3])] = {d: float(values[d]) for d in days}
    series[(7, "constant")] = dict.fromkeys(range(n), 0.1)
    series[(7, "jump")] = {d: 0.1 if d < 20 else 1e6 * d for d in range(n)}
    series[(7, "short")] = {d: float(common[0, d]) for d in range(10)}
    series[(7, "half")] = {d: float(common[1, d]) for d in range(20)}
    rows = [(m, day(d), a, x) for (m, a), values in series.items() for d, x in values.items()]
    returns = spark.createDataFrame(rows + [(7, day(99), "half", None), (8, day(1), "none", None)], RETURNS)
    found = network.correlation_network(returns, 15, 0.5, block).collect()
    assert {(r.market_id, r.asset): tuple(r)[2:] for r in found} == plain_network(series, 15, 0.5)


def test_blocks_meet_without_being_shuffled(spark):
    packed = spark.createDataFrame([(i, [1], ["a"], [0], b"") for i in range(3)], network.BLOCK_OUTPUT)
    pairs = network.block_pairs(packed)
    assert sorted((r.low.block, r.high.block) for r in pairs.collect()) == [(0, 0), (0, 1), (0, 2), (1, 1), (1, 2), (2, 2)]
    plan = pairs._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" in plan and "Exchange" not in plan


def test_network_of_nothing(spark):
    assert network.correlation_network(spark.createDataFrame([], RETURNS)).count() == 0


def test_kept_share_equals_comparing_pairs(spark):
    rng = np.random.default_rng(8)
    quarters = [dt.date(2023, 1, 1), dt.date(2023, 7, 1), dt.date(2023, 10, 1)]
    labels = {q: dict(zip("abcdef", rng.integers(0, 2, 6).tolist())) for q in quarters}
    rows = [(1, q, a, c) for q, found in labels.items() for a, c in found.items()] + [(2, q, "only", 0) for q in quarters]
    found = group_changes.kept_shares(
        spark.createDataFrame(rows, "market_id long, quarter_start date, asset string, cluster int")).collect()
    assert len(found) == len(rows)
    for r in found:
        at = quarters.index(r.quarter_start)
        if r.market_id == 2 or at == 0:
            assert r.kept_share is None
            continue
        now, last = labels[quarters[at]], labels[quarters[at - 1]]
        kept = [(now[a] == now[r.asset]) == (last[a] == last[r.asset]) for a in now if a != r.asset]
        assert r.kept_share == pytest.approx(np.mean(kept))


def test_groups_follow_the_last_matrix_of_each_quarter(spark):
    def matrix(ts, groups):
        return [(1, ts, a, b, 1.0 if a == b else 0.9 if (a in groups) == (b in groups) else 0.1)
                for a in "wxyz" for b in "wxyz"]

    rows = matrix(day(10), "wz") + matrix(day(80), "wx") + matrix(day(100), "wx") + matrix(day(200), "wy")
    series = spark.createDataFrame(rows, "market_id long, ts timestamp, asset_a string, asset_b string, corr double")
    found = {(str(r.quarter_start), r.asset): (r.cluster, r.kept_share) for r in group_changes.group_changes(series).collect()}
    assert [found["2023-01-01", a] for a in "wxyz"] == [(0, None), (0, None), (1, None), (1, None)]
    assert [found["2023-04-01", a] for a in "wxyz"] == [(0, 1.0), (0, 1.0), (1, 1.0), (1, 1.0)]
    assert [found["2023-07-01", a][0] for a in "wxyz"] == [0, 1, 0, 1]
    assert all(found["2023-07-01", a][1] == pytest.approx(1 / 3) for a in "wxyz")


def test_only_one_cell_a_pair_and_quarter_is_compared(spark):
    series = spark.createDataFrame([(1, day(i), "w", "w", 1.0) for i in range(5)],
                                   "market_id long, ts timestamp, asset_a string, asset_b string, corr double")
    plan = group_changes.quarter_end_matrices(series)._jdf.queryExecution().sparkPlan().toString()
    assert -1 < plan.find("Window") < plan.find("HashAggregate") and "SortAggregate" not in plan
