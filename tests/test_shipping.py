"""Grouped pandas operators run when executors cannot import the package themselves."""

from __future__ import annotations

import os
import subprocess
import sys
import tempfile

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))

# The package is put on the path of the calling process only, and the process
# runs from an unrelated folder, so Python workers can reach the package's
# functions only if they were shipped with the task.
SCRIPT = f"""
import sys
sys.path.insert(0, {REPO!r})
import numpy as np
from comove.operators import structure
from comove.session import build_session
spark = build_session(master="local[2]", shuffle_partitions=2)
rng = np.random.default_rng(1)
rows = [(1, i, a, float(v)) for a in ("a", "b", "c") for i, v in enumerate(rng.normal(size=30))]
rets = spark.createDataFrame(rows, "market_id long, day long, asset string, ret double").selectExpr(
    "market_id", "timestamp_seconds(day * 86400) AS ts", "asset", "ret")
shares = structure.variance_shares(structure.principal_components(rets, 2)).collect()
print("SHARES", len(shares))
"""


def test_grouped_fit_runs_without_package_on_worker_path():
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    with tempfile.TemporaryDirectory() as cwd:
        done = subprocess.run([sys.executable, "-c", SCRIPT], cwd=cwd, env=env, capture_output=True,
                              text=True, timeout=300)
    assert "SHARES 2" in done.stdout, done.stderr[-2000:]
