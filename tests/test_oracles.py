"""Each query with reference SQL matches DuckDB on the sf0.01 tables."""

from __future__ import annotations

import pytest

from comove.plans import queries
from comove.plans.oracle import ORACLES
from tests.conftest import assert_frames_match, duck


@pytest.mark.parametrize("name", sorted(ORACLES))
def test_query_matches_reference_sql(spark, sf01, name):
    actual = getattr(queries, name)(spark, sf01).toPandas()
    expected = duck(sf01, ORACLES[name])
    assert_frames_match(actual, expected)
