"""Per-market results the stream keeps current, computed from clean prices."""

from __future__ import annotations

from pyspark.sql import DataFrame

from comove.plans import chain


def stress_flags_from_clean(clean: DataFrame) -> DataFrame:
    return chain.flags(chain.returns_from_clean(clean))


def rolling_correlation_from_clean(clean: DataFrame) -> DataFrame:
    return chain.rolling(chain.returns_from_clean(clean))
