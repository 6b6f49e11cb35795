"""Sending trained models to tasks, which need not have this library installed."""

from __future__ import annotations

import pickle
from collections.abc import Callable

from pyspark import cloudpickle
from pyspark.sql import SparkSession


def share_model(spark: SparkSession, model) -> Callable:
    """A function that gives ``model`` inside a task; its class travels with it."""
    shared = spark.sparkContext.broadcast(cloudpickle.dumps(model))
    return lambda: pickle.loads(shared.value)
