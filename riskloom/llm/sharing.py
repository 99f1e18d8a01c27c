"""Broadcast vocabularies, rule indexes and models to the executors."""

import pickle
from typing import Any

from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession

MAX_SHARED_BYTES = 256 * 2**20


def share_if_small(spark: SparkSession, value: Any) -> Broadcast | None:
    """Broadcast an object with its class definitions, or return None if it is too large."""
    pickled = cloudpickle.dumps(value)
    if len(pickled) > MAX_SHARED_BYTES:
        return None
    return spark.sparkContext.broadcast(_PickledByValue(pickled))


def broadcast_or_raise(spark: SparkSession, value: Any) -> Broadcast:
    """Broadcast an object that every task needs in full. Raise ValueError if it is too large."""
    if (broadcast := share_if_small(spark, value)) is None:
        raise ValueError(
            f"a {type(value).__name__} exceeds the {MAX_SHARED_BYTES} bytes allowed"
        )
    return broadcast


class _PickledByValue:
    """Unpickles to the wrapped object. A plain broadcast would pickle classes by reference only."""

    def __init__(self, pickled: bytes):
        self.pickled = pickled

    def __reduce__(self) -> tuple:
        return pickle.loads, (self.pickled,)
