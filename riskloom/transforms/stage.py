"""Base classes that let a dataclass be a ``pyspark.ml`` stage.

Stages chain in a ``Pipeline``, and fitted ones are saved and loaded like any other Spark model.
"""

import dataclasses
import json
from typing import Any, Self

from pyspark.ml import Estimator, Transformer
from pyspark.ml.util import (
    DefaultParamsReader,
    MLReadable,
    MLReader,
    MLWritable,
    MLWriter,
)
from pyspark.sql import DataFrame, SparkSession

from riskloom.operators.bounded import create_local_table
from riskloom.sources.workspace import replacing


class Learner(Estimator):
    """A stage that learns from a table. Its fields are its settings."""

    def __post_init__(self) -> None:
        Estimator.__init__(self)


class Stage(Transformer, MLWritable, MLReadable):
    """A stage that is ready to apply. Its fields hold JSON values, tables or other stages."""

    def __post_init__(self) -> None:
        Transformer.__init__(self)

    def write(self) -> MLWriter:
        return _StageWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _StageReader(cls)

    def state(self) -> dict[str, Any]:
        """What is saved."""
        return {
            field.name: getattr(self, field.name) for field in dataclasses.fields(self)
        }

    @classmethod
    def from_state(cls, state: dict[str, Any]) -> Self:
        """The stage that ``state`` describes."""
        return cls(**state)


def save_stage(
    spark: SparkSession, stage: MLWritable, output_dir: str, name: str
) -> None:
    """Save a fitted stage or chain inside a job's output location; a rerun replaces it."""
    with replacing(spark, f"{output_dir}/{name}") as target:
        stage.save(target)


class _StageWriter(MLWriter):
    def __init__(self, stage: Stage):
        super().__init__()
        self.stage = stage

    def saveImpl(self, path: str) -> None:
        parts: list[str] = []

        def store_apart(value: Any) -> dict[str, str]:
            parts.append(f"part-{len(parts)}")
            if isinstance(value, DataFrame):
                value.write.parquet(f"{path}/{parts[-1]}")
                return {"$table": parts[-1]}
            value.save(f"{path}/{parts[-1]}")
            return {"$stage": parts[-1]}

        kind = type(self.stage)
        metadata = {
            "class": f"{kind.__module__}.{kind.__name__}",
            "uid": self.stage.uid,
            "state": json.dumps(self.stage.state(), default=store_apart),
        }
        rows = create_local_table(
            self.sparkSession, [(json.dumps(metadata),)], "value string"
        )
        rows.write.text(f"{path}/metadata")


class _StageReader(MLReader):
    def __init__(self, kind: type[Stage]):
        super().__init__()
        self.kind = kind

    def load(self, path: str) -> Stage:
        spark = self.sparkSession

        def fetch_apart(value: dict[str, Any]) -> Any:
            if "$table" in value:
                return spark.read.parquet(f"{path}/{value['$table']}")
            if "$stage" in value:
                return DefaultParamsReader.loadParamsInstance(
                    f"{path}/{value['$stage']}", spark
                )
            return value

        state = DefaultParamsReader.loadMetadata(path, spark)["state"]
        return self.kind.from_state(json.loads(state, object_hook=fetch_apart))
