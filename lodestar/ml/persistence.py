"""Saving and reloading pipelines, choosing the class from the saved metadata.

``PipelineModel.load`` accepts the folder of an unfitted ``Pipeline`` and fails only
later, when scoring. ``load_fitted`` reads the class name recorded at save time first
and refuses anything that is not a fitted model.
"""

from __future__ import annotations

import json

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import SparkSession


def save_pipeline(stage: Pipeline | PipelineModel, path: str) -> str:
    """Persist a pipeline, fitted or not, overwriting an earlier copy."""
    stage.write().overwrite().save(path)
    return path


def saved_class(spark: SparkSession, path: str) -> str:
    """The JVM class name written in a saved stage's metadata."""
    line = spark.read.text(f"{path.rstrip('/')}/metadata").first()
    if line is None:
        raise FileNotFoundError(f"no stage metadata under {path}")
    return json.loads(line[0])["class"]


def load_fitted(spark: SparkSession, path: str) -> PipelineModel:
    """Load a fitted pipeline; raise ``TypeError`` for an unfitted one."""
    cls = saved_class(spark, path)
    if not cls.endswith("PipelineModel"):
        raise TypeError(f"{path} holds {cls}, not a fitted pipeline model")
    return PipelineModel.read().session(spark).load(path)
