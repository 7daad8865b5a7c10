"""Save and load small fitted models as Parquet, so later jobs can reuse them without refitting."""

from __future__ import annotations

import io
from dataclasses import fields
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

Model = TypeVar("Model")


def _encode(value) -> bytes:
    buffer = io.BytesIO()
    np.save(buffer, value, allow_pickle=False)
    return buffer.getvalue()


def _decode(data: bytes):
    array = np.load(io.BytesIO(data), allow_pickle=False)
    return array if array.ndim else array.item()


def save_model(spark: SparkSession, model, path: str) -> None:
    """Write a dataclass of numbers and arrays, such as a ``ToxicityModel``, to a new directory."""
    row = {field.name: [_encode(getattr(model, field.name))] for field in fields(model)}
    spark.createDataFrame(pa.table(row)).write.parquet(path)


def load_model(spark: SparkSession, model_class: type[Model], path: str) -> Model:
    """Load a model written by ``save_model``. Pickle is disabled, so the file cannot run code."""
    model_df = spark.read.parquet(path)
    if model_df.columns != [field.name for field in fields(model_class)]:
        raise ValueError(f"{path} holds no {model_class.__name__}")
    return model_class(*map(_decode, model_df.first()))
