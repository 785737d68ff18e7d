"""Helpers shared by the jobs that run Python inside Spark tasks."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

PACKAGE_ROOT = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


def share_package(spark: SparkSession) -> None:
    """Let Python workers import this package.

    On a cluster the package is shipped with ``--py-files`` or installed.
    Where workers share the caller's disk (local sessions), the package
    folder is put on their import path, whatever folder the job starts in.
    """
    environment = spark.sparkContext.environment
    known = environment.get("PYTHONPATH", "")
    if PACKAGE_ROOT not in known.split(os.pathsep):
        environment["PYTHONPATH"] = os.pathsep.join(p for p in (known, PACKAGE_ROOT) if p)


def map_batches(df: DataFrame, function: Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]], schema: str) -> DataFrame:
    """``df.mapInPandas`` whose workers can import this package."""
    share_package(df.sparkSession)
    return df.mapInPandas(function, schema)


def map_arrow(df: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
    """``df.mapInArrow`` whose workers can import this package."""
    share_package(df.sparkSession)
    return df.mapInArrow(function, schema)


def text_slices(batches: Iterator[pa.RecordBatch], column: str, most_bytes: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` a few at a time: texts of ``most_bytes`` in all, or one longer text."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        start = 0
        while start < len(batch):
            before = ends[start] - sizes[start]
            stop = max(start + 1, int(np.searchsorted(ends, before + most_bytes, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def text_or_empty(column: str) -> Column:
    """The text of a document, a null counting as the empty text."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))
