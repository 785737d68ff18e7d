"""Registering functions for SQL.

Two kinds are supported:

* SQL-bodied functions (``CREATE TEMPORARY FUNCTION ... RETURN expr``):
  Spark inlines the body, so the call stays inside generated code.  Use
  these whenever the logic is an expression.
* Python functions, registered as Arrow-batched UDFs, for logic that
  built-ins cannot express.  Nulls reach the function as ``None``.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Data sent to every executor is refused beyond this size.
MAX_SHARED_BYTES = 256 << 20


def register_sql_function(spark: SparkSession, name: str, params: str, returns: str, body: str) -> None:
    """``CREATE OR REPLACE TEMPORARY FUNCTION name(params) RETURNS returns RETURN body``."""
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({params}) RETURNS {returns} RETURN {body}")


def register_python_function(spark: SparkSession, name: str, fn: Callable, return_type: str):
    """Register a Python scalar function for SQL, transferred in Arrow batches."""
    udf = F.udf(fn, return_type, useArrow=True)
    return spark.udf.register(name, udf)


def with_side_data(
    df: DataFrame, col: str, fn: Callable, data, out_col: str, return_type: str = "string",
    max_bytes: int = MAX_SHARED_BYTES,
) -> DataFrame:
    """Add ``out_col = fn(value, side_data)`` using a broadcast copy of ``data``.

    ``data`` is shipped once per executor, not once per task or row, and the
    function runs on Arrow batches.  For a plain id-to-name lookup prefer a
    join with a small dimension (:func:`tallyho.operators.join.attach_names`),
    which stays in the JVM.  Data over ``max_bytes`` raises an error, as every
    executor would have to hold it: join it as a table instead.
    """
    size = len(pickle.dumps(data))
    if size > max_bytes:
        raise ValueError(f"{size} bytes are too many to send to every executor (at most {max_bytes})")
    shared = df.sparkSession.sparkContext.broadcast(data)

    def apply(value):
        return fn(value, shared.value)

    udf = F.udf(apply, return_type, useArrow=True)
    return df.withColumn(out_col, udf(F.col(col)))
