"""Feature preparation: category codes, vector assembly and keyed splits."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyho.functions.buckets import is_train


def category_codes(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``column_name, value, n, code`` for every distinct non-null value of each column.

    The commonest value gets code 0, ties go to the smaller value.  The
    columns are unpivoted into one (column, value) stream and counted in a
    single aggregate; the ranking window only sees distinct values.
    """
    pairs = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns
    ])
    stacked = df.select(F.explode(pairs).alias("p")).select("p.column_name", "p.value")
    counts = stacked.where(F.col("value").isNotNull()).groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("n")
    )
    w = Window.partitionBy("column_name").orderBy(F.desc("n"), F.asc("value"))
    return counts.withColumn("code", (F.row_number().over(w) - 1).cast("int"))


def split_by_key(df: DataFrame, key: str, train_percent: int = 80, seed: int = 1) -> tuple[DataFrame, DataFrame]:
    """Train and test rows by the md5 bucket of ``key``: the same under any layout."""
    flag = is_train(key, train_percent, seed)
    return df.where(flag), df.where(~flag)


def split(
    df: DataFrame, train: float = 0.8, seed: int | None = 1, key: str | None = None
) -> tuple[DataFrame, DataFrame]:
    """Disjoint train and test rows covering ``df``.

    With ``key`` the split is the md5 bucket of that column (the same on any
    layout); without it, ``randomSplit`` with ``seed``, which is cheaper but
    depends on how the rows are partitioned.
    """
    if key is not None:
        return split_by_key(df, key, round(train * 100), seed if seed is not None else 1)
    first, second = df.randomSplit([train, 1.0 - train], seed)
    return first, second


def feature_pipeline(
    numeric: Sequence[str], categorical: Sequence[str], one_hot: bool, output: str = "features"
) -> list:
    """Stages that index categories (unseen or null values get their own code)
    and assemble them with numeric columns into one vector.

    Indexers are fitted on training rows only.  Without ``one_hot`` the
    indexed columns keep their nominal metadata, so tree learners split on
    them as categories.
    """
    stages: list = []
    cat_cols = [f"{c}__idx" for c in categorical]
    if categorical:
        # One indexer for all columns: their value counts come from one pass.
        stages.append(StringIndexer(
            inputCols=list(categorical), outputCols=cat_cols, handleInvalid="keep", stringOrderType="frequencyDesc"
        ))
    if one_hot and cat_cols:
        vec_cols = [f"{c}__vec" for c in cat_cols]
        stages.append(OneHotEncoder(inputCols=cat_cols, outputCols=vec_cols, handleInvalid="keep"))
        cat_cols = vec_cols
    stages.append(VectorAssembler(inputCols=[*numeric, *cat_cols], outputCol=output, handleInvalid="error"))
    return stages


def fit_pipeline(train: DataFrame, stages: list) -> PipelineModel:
    return Pipeline(stages=stages).fit(train)
