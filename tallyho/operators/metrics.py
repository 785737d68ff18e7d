"""Evaluation metrics computed as DataFrame aggregates.

Every metric is a single aggregate over scored rows, so it scales with the
cluster and returns a one-row DataFrame rather than a driver-side number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyho.functions.numeric import mean_rounded
from tallyho.operators.ranking import running_sum_before


def regression_errors(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """``mae, mse, n`` over scored rows; both errors null when there are none."""
    err = F.col(label) - F.col(prediction)
    return scored.agg(
        F.avg(F.abs(err)).alias("mae"), F.avg(err * err).alias("mse"), F.count(F.lit(1)).alias("n")
    )


def confusion(scored: DataFrame, label: str, prediction: str = "prediction") -> DataFrame:
    """Rows per (label, prediction) that occurs."""
    return scored.groupBy(label, prediction).agg(F.count(F.lit(1)).alias("n"))


def accuracy(scored: DataFrame, label: str, prediction: str = "prediction") -> DataFrame:
    """``correct, incorrect, percent`` with percent rounded half up to 2 places."""
    hit = F.col(label) == F.col(prediction)
    counts = scored.agg(
        F.count(F.when(hit, 1)).alias("correct"), F.count(F.lit(1)).alias("total")
    )
    return counts.select(
        "correct",
        (F.col("total") - F.col("correct")).alias("incorrect"),
        mean_rounded(F.col("correct") * F.lit(100), F.col("total"), 2).alias("percent"),
    )


def roc_auc(scored: DataFrame, label: str = "label", score: str = "probability") -> DataFrame:
    """``auc, n``: exact area under the ROC curve, tied scores counted half.

    Rows are first reduced to positive and negative counts per distinct
    score (a distributed aggregate); the area is then the Mann-Whitney sum
    over that histogram, using the running count of negatives below each
    score (a range-bucketed running sum, never a single-task window).  Null
    when one class is absent.
    """
    hist = scored.groupBy(score).agg(
        F.count(F.when(F.col(label) == 1, 1)).alias("pos"), F.count(F.when(F.col(label) != 1, 1)).alias("neg")
    )
    terms = running_sum_before(hist, score, "neg", "neg_below")
    totals = terms.agg(
        F.sum(F.col("pos") * F.col("neg_below") + F.col("pos") * F.col("neg") * F.lit(0.5)).alias("u"),
        F.sum("pos").alias("p"),
        F.sum("neg").alias("q"),
    )
    return totals.select(
        F.when((F.col("p") > 0) & (F.col("q") > 0), F.col("u") / (F.col("p") * F.col("q"))).alias("auc"),
        F.coalesce(F.col("p") + F.col("q"), F.lit(0)).cast("bigint").alias("n"),
    )


def log_likelihood(scored: DataFrame, group: str, label: str = "label", probability: str = "probability") -> DataFrame:
    """``group, n, log_likelihood``: sum of ln p per group, p the probability of the outcome.

    A probability of exactly 0 for the observed outcome makes the group's
    value negative infinity (Spark's ``log(0)`` would be null and skipped).
    """
    p = F.when(F.col(label) == 1, F.col(probability)).otherwise(F.lit(1.0) - F.col(probability))
    ln = F.when(p <= 0, F.lit(float("-inf"))).otherwise(F.log(p))
    return scored.groupBy(group).agg(F.count(F.lit(1)).alias("n"), F.sum(ln).alias("log_likelihood"))
