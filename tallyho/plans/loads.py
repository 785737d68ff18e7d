"""Loading dimension and profile exports from delimited text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyho.plans.people import load_people_csv
from tallyho.sources.text import read_dimension, read_lines, split_fields


def load_movies_dimension(spark: SparkSession, path: str, sep: str = "|", encoding: str = "ISO-8859-1") -> DataFrame:
    """``movie_id, title`` from a headerless export ``movie_id|title|...``.

    The export is decoded as Latin-1; titles are kept exactly, trailing
    spaces included, and the remaining fields are ignored.
    """
    return read_dimension(spark, path, names=("movie_id", "title"), key_type="bigint", sep=sep, encoding=encoding)


def load_ratings_text(spark: SparkSession, path: str, quarantine: str) -> DataFrame:
    """Typed ratings from ``user_id::movie_id::rating::seconds`` lines without a header.

    A line needs exactly four integer fields, of which only the rating may be
    empty (null).  Other lines are written, as they are, to the new folder
    ``quarantine`` and do not stop the load.
    """
    fields = [("user_id", "bigint"), ("movie_id", "bigint"), ("rating", "int"), ("seconds", "bigint")]
    lines = read_lines(spark, path)
    parts = F.split("value", "::", -1)
    typed = split_fields(lines.select("value", F.col("value").alias("line")), fields, "::", "line", trim=False, keep=("value",))
    good = F.size(parts) == 4
    for i, (name, _) in enumerate(fields):
        whole = F.get(parts, i).rlike(r"\A-?[0-9]+\z") & F.col(name).isNotNull()
        good &= whole | (F.get(parts, i) == "") if name == "rating" else whole
    checked = typed.withColumn("good", F.coalesce(good, F.lit(False)))
    checked.where(~F.col("good")).select("value").write.mode("error").text(quarantine)
    return checked.where("good").select("user_id", "movie_id", "rating", F.timestamp_seconds("seconds").alias("rated_at"))


__all__ = ["load_movies_dimension", "load_people_csv", "load_ratings_text"]
