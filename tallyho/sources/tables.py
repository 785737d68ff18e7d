"""Named Parquet tables in one folder.

Every job reads its inputs through :func:`read_table`, so Catalyst can push
filters and column pruning into the Parquet scan.  Explicit schemas are the
declared layouts of the raw inputs; they also let a job read raw files
without inference.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Declared layouts of the raw inputs, in column order.
SCHEMAS: dict[str, T.StructType] = {
    "ratings": T.StructType([
        T.StructField("user_id", T.LongType()),
        T.StructField("movie_id", T.LongType()),
        T.StructField("rating", T.IntegerType()),
        T.StructField("rated_at", T.TimestampType()),
    ]),
    "movies": T.StructType([
        T.StructField("movie_id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("release_year", T.IntegerType()),
        T.StructField("genres", T.StringType()),
    ]),
    "people": T.StructType([
        T.StructField("person_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("friends", T.IntegerType()),
    ]),
    "purchases": T.StructType([
        T.StructField("customer_id", T.LongType()),
        T.StructField("item_id", T.LongType()),
        T.StructField("amount", T.DoubleType()),
    ]),
    "weather": T.StructType([
        T.StructField("station", T.StringType()),
        T.StructField("obs_date", T.StringType()),
        T.StructField("metric", T.StringType()),
        T.StructField("value", T.IntegerType()),
        T.StructField("m_flag", T.StringType()),
        T.StructField("q_flag", T.StringType()),
        T.StructField("s_flag", T.StringType()),
        T.StructField("obs_time", T.StringType()),
    ]),
    "book_lines": T.StructType([
        T.StructField("line_id", T.LongType()),
        T.StructField("book_id", T.LongType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("text", T.StringType()),
    ]),
    "hero_graph": T.StructType([
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]),
    "hero_names": T.StructType([
        T.StructField("hero_id", T.LongType()),
        T.StructField("name", T.StringType()),
    ]),
    "access_log": T.StructType([
        T.StructField("line_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line", T.StringType()),
    ]),
    "amount_log": T.StructType([
        T.StructField("line_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line", T.StringType()),
    ]),
    "patients": T.StructType([
        T.StructField("patient_id", T.LongType()),
        T.StructField("age", T.DoubleType()),
        T.StructField("sex", T.StringType()),
        T.StructField("bp", T.StringType()),
        T.StructField("cholesterol", T.StringType()),
        T.StructField("na_to_k", T.DoubleType()),
        T.StructField("drug", T.StringType()),
        T.StructField("weight_kg", T.DoubleType()),
        T.StructField("height_cm", T.DoubleType()),
        T.StructField("medication", T.StringType()),
        T.StructField("waiting_time", T.IntegerType()),
        T.StructField("bmd", T.DoubleType()),
        T.StructField("fracture", T.StringType()),
    ]),
    "city_costs": T.StructType([
        T.StructField("city_id", T.LongType()),
        T.StructField("city", T.StringType()),
        T.StructField("cost_of_living_index", T.DoubleType()),
        T.StructField("rent_index", T.DoubleType()),
        T.StructField("cost_of_living_plus_rent_index", T.DoubleType()),
        T.StructField("groceries_index", T.DoubleType()),
        T.StructField("restaurant_price_index", T.DoubleType()),
        T.StructField("local_purchasing_power_index", T.DoubleType()),
    ]),
}

#: The raw inputs, in load-check order.
TABLES: tuple[str, ...] = tuple(SCHEMAS)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``."""
    return spark.read.parquet(table_path(folder, name))


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there; any fault of the storage raises."""
    jvm, sc = spark._jvm, spark.sparkContext
    place = jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(sc._jsc.hadoopConfiguration()).exists(place)


def list_folder(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders in ``path``; none if it does not exist."""
    if not path_exists(spark, path):
        return []
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    entries = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(place)
    return [entry.getPath().getName() for entry in entries]


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether a job finished writing the folder ``path``."""
    return path_exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def read_declared(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a raw input with its declared schema instead of the file's own."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))
