from compare import spark_rows

from tallyho.functions.udfs import register_python_function, with_side_data
from tallyho.operators.join import attach_pair_names, measured_bytes, small_side


def test_pair_names_and_broadcast_check(spark):
    names = spark.createDataFrame([(1, "A"), (2, "B")], "id long, name string")
    pairs = spark.createDataFrame([(1, 2, 0.9), (2, 3, 0.5)], "a long, b long, score double")
    got = sorted(spark_rows(attach_pair_names(pairs, names, "a", "b", "id", "name")))
    assert got == [(1, 2, 0.9, "A", "B"), (2, 3, 0.5, "B", None)]


def test_small_tables_are_known_by_their_files(spark, sf001):
    """No job runs to find out, and columns that are not read do not count."""
    movies = spark.read.parquet(f"{sf001}/movies.parquet")
    size = measured_bytes(movies)
    assert 0 < measured_bytes(movies.select("movie_id")) < size
    hinted = ["Hint broadcast" in small_side(movies, limit)._jdf.queryExecution().logical().toString() for limit in (size, size - 1)]
    assert hinted == [True, False]


def test_python_functions_with_side_data(spark):
    df = spark.createDataFrame([(1,), (2,), (None,)], "id long")
    got = spark_rows(with_side_data(df, "id", lambda v, m: m.get(v), {1: "one", 2: "two"}, "name"))
    assert sorted(got, key=str) == sorted([(1, "one"), (2, "two"), (None, None)], key=str)
    register_python_function(spark, "double_it", lambda x: None if x is None else 2 * x, "long")
    assert spark_rows(spark.sql("SELECT double_it(21) AS v")) == [(42,)]
