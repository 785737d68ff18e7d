import os
import subprocess
import sys

import pytest
from compare import assert_same_rows, spark_rows

from tallyho import cli
from tallyho.plans import similarity


def test_submitted_job_takes_the_movie_id(spark, sf001, tmp_dir):
    out = f"{tmp_dir}/similar"
    argv = ["similar_movies_strict", "--tables", sf001, "--param", "movie_id=1", "--param", "min_score=0.5",
            "--param", "min_pairs=5", "--out", out]
    assert cli.main(argv) == 0
    want = similarity.similar_movies_strict(spark, sf001, movie_id=1, min_score=0.5, min_pairs=5)
    assert_same_rows(spark_rows(spark.read.parquet(out).orderBy("rank")), spark_rows(want), ordered=True)


def test_bad_parameters_are_refused():
    with pytest.raises(SystemExit):
        cli.parse_params(["movie_id"])
    assert cli.parse_params(["users=[1, 2]", "name=abc", "k=3"]) == {"users": [1, 2], "name": "abc", "k": 3}
