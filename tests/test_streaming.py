import os
from datetime import datetime

import pytest
from compare import assert_same_rows, spark_rows
from tallyho.plans import ingest
from tallyho.plans.loads import load_movies_dimension, load_people_csv
from tallyho.sources.tables import SCHEMAS
from tallyho.streaming import jobs


def _write_text(folder, name, lines):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")


# Made-up access log lines, including a junk line and a '-' size.
ACCESS_A = [
    '10.0.0.1 - - [01/Jan/2024:10:00:00 +0000] "GET /a HTTP/1.1" 200 10',
    '10.0.0.2 - - [01/Jan/2024:10:30:00 +0000] "GET /b HTTP/1.1" 404 -',
    "junk",
]
ACCESS_B = [
    'localhost - - [01/Jan/2024:12:00:00 +0100] "POST /c HTTP/1.1" 200 5',
    '10.0.0.1 - - [02/Jan/2024:10:00:00 -0500] "GET /a HTTP/1.1" 500 7',
]


def test_status_counts_resume_and_copies(spark, tmp_dir):
    folder, out, ckpt = f"{tmp_dir}/in", f"{tmp_dir}/out", f"{tmp_dir}/ckpt"
    _write_text(folder, "a.log", ACCESS_A)
    first = dict(spark_rows(jobs.run_status_counts(spark, folder, out, ckpt, name="t_status_1")))
    assert first == {200: 1, 404: 1, None: 1}
    _write_text(folder, "b.log", ACCESS_B)
    _write_text(folder, "a-copy.log", ACCESS_A)
    second = dict(spark_rows(jobs.run_status_counts(spark, folder, out, ckpt, name="t_status_2")))
    assert second == {200: 3, 404: 2, 500: 1, None: 2}
    # Restarting with nothing new changes nothing.
    third = dict(spark_rows(jobs.run_status_counts(spark, folder, out, ckpt, name="t_status_3")))
    assert third == second


def test_stream_equals_batch_for_day_totals(spark, tmp_dir):
    # Made-up amount lines across three files, one landing after a restart.
    folder, out, ckpt = f"{tmp_dir}/in", f"{tmp_dir}/out", f"{tmp_dir}/ckpt"
    files = {
        "1.txt": ["1 Friday 7", "2 fri 3", "3 Friday n/a"],
        "2.txt": ["1 Monday 99999999999999999999", "2 Friday 1"],
        "3.txt": ["", "1 Monday 4"],
    }
    _write_text(folder, "1.txt", files["1.txt"])
    jobs.run_day_totals(spark, folder, out, ckpt, name="t_days_1", max_files_per_trigger=1)
    _write_text(folder, "2.txt", files["2.txt"])
    _write_text(folder, "3.txt", files["3.txt"])
    got = spark_rows(jobs.run_day_totals(spark, folder, out, ckpt, name="t_days_2", max_files_per_trigger=1))
    batch = spark_rows(jobs.day_totals(spark.read.text(folder).withColumnRenamed("value", "line")))
    assert_same_rows(got, batch)
    assert dict(got) == {"Friday": 8.0, "fri": 3.0, "Monday": 4.0, None: None}


def test_a_line_a_year_late_corrects_its_hour(spark, tmp_dir):
    folder, out, ckpt = f"{tmp_dir}/in", f"{tmp_dir}/out", f"{tmp_dir}/ckpt"
    _write_text(folder, "a.log", ACCESS_A)
    _write_text(folder, "later.log", [ACCESS_A[0].replace("2024", "2025")])
    jobs.run_hourly_status(spark, folder, out, ckpt, name="t_late_1")
    _write_text(folder, "a-copy.log", ACCESS_A[:1])
    want = [(datetime(2024, 1, 1, 10), 200, 2), (datetime(2024, 1, 1, 10), 404, 1), (datetime(2025, 1, 1, 10), 200, 1)]
    for run in "23":  # the last one finds no new files
        assert_same_rows(spark_rows(jobs.run_hourly_status(spark, folder, out, ckpt, name=f"t_late_{run}")), want)
    assert sorted(os.listdir(out)) == ["changes-1-0", "changes-1-1"]


def test_hourly_windows(spark, tmp_dir):
    folder, out, ckpt = f"{tmp_dir}/in", f"{tmp_dir}/out", f"{tmp_dir}/ckpt"
    _write_text(folder, "a.log", ACCESS_A)
    _write_text(folder, "b.log", ACCESS_B)
    got = spark_rows(jobs.run_hourly_status(spark, folder, out, ckpt, name="t_hourly"))
    want = [
        (datetime(2024, 1, 1, 10), 200, 1), (datetime(2024, 1, 1, 10), 404, 1),
        (datetime(2024, 1, 1, 11), 200, 1), (datetime(2024, 1, 2, 15), 500, 1),
    ]
    assert_same_rows(got, want)


def _ratings_file(spark, folder, rows):
    spark.createDataFrame(rows, SCHEMAS["ratings"]).coalesce(1).write.mode("append").parquet(folder)


def test_latest_rating_upserts_in_any_batching(spark, tmp_dir):
    t = [datetime(2020, 1, d) for d in range(1, 6)]
    # Made-up rating events: re-ratings, a verbatim repeat, a tie on time, a null rating.
    events = [
        (1, 10, 3, t[0]), (1, 10, 4, t[2]), (1, 10, 4, t[2]), (1, 10, 2, t[1]),
        (2, 10, 5, t[3]), (2, 10, 1, t[3]), (3, 11, None, t[4]), (3, 11, 2, t[0]),
    ]
    want = [(1, 10, 4, t[2]), (2, 10, 5, t[3]), (3, 11, 2, t[0])]
    for split in ([events], [events[:3], events[3:]], [events[5:], events[:2], events[2:5]]):
        root = f"{tmp_dir}/run{len(split)}-{id(split)}"
        got = None
        for part in split:
            _ratings_file(spark, f"{root}/in", part)
            got = jobs.run_latest_ratings(spark, f"{root}/in", f"{root}/table", f"{root}/ckpt", name="t_latest")
        assert_same_rows(spark_rows(got), want)


def test_rating_ingest_quarantine_and_rerun(spark, tmp_dir):
    t = datetime(2020, 1, 1)
    # Made-up ratings: a repeat, an unknown movie, a zero and a null rating.
    spark.createDataFrame(
        [(1, 1, 4, t), (1, 1, 4, t), (1, 2, 5, t), (2, 99, 3, t), (3, 1, 0, t), (4, 99, None, t)],
        SCHEMAS["ratings"],
    ).write.parquet(f"{tmp_dir}/ratings.parquet")
    spark.createDataFrame([(1, "A", 2000, "x"), (2, "B", 2001, "y")], SCHEMAS["movies"]) \
        .write.parquet(f"{tmp_dir}/movies.parquet")
    out = f"{tmp_dir}/clean"
    first = spark_rows(ingest.ratings_ingest(spark, tmp_dir, out=out))
    second = spark_rows(ingest.ratings_ingest(spark, tmp_dir, out=out))
    assert sorted(first) == sorted(second) == [(1, 1, 4, t), (1, 2, 5, t)]
    reasons = {(r["movie_id"], r["reason"]) for r in spark.read.parquet(f"{out}/quarantine").collect()}
    ingest.ratings_ingest(spark, tmp_dir, out=out)
    assert spark.read.parquet(f"{out}/quarantine").count() == 3  # rows with a null rating are not added again
    assert reasons == {(99, "unknown_movie"), (1, "bad_rating"), (99, "bad_rating")}


def test_latin1_dimension_keeps_accents_and_spaces(spark, tmp_dir):
    path = f"{tmp_dir}/movies.txt"
    # Made-up catalogue export in Latin-1.
    with open(path, "wb") as fh:
        fh.write("1|Café Noir  |1999|Drama\n2|Straße (2001)|2001|\n3|Plain \"quoted\"|2002|War\n".encode("iso-8859-1"))
    got = sorted(spark_rows(load_movies_dimension(spark, path)))
    assert got == [(1, "Café Noir  "), (2, "Straße (2001)"), (3, 'Plain "quoted"')]


def test_people_csv_types_inferred(spark, tmp_dir):
    path = f"{tmp_dir}/people.csv"
    # Made-up people with a spaced name, a quoted comma and empty fields.
    with open(path, "w", encoding="utf-8") as fh:
        fh.write('person_id,name,age,friends\n1, Ann ,30,5\n2,"Lee, Jo",,7\n3,,41,\n')
    df = load_people_csv(spark, path)
    assert dict(df.dtypes) == {"person_id": "bigint", "name": "string", "age": "int", "friends": "int"}
    assert sorted(spark_rows(df)) == [(1, " Ann ", 30, 5), (2, "Lee, Jo", None, 7), (3, None, 41, None)]
