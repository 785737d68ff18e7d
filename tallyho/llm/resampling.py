"""Documents drawn so that they resemble a target collection.

Each run of words falls into one of a fixed number of buckets.  How much more
often the target uses a bucket than the raw collection is the bucket's gain,
and a document's weight is the sum of its runs' gains.  Adding Gumbel noise to
the weights and keeping the highest sums draws documents without replacement,
in proportion to their importance.

Texts are handled by whole columns: lower-cased, split and flattened by Arrow,
each distinct word hashed once, and longer runs formed from shifted word numbers.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyho.llm.workers import map_arrow, text_or_empty, text_slices
from tallyho.operators.ranking import running_sum_before
from tallyho.session import work_path

#: What separates words: all of ASCII but digits and lower-case letters.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def run_buckets(texts: pa.Array, longest: int, buckets: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For runs of 1, 2, ... ``longest`` words: the bucket of each run, and the row it is in.

    Rows come in ascending order within each length.
    """
    lists = pc.split_pattern_regex(pc.ascii_lower(texts), SEPARATORS)
    row = pc.list_parent_indices(lists).to_numpy()
    words = pc.list_flatten(lists)
    real = pc.not_equal(words, "")  # a text may begin or end with separators
    row, words = row[real.to_numpy(zero_copy_only=False)], words.filter(real).dictionary_encode()
    word = words.indices.to_numpy().astype(np.int64)
    spelled = words.dictionary.cast(pa.binary()).to_pylist()
    # A run is numbered by its first words (a shorter run) and its last word.
    run, hashes = word, np.array([zlib.crc32(w) for w in spelled], np.int64)
    yield hashes[run] % buckets, row
    for length in range(2, longest + 1):
        same_row = row[length - 1 :] == row[: len(row) - length + 1]
        pairs = run[: len(row) - length + 1] * len(spelled) + word[length - 1 :]
        distinct, run_here = np.unique(pairs[same_row], return_inverse=True)
        first, last = np.divmod(distinct, max(len(spelled), 1))
        hashes = np.array(
            [zlib.crc32(b" " + spelled[w], int(h)) for h, w in zip(hashes[first].tolist(), last.tolist())], np.int64
        )
        run = np.full(len(row), -1)
        run[: len(same_row)][same_row] = run_here
        yield hashes[run_here] % buckets, row[: len(same_row)][same_row]


def bucket_counts(documents: DataFrame, text_col: str = "text", longest: int = 1, buckets: int = 10_000) -> np.ndarray:
    """How many runs of words of all texts fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in text_slices(batches, "text"):
            for bucket, _ in run_buckets(batch["text"], longest, buckets):
                total += np.bincount(bucket, minlength=buckets)
        (used,) = total.nonzero()
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    counted = map_arrow(documents.select(text_or_empty(text_col).alias("text")), count, "bucket long, n long")
    out = np.zeros(buckets, np.int64)
    for row in counted.groupBy("bucket").agg(F.sum("n").alias("n")).collect():  # one row for each bucket at most
        out[row.bucket] = row.n
    return out


def bucket_gains(raw: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of a bucket's smoothed share in the target to that in the raw texts."""
    n, s_all, t_all = len(raw), int(raw.sum()), int(target.sum())
    ratios = [(t + 1) * (s_all + n) / ((s + 1) * (t_all + n)) for s, t in zip(raw.tolist(), target.tolist())]
    return np.array([math.floor(1000 * math.log(ratio)) for ratio in ratios], np.int64)


def importance_weights(
    documents: DataFrame, gains: np.ndarray, id_col: str = "doc_id", text_col: str = "text", longest: int = 1
) -> DataFrame:
    """``id_col, n_words, n_features, weight``: what each text's runs of words gain in all."""

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            n_rows, counts, weight = len(batch), [], np.zeros(len(batch), np.int64)
            for bucket, row in run_buckets(batch["text"], longest, len(gains)):
                counts.append(np.bincount(row, minlength=n_rows))
                if len(row):
                    starts = np.flatnonzero(np.r_[True, row[1:] != row[:-1]])
                    weight[row[starts]] += np.add.reduceat(gains.take(bucket), starts)
            columns = [batch["id"], pa.array(counts[0]), pa.array(sum(counts)), pa.array(weight)]
            yield pa.RecordBatch.from_arrays(columns, ["id", "n_words", "n_features", "weight"])

    rows = documents.select(F.col(id_col).alias("id"), text_or_empty(text_col).alias("text"))
    return map_arrow(rows, weigh, "id long, n_words long, n_features long, weight long").withColumnRenamed("id", id_col)


def gumbel_noise(key: Column, seed: int) -> Column:
    """Thousandths of a Gumbel-distributed number that depends only on ``key`` and ``seed``."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    return F.floor(-1000 * F.log(-F.log(uniform)))


def resample(
    documents: DataFrame, target: DataFrame, id_col: str = "doc_id", text_col: str = "text", longest: int = 1,
    buckets: int = 10_000, percent: int = 10, min_words: int = 20, seed: int = 2024,
) -> DataFrame:
    """Draw ``percent`` of the documents with at least ``min_words`` words, the likelier the more they resemble ``target``.

    Returns ``id_col, n_features, weight, score, rank`` for every row: rank 1,
    2, ... for drawn documents by falling score (ties to the smaller id), null
    for the others.  ``target`` has its texts in ``text_col`` too.  A null text
    has no words and weight 0; an empty target or table is fine; other columns
    are ignored.  Rows that repeat an id share its noise and are drawn one by one.
    """
    spark = documents.sparkSession
    gains = bucket_gains(
        bucket_counts(documents, text_col, longest, buckets), bucket_counts(target, text_col, longest, buckets)
    )
    weighed = importance_weights(documents, gains, id_col, text_col, longest)
    path = work_path(spark, "importance")
    weighed.withColumn("score", F.col("weight") + gumbel_noise(F.col(id_col), seed)).write.parquet(path)
    scores = spark.read.parquet(path).withColumn("eligible", F.col("n_words") >= min_words)
    # Whole groups of equal scores are counted; only ties are numbered row by row.
    groups = scores.where("eligible").groupBy("score").agg(F.count(F.lit(1)).alias("n"))
    ahead = running_sum_before(groups, "score", "n", "ahead", descending=True).select("score", "ahead", F.lit(True).alias("eligible"))
    n_drawn = scores.where("eligible").count() * percent // 100
    place = F.col("ahead") + F.row_number().over(Window.partitionBy("eligible", "score").orderBy(id_col))
    return scores.join(ahead, ["eligible", "score"], "left").select(
        id_col, "n_features", "weight", "score", F.when(place <= n_drawn, place).cast("long").alias("rank")
    )
