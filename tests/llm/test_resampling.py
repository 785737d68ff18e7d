"""Importance resampling against a plain version.  All texts are made up for the tests."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from tallyho.llm import resampling

WORDS = ["Alpha", "beta", "éclair", "42", "x-y", "日本", "gamma", "DELTA's", "one", "\x00", "..."]


def plain(docs, target, longest, buckets, percent, min_words, seed):
    def runs(text):
        text = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)
        found = [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
        return len(words), [zlib.crc32(f.encode()) % buckets for f in found]

    own = {i: runs(text) for i, text in docs}
    s, t = Counter(b for _, f in own.values() for b in f), Counter(b for text in target for b in runs(text)[1])
    gain = [
        math.floor(1000 * math.log((t[b] + 1) * (s.total() + buckets) / ((s[b] + 1) * (t.total() + buckets)))) for b in range(buckets)
    ]
    rows = {}
    for i, (_, found) in own.items():
        h = int(hashlib.sha256(f"{seed}:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in found)
        rows[i] = (len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))))
    able = sorted((i for i in own if own[i][0] >= min_words), key=lambda i: (-rows[i][2], i))
    rank = {i: n + 1 for n, i in enumerate(able[: len(able) * percent // 100])}
    return {(i, *row, rank.get(i)) for i, row in rows.items()}


@pytest.mark.parametrize("longest", [1, 3])
def test_resampling_equals_a_plain_version(spark, longest):
    rng = random.Random(longest)
    texts = [" ".join(rng.choices(WORDS, k=rng.randint(0, 60))) for _ in range(200)]
    docs = list(enumerate([*texts, None, "", " . ", "word " * 30_000, texts[0], texts[0]]))
    target = [" ".join(rng.choices(WORDS[:4], k=30)) for _ in range(9)] + [None]
    settings = {"longest": longest, "buckets": 50, "percent": 30, "min_words": 20, "seed": 7}
    documents = spark.createDataFrame([(i, t, 0, "a") for i, t in docs], "doc_id long, text string, score int, id string")
    drawn = resampling.resample(documents, spark.createDataFrame([(t,) for t in target], "text string"), **settings)
    assert {tuple(r) for r in drawn.collect()} == plain(docs, target, **settings)


def test_documents_like_the_target_are_drawn(spark):
    rng = random.Random(3)
    topics = [[f"{kind}{n}" for n in range(200)] for kind in ("law", "sea")]
    docs = [(i, " ".join(rng.choices(topics[i % 4 == 0], k=50))) for i in range(400)]
    target = spark.createDataFrame([(" ".join(rng.choices(topics[1], k=200)),) for _ in range(20)], "text string")
    drawn = resampling.resample(spark.createDataFrame(docs, "doc_id long, text string"), target).where("rank is not null").collect()
    assert len(drawn) == 40 and all(row.doc_id % 4 == 0 for row in drawn)


def test_empty_tables_and_repeated_ids(spark):
    some = spark.createDataFrame([(1, "a b c"), (1, "a b c"), (None, "a b")], "doc_id long, text string")
    assert resampling.resample(some.limit(0), some).count() == 0
    rows = resampling.resample(some, some.limit(0), percent=100, min_words=3).collect()
    assert sorted(row.rank or 0 for row in rows) == [0, 1, 2]


def test_slices_hold_whole_rows():
    import pyarrow as pa

    from tallyho.llm.workers import text_slices

    batch = pa.RecordBatch.from_pydict({"text": ["a" * n for n in (5, 0, 9, 30, 1, 1)]})
    cut = [part["text"].to_pylist() for part in text_slices(iter([batch]), "text", 10)]
    assert sum(cut, []) == batch["text"].to_pylist() and [len(part) for part in cut] == [2, 1, 1, 2]
    assert np.all([sum(map(len, part)) <= 10 or len(part) == 1 for part in cut])
