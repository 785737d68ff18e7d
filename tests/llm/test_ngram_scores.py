"""The model of word pairs against a plain version.  All texts are made up for the tests."""

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tallyho.llm import ngram_scores as N


def split(text):
    text = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", text), "\n"]


def rounded(n):
    """The middle of all counts that share a power of 1.5 with ``n``."""
    level = next(k for k in range(99) if 1.5 ** (k + 1) > n)
    same = [m for m in range(1, 2 * n + 2) if 1.5**level <= m < 1.5 ** (level + 1)]
    return math.sqrt(same[0] * same[-1])


def plain(train, texts):
    words, pairs = Counter(), Counter()
    for text in train:
        found = split(text)
        words.update(found)
        pairs.update(zip(["", *found], found))
    total = words.total() + 0.1 * (len(words) + 1)
    share = lambda w: (words[w] + 0.1) / total
    followers = {}
    for (v, w), n in pairs.items():
        followers.setdefault(v, {})[w] = n
    for text in texts:
        found, score = split(text), 0
        for v, w in zip(["", *found], found):
            after = followers.get(v, {})
            n = sum(after.values())
            if after.get(w, 0) > 1:
                score += min(math.log10(rounded(after[w] - 1) / (words[v] or rounded(n))), 0)
            elif n > len(after):
                left = len(after) / n / max(1 - sum(share(w) for w, m in after.items() if m > 1), 1e-3)
                score += -(max(round(4 - 10 * math.log10(left)), 1) - 4) / 10 + math.log10(share(w))
            else:
                score += math.log10(share(w))
        yield len(found), sum(words[w] > 0 for w in found), sum(math.log10(share(w)) for w in found), score


def some_texts(seed, n=300):
    """Words that mostly follow one of three others."""
    rng = random.Random(seed)
    vocabulary = [f"W{i}é" for i in range(150)]
    after = {w: random.Random(w).choices(vocabulary, k=3) for w in vocabulary}
    out = []
    for _ in range(n):
        words = [rng.choice(vocabulary)]
        while rng.random() < 0.97:
            words.append(rng.choice(after[words[-1]] if rng.random() < 0.8 else vocabulary))
        out.append(rng.choice(" \t\n").join(words))
    return out


@pytest.mark.parametrize("frequent, max_bytes", [(N.FREQUENT_SHARE, N.MAX_FILTER_BYTES), (150, 300)])
def test_scores_equal_a_plain_version(spark, monkeypatch, frequent, max_bytes):
    """Also with rare words that are joined and a filter in several parts."""
    monkeypatch.setattr(N, "FREQUENT_SHARE", frequent)
    train, texts = some_texts(1), [*some_texts(2, 60), None, "", " ", "unseen", "w1é " * 5000, "\x00 . W1É"]
    model = N.fit(spark.createDataFrame([(t,) for t in [*train, None]], "text string"))
    assert (frequent == 150) == (len(list(N.filter_parts(model, max_bytes))) > 1)
    rows = spark.createDataFrame([(i, t, 0, "a") for i, t in enumerate(texts)], "doc_id long, text string, n long, id string")
    got = {r.doc_id: r for r in N.score(rows, model, max_bytes=max_bytes).collect()}
    want = list(plain([*train, None], texts))
    assert len(got) == len(texts)
    near = 0
    for i, (n_tokens, n_known, base, score) in enumerate(want):
        assert (got[i].n_tokens, got[i].n_known) == (n_tokens, n_known)
        assert got[i].base_score == pytest.approx(base)
        near += abs(got[i].score - score) < (1e-6 if frequent > 150 else 0.12 * n_tokens)
    assert near > 0.8 * len(texts)  # a few counts come out too high
    assert sum(got[i].score for i in range(60)) > 0.75 * sum(got[i].base_score for i in range(60))


def test_filter_gives_counts_back():
    rng = np.random.default_rng(1)
    keys, levels = rng.integers(0, 1 << 63, 100_000, np.uint64), rng.integers(1, 12, 100_000)
    held = N.CountFilter(1, np.frombuffer(N.CountFilter.slice_bits(keys, levels), np.uint8))
    found = held.levels(keys)
    assert (found >= levels).all() and (found > levels).mean() < 0.01
    assert (held.levels(rng.integers(0, 1 << 63, 100_000, np.uint64)) > 0).mean() < 0.01


def test_tokens_keep_their_texts_apart():
    found = N.tokens_of(pa.array(["A b", "", "\x0b b \r"]))
    words = {h: w for h, w in zip(found.hashes, ["a", "b", "</s>", "<s>"])}
    assert [words[found.hashes[i]] for i in found.word] == ["a", "b", "</s>", "</s>", "b", "</s>"]
    assert [words[found.hashes[i]] for i in found.before] == ["<s>", "a", "b", "<s>", "<s>", "b"]
    assert found.row.tolist() == [0, 0, 0, 1, 2, 2]


def test_no_texts(spark):
    some = spark.createDataFrame([(1, "a b c"), (1, "a b c"), (None, "x")], "doc_id long, text string")
    model = N.fit(some.limit(0))
    assert {(r.doc_id, r.n_tokens, r.n_known, r.base_score, r.score) for r in N.score(some, model).collect()} == {(1, 8, 0, 0, 0), (None, 2, 0, 0, 0)}
    assert N.score(some.limit(0), N.fit(some)).count() == 0
