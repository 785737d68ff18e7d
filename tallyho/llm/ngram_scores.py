"""How likely texts are under a model of word pairs.

The model backs off: a word that often followed the one before it gets a share
of that word's followers, any other word the smoothed share that it has of
all text, scaled by what the context leaves over.  Pairs seen once count as unseen
(absolute discounting by one).

Pair counts live in a log-frequency Bloom filter.  A count is rounded to
a power of 1.5, and the filter holds the pair once for each power up to it; probing one
power after the other until one is missing gives the count back.  Unlike a
table it needs neither the pairs nor pointers, so it can be sent to
every worker.  It grows with the text it is learnt from: past a given size,
it is split by context, and each part scores the words that follow its contexts.

Single words are counted exactly.  Those that make up over one in
four million words, so at most four million, are looked up in a table that every
worker has.  The rest are joined with all counts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyho.llm.workers import map_arrow, share_package, text_or_empty, text_slices
from tallyho.session import work_path

#: A word is frequent if it makes up more than one in so many.
FREQUENT_SHARE = 1 << 22
#: Stand for the places before the first and after the last word; no word holds white space.
START, END = "\n\n", "\n"
#: A pair's key: 36 bits of the first word's hash, 28 of the second's.
FOLLOWER_BITS = 28
FOLLOWER = (1 << FOLLOWER_BITS) - 1
#: What stands in the second word's place for counts of the first alone.
CONTEXT_COUNT, CONTEXT_LEFT = 1, 2
#: Contexts fall into so many cells; a part of the filter covers neighbouring ones.
CELLS = 1024
#: Counts are rounded to powers of this.
BASE = 1.5
#: Probes for each power, which make one wrong answer in 2 ** PROBES.
PROBES = 8
SLICE_BITS = 1 << 23
MAX_FILTER_BYTES = 256 << 20
PAIRS_AT_ONCE = 1_000_000
#: Text whose words a worker looks at together: each takes some 200 bytes meanwhile.
TEXT_AT_ONCE = 2 << 20
SMOOTHING = 0.1


@dataclass
class Tokens:
    """The words of some texts, each followed by an end."""

    hashes: np.ndarray  # of distinct words
    word: np.ndarray  # number of each distinct word, text by text
    before: np.ndarray  # the same for the word before it
    row: np.ndarray


def tokens_of(texts: pa.Array) -> Tokens:
    lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    row, words = pc.list_parent_indices(lists).to_numpy(), pc.list_flatten(lists)
    real = pc.not_equal(words, "")
    row, words = row[real.to_numpy(zero_copy_only=False)], words.filter(real).dictionary_encode()
    distinct = np.append(words.dictionary.to_numpy(zero_copy_only=False), np.array([END, START], object))
    counts = np.bincount(row, minlength=len(texts))
    ends = np.cumsum(counts + 1) - 1
    word = np.full(len(row) + len(texts), len(distinct) - 2)
    inside = np.ones(len(word), bool)
    inside[ends] = False
    word[inside] = words.indices.to_numpy()
    before = np.r_[len(distinct) - 1, word[:-1]]
    before[ends[:-1] + 1] = len(distinct) - 1
    return Tokens(pd.util.hash_array(distinct, categorize=False), word, before, np.repeat(np.arange(len(texts)), counts + 1))


def _pair_keys(context: np.ndarray, word: np.ndarray) -> np.ndarray:
    return (context & np.uint64(~FOLLOWER & (1 << 64) - 1)) | (word >> np.uint64(64 - FOLLOWER_BITS))


def _counted(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Each distinct key with the sum of its counts."""
    key, n = np.concatenate(keys), np.concatenate(counts)
    order = np.argsort(key, kind="stable")
    key, n = key[order], n[order]
    starts = np.flatnonzero(np.r_[True, key[1:] != key[:-1]])
    return key[starts], np.add.reduceat(n, starts)


def _count(documents: DataFrame, text_col: str, pairs: bool) -> DataFrame:
    """``key, n``: the words of all texts, or pairs of neighbours, by their hashes."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, counts = [], []

        def rows() -> Iterator[pa.RecordBatch]:
            key, n = _counted(keys, counts)
            for i in range(0, len(key), 1 << 20):
                columns = [pa.array(key[i : i + (1 << 20)].view(np.int64)), pa.array(n[i : i + (1 << 20)])]
                yield pa.RecordBatch.from_arrays(columns, ["key", "n"])

        for batch in text_slices(batches, "text", TEXT_AT_ONCE):
            found = tokens_of(batch["text"])
            numbers = found.before * len(found.hashes) + found.word if pairs else found.word
            numbers, n = np.unique(numbers, return_counts=True)
            if pairs:
                first, second = np.divmod(numbers, len(found.hashes))
                keys.append(_pair_keys(found.hashes[first], found.hashes[second]))
            else:
                keys.append(found.hashes[numbers])
            counts.append(n)
            if sum(map(len, keys)) > PAIRS_AT_ONCE:
                yield from rows()
                keys.clear()
                counts.clear()
        if keys:
            yield from rows()

    counted = map_arrow(documents.select(text_or_empty(text_col).alias("text")), count, "key long, n long")
    return counted.groupBy("key").agg(F.sum("n").alias("n"))


def _scrambled(keys: np.ndarray) -> np.ndarray:
    """Well-mixed 64-bit numbers, the same for the same key."""
    keys = (keys ^ (keys >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    keys = (keys ^ (keys >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return keys ^ (keys >> np.uint64(31))


def _first_place(keys: np.ndarray, level: int) -> tuple[np.ndarray, np.ndarray]:
    """The first bit of a slice that stands for ``keys`` having reached ``level``, and the step to the next ones."""
    mixed = _scrambled(keys + np.uint64(0x9E3779B97F4A7C15 * level % (1 << 64)))
    return mixed & np.uint64(SLICE_BITS - 1), mixed >> np.uint64(40) | np.uint64(1)


def _slices(keys: np.ndarray, n_slices: int) -> np.ndarray:
    return _scrambled(keys ^ np.uint64(0x5851F42D4C957F2D)) % np.uint64(n_slices)


class CountFilter:
    """A log-frequency Bloom filter: rounded counts of keys, a few of them too high."""

    def __init__(self, n_slices: int, bits: np.ndarray):
        self.n_slices, self.bits = n_slices, bits

    @staticmethod
    def slice_bits(keys: np.ndarray, levels: np.ndarray) -> bytes:
        """One slice with each key at all levels up to its own."""
        used = np.zeros(SLICE_BITS, bool)
        level = 1
        while len(keys):
            place, step = _first_place(keys, level)
            for _ in range(PROBES):
                used[place] = True
                place = place + step & np.uint64(SLICE_BITS - 1)
            level += 1
            keys, levels = keys[levels >= level], levels[levels >= level]
        return np.packbits(used, bitorder="little").tobytes()

    def levels(self, keys: np.ndarray) -> np.ndarray:
        """The highest level up to which each key is there; 0 for absent keys."""
        out = np.zeros(len(keys), np.int64)
        start = _slices(keys, self.n_slices) * np.uint64(SLICE_BITS)
        left, level = np.arange(len(keys)), 1
        while len(left):
            place, step = _first_place(keys[left], level)
            for _ in range(PROBES):  # half of the absent keys fail at each
                at = place + start[left]
                there = np.flatnonzero(self.bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1)
                left, step = left[there], step[there]
                place = place[there] + step & np.uint64(SLICE_BITS - 1)
            out[left] = level
            level += 1
        return out


def level_of(count: Column) -> Column:
    return (F.floor(F.log(count) / math.log(BASE) + 1e-9) + 1).cast("int")


def count_at(level: np.ndarray) -> np.ndarray:
    """The middle of the whole numbers that are rounded to a level."""
    low, high = np.ceil(BASE ** (level - 1) - 1e-6), np.ceil(BASE**level - 1e-6) - 1
    return np.sqrt(low * np.maximum(high, low))


def left_level(left: Column) -> Column:
    """Tenths of the logarithm of what a context leaves to words that never followed it twice; 4 for all of it."""
    return F.greatest(F.round(4 - 10 * F.log10(left)), F.lit(1)).cast("int")


@dataclass
class NgramModel:
    words: DataFrame  # key, n: exact counts of all words
    entries: DataFrame  # key, level: what the filter holds
    n_tokens: int
    n_words: int

    @property
    def total(self) -> float:
        """What smoothed counts are divided by."""
        return self.n_tokens + SMOOTHING * (self.n_words + 1)

    def frequent(self) -> DataFrame:
        return self.words.where(F.col("n") * FREQUENT_SHARE >= self.n_tokens)


def fit(documents: DataFrame, text_col: str = "text") -> NgramModel:
    """Count the words and pairs of all texts; null texts count as empty."""
    spark = documents.sparkSession
    words_path, entries_path = work_path(spark, "word-counts"), work_path(spark, "pair-levels")
    _count(documents, text_col, pairs=False).write.parquet(words_path)
    words = spark.read.parquet(words_path)
    seen = words.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count(F.lit(1)).alias("words")).first()
    model = NgramModel(words, words, seen["n"], seen["words"])
    # The shares of frequent words by the part of their hash that a pair keeps: four million rows at most.
    share = (F.col("n") + SMOOTHING) / model.total
    shares = model.frequent().select(F.shiftrightunsigned("key", 64 - FOLLOWER_BITS).alias("follower"), share.alias("share"))
    shares = shares.groupBy("follower").agg(F.sum("share").alias("share"))
    pairs = _count(documents, text_col, pairs=True)
    repeated = pairs.where("n > 1").select("key", level_of(F.col("n") - 1).alias("level"))
    by_context = (
        pairs.withColumn("follower", F.col("key").bitwiseAND(FOLLOWER))
        .join(F.broadcast(shares), "follower", "left")
        .groupBy(F.col("key").bitwiseAND(~FOLLOWER).alias("context"))
        .agg(
            F.sum("n").alias("n"), F.count(F.lit(1)).alias("followers"),
            F.sum(F.when(F.col("n") > 1, F.col("share"))).alias("share"),
        )
        .where("n > followers")
    )
    # What discounting takes from repeated followers goes to all other words.
    left = F.col("followers") / F.col("n") / F.greatest(1 - F.coalesce("share", F.lit(0.0)), F.lit(1e-3))
    levels = F.array(
        F.struct(F.col("context").bitwiseOR(CONTEXT_COUNT).alias("key"), level_of(F.col("n")).alias("level")),
        F.struct(F.col("context").bitwiseOR(CONTEXT_LEFT).alias("key"), left_level(left).alias("level")),
    )
    repeated.unionByName(by_context.select(F.inline(levels))).write.parquet(entries_path)
    model.entries = spark.read.parquet(entries_path)
    return model


def _cell(key: Column) -> Column:
    return F.shiftrightunsigned(key, 54)


def filter_parts(model: NgramModel, max_bytes: int = MAX_FILTER_BYTES) -> Iterator[tuple[int, int, CountFilter]]:
    """The filter in parts of about ``max_bytes`` at most: first cell, cell after the last, and the part."""
    sizes = {r["cell"]: r["n"] for r in model.entries.groupBy(_cell(F.col("key")).alias("cell")).agg(F.sum("level").alias("n")).collect()}
    bits_per_level = PROBES / math.log(2)
    first, levels = 0, 0
    for cell in range(CELLS):
        levels += sizes.get(cell, 0)
        if cell == CELLS - 1 or (levels + sizes.get(cell + 1, 0)) * bits_per_level > 8 * max_bytes:
            yield first, cell + 1, _build(model.entries, first, cell + 1, math.ceil(max(levels, 1) * bits_per_level / SLICE_BITS))
            first, levels = cell + 1, 0


def _build(entries: DataFrame, first: int, after: int, n_slices: int) -> CountFilter:
    share_package(entries.sparkSession)

    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place = _slices(batch["key"].to_numpy().view(np.uint64), n_slices).astype(np.int64)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(place)], ["key", "level", "slice"])

    def build(table: pa.Table) -> pa.Table:
        bits = CountFilter.slice_bits(table["key"].to_numpy().view(np.uint64), table["level"].to_numpy())
        return pa.table({"slice": [table["slice"][0].as_py()], "bits": pa.array([bits], pa.binary())})

    own = entries.where(_cell(F.col("key")).between(first, after - 1))
    slices = map_arrow(own, dealt, "key long, level int, slice long").groupBy("slice").applyInArrow(build, "slice long, bits binary")
    out = np.zeros((n_slices, SLICE_BITS // 8), np.uint8)
    for row in slices.collect():
        out[row["slice"]] = np.frombuffer(row["bits"], np.uint8)
    return CountFilter(n_slices, out.ravel())


SCORED = "id long, word long, n long, backed_off long, n_tokens long, n_known long, base double, score double"


def score(
    documents: DataFrame, model: NgramModel, id_col: str = "doc_id", text_col: str = "text", max_bytes: int = MAX_FILTER_BYTES
) -> DataFrame:
    """``id_col, n_tokens, n_known, base_score, score`` for every id.

    ``base_score`` is the log10 probability of the text from exact counts of
    single words, ``score`` that of the model of pairs; each text's end
    counts as a word.  A null text counts as empty.  Rows that repeat an id
    are added up; other columns are ignored.
    """
    spark = documents.sparkSession
    frequent = model.frequent().toArrow()  # four million rows at most
    order = np.argsort(frequent["key"].to_numpy().view(np.uint64))
    known = spark.sparkContext.broadcast(
        (frequent["key"].to_numpy().view(np.uint64)[order], frequent["n"].to_numpy()[order])
    )
    total = model.total
    rows = documents.select(F.col(id_col).alias("id"), text_or_empty(text_col).alias("text"))
    parts = []
    for first, after, part in filter_parts(model, max_bytes):
        sent = spark.sparkContext.broadcast(part)
        parts.append(map_arrow(rows, _scorer(known, sent, total, first, after), SCORED))
    scored = parts[0]
    for more in parts[1:]:
        scored = scored.unionByName(more)
    share = F.log10((F.coalesce(F.col("count"), F.lit(0)) + SMOOTHING) / total)
    joined = scored.join(model.words.select(F.col("key").alias("word"), F.col("n").alias("count")), "word", "left")
    return joined.groupBy(F.col("id").alias(id_col)).agg(
        F.sum("n_tokens").alias("n_tokens"),
        F.sum(F.col("n_known") + F.when(F.col("count") > 0, F.col("n")).otherwise(0)).alias("n_known"),
        F.sum(F.col("base") + F.col("n") * share).alias("base_score"),
        F.sum(F.col("score") + F.col("backed_off") * share).alias("score"),
    )


def _scorer(known, sent, total: float, first: int, after: int):
    """Scores what follows the contexts of one part of the filter.

    Gives a row for each text with all that frequent words add, and one for
    each of its rarer words, whose shares are still to be joined.
    """

    def scored(batch: pa.RecordBatch) -> pa.RecordBatch:
        found, n_rows = tokens_of(batch["text"]), len(batch)
        keys, counts = known.value
        at = np.minimum(np.searchsorted(keys, found.hashes), max(len(keys) - 1, 0))
        frequent = keys[at] == found.hashes if len(keys) else np.zeros(len(at), bool)
        exact = np.where(frequent, counts[at], 0) if len(keys) else np.zeros(len(at), np.int64)
        share = np.log10((exact + SMOOTHING) / total)
        pair, back = np.unique(found.before * len(found.hashes) + found.word, return_inverse=True)
        context, word = np.divmod(pair, len(found.hashes))
        # Chances of each distinct pair; NaN where the word's own share decides.
        cell = (found.hashes >> np.uint64(54)).astype(np.int64)
        own_context = (cell >= first) & (cell < after)
        levels, left = sent.value.levels, np.zeros(len(found.hashes))
        here = np.flatnonzero(own_context)
        bare = found.hashes[here] & np.uint64(~FOLLOWER & (1 << 64) - 1)
        left_over = levels(bare | np.uint64(CONTEXT_LEFT))
        left[here] = np.where(left_over > 0, (4 - left_over) / 10, 0.0)
        size = exact.astype(float)
        rare = here[~frequent[here]]
        size[rare] = count_at(levels(bare[~frequent[here]] | np.uint64(CONTEXT_COUNT)))
        own = own_context[context]
        seen = np.zeros(len(pair), np.int64)
        some = np.flatnonzero(own & (size[context] > 1))
        seen[some] = levels(_pair_keys(found.hashes[context[some]], found.hashes[word[some]]))
        with np.errstate(divide="ignore", invalid="ignore"):
            direct = np.minimum(np.log10(count_at(seen) / size[context]), 0.0)
        backs_off = own & (seen == 0)
        chance = np.where(seen > 0, direct, np.where(own, left[context], 0.0)) + np.where(backs_off & frequent[word], share[word], 0.0)

        def by_row(values: np.ndarray) -> np.ndarray:
            return np.bincount(found.row, values, n_rows)

        is_frequent = frequent[found.word]
        once = first == 0  # only one part counts the words themselves
        score = by_row(chance[back])
        base = by_row(np.where(is_frequent, share[found.word], 0.0)) * once
        n_tokens, n_known = np.bincount(found.row, minlength=n_rows) * once, by_row(is_frequent).astype(np.int64) * once
        rarer = np.flatnonzero(~is_frequent)
        group, inverse = np.unique(found.row[rarer] * len(found.hashes) + found.word[rarer], return_inverse=True)
        row, word = np.divmod(group, len(found.hashes))
        n = np.bincount(inverse, minlength=len(group)) * once
        backed_off = np.bincount(inverse, backs_off[back[rarer]], len(group)).astype(np.int64)
        # Rows of whole texts need no count, so any key does that spreads them.
        spread = _scrambled(np.arange(n_rows, dtype=np.uint64) + found.hashes[found.word[0]])
        nothing, zeros = np.zeros(n_rows, np.int64), np.zeros(len(group), np.int64)
        ids = batch["id"].take(pa.array(np.r_[np.arange(n_rows), row]))
        columns = [
            np.r_[spread, found.hashes[word]].view(np.int64), np.r_[nothing, n], np.r_[nothing, backed_off],
            np.r_[n_tokens, zeros], np.r_[n_known, zeros], np.r_[base, zeros.astype(float)], np.r_[score, zeros.astype(float)],
        ]
        names = [field.split()[0] for field in SCORED.split(", ")]
        return pa.RecordBatch.from_arrays([ids, *map(pa.array, columns)], names)

    def score_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text", TEXT_AT_ONCE):
            yield scored(batch)

    return score_all
