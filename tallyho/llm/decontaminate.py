"""Benchmark questions that leaked into documents, also with other numbers and names.

Texts are read as templates: numbers, names and units of measure become typed
placeholders, other words are lower-cased without the punctuation around them.
A document holds a question if it has enough of the question's windows of
consecutive template words.  Windows with the question's own values always count.
Windows with other values count if these are consistent: along one alignment, a
value of the question that changes always becomes the same value.

A capitalised word at the start of a sentence may be a name or not, so windows with
such words are looked for in both readings.

Document windows are first held against a bit map of the benchmark's windows.
The map has a fixed size; whatever passes it is joined exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyho.llm.workers import map_batches, text_or_empty

#: Template words in a window.
WINDOW = 5
#: Share of a question's windows that a document must have.
MIN_COVERAGE = 0.8
#: Bits of the map that benchmark windows are entered in, a power of two.
MAP_BITS = 1 << 26
#: Words whose template form a worker remembers.
MAX_WORDS = 500_000
#: Units of measure that become a placeholder behind a number.
UNITS = frozenset(
    "% $ € £ cm m mm km kg g mg t l ml s min h ms kb mb gb w kw v a hz °c °f mph km/h "
    "percent dollar dollars cent cents euro euros pound pounds meter meters metre metres kilometer kilometers "
    "kilometre kilometres mile miles inch inches foot feet yard yards gram grams kilogram kilograms ton tons "
    "liter liters litre litres second seconds minute minutes hour hours day days week weeks month months year "
    "years degree degrees".split()
)
AROUND = "".join(chr(c) for c in range(33, 127) if not chr(c).isalnum() and chr(c) not in "%$") + "«»“”„‘’…–—"
# What is known of a word, in the lowest bits beside its hash.
NUMBER, UNIT, TITLE, ENDS, EMPTY = 1, 2, 4, 8, 16
PLACEHOLDERS = {flag: np.uint64(xxhash.xxh64_intdigest(name)) for flag, name in ((NUMBER, "<number>"), (UNIT, "<unit>"), (TITLE, "<name>"))}


class _Words(dict):
    """Hash and kind of each word met so far, packed in one number."""

    def __missing__(self, word: str) -> int:
        flags = 0
        if word.isalpha():  # most words: nothing around them and no digits
            bare, digits = word, False
        else:
            bare = word.strip(AROUND)
            digits = not bare.isalpha() and any(map(str.isdigit, bare))
            if word[-1] in ".!?:" or word.rstrip("\"')»”")[-1:] in (".", "!", "?"):
                flags = ENDS
        lower = bare.lower()
        if not bare:
            flags |= EMPTY
        elif digits:
            flags |= NUMBER
        elif lower in UNITS:
            flags |= UNIT
        elif bare[0].isupper() and bare[1:].islower():
            flags |= TITLE
        packed = self[word] = xxhash.xxh64_intdigest(lower.encode("utf-8", "surrogatepass")) & ~31 | flags
        return packed


def _hash_windows(hashes: np.ndarray, size: int, at: np.ndarray | None = None) -> np.ndarray:
    """A hash of the ``size`` words from each place on, or only from the places ``at``."""
    last = len(hashes) - size
    total = np.zeros(last + 1 if at is None else len(at), np.uint64)
    for i in range(size):
        total ^= hashes[i : last + i + 1] if at is None else hashes[at + i]
        total *= np.uint64(0x9E3779B97F4A7C15)
        total ^= total >> np.uint64(29)
    return total


def template_windows(text: str, known: dict, window: int = WINDOW) -> tuple[list[str], list[tuple[np.ndarray, np.ndarray, np.ndarray]]]:
    """The words of a text, and its windows in both readings of capitals at sentence starts.

    A reading has the places of its windows, their hashes, and which words are
    placeholders.  The first has all windows; the second takes those capitals for
    names and has only the windows that differ.  A text with fewer words than a window
    has one of all of them.
    """
    words = text.split()
    packed = np.fromiter(map(known.__getitem__, words), np.uint64, len(words))
    kind = (packed & np.uint64(31)).astype(np.int64)
    full = np.flatnonzero(kind & EMPTY == 0)
    starts = np.ones(len(words), bool)
    starts[1:] = kind[:-1] & ENDS > 0
    if len(full) < len(words):
        words = [words[i] for i in full.tolist()]
        packed, kind, starts = packed[full], kind[full], starts[full]
    after_number = np.zeros(len(full), bool)
    after_number[1:] = kind[:-1] & NUMBER > 0
    hashes = packed >> np.uint64(5)
    titles = kind & TITLE > 0
    slots = np.zeros(len(full), bool)
    for flag, at in ((NUMBER, kind & NUMBER > 0), (UNIT, (kind & UNIT > 0) & after_number), (TITLE, titles & ~starts)):
        hashes[at] = PLACEHOLDERS[flag]
        slots |= at
    size = min(window, len(full))
    if size == 0:
        return [], []
    last = len(full) - size
    everywhere = np.arange(last + 1)
    readings = [(everywhere, _hash_windows(hashes, size), slots)]
    unsure = np.flatnonzero(titles & starts)
    if len(unsure):
        near = np.zeros(last + 1, bool)
        for i in range(size):
            at = unsure - i
            near[at[(at >= 0) & (at <= last)]] = True
        hashes[unsure] = PLACEHOLDERS[TITLE]
        at = np.flatnonzero(near)
        readings.append((at, _hash_windows(hashes, size, at), slots | (titles & starts)))
    return words if readings[-1][2].any() else [], readings


def _window_rows(sizes: list[int], bit_map: np.ndarray | None):
    """Rows of ``id, at, hash, plain, size, slots`` for windows of each size; with a map, only of windows that it has.

    ``plain`` is the hash of the same window in the first reading.
    """

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = _Words()
        for batch in batches:
            ids, lengths, slots, numbers = [], [], [], [np.empty((3, 0), np.int64)]
            for key, text, window in ((k, t, size) for k, t in zip(batch["id"], batch["text"]) for size in sizes):
                if len(known) > MAX_WORDS:
                    known.clear()
                words, readings = template_windows(text, known, window)
                for at, hashes, is_slot in readings:
                    if bit_map is not None:
                        bit = hashes & np.uint64(MAP_BITS - 1)
                        hit = np.flatnonzero(bit_map[bit >> np.uint64(6)] >> (bit & np.uint64(63)) & np.uint64(1))
                        at, hashes = at[hit], hashes[hit]
                    ids += [key] * len(at)
                    lengths += [min(window, len(is_slot))] * len(at)
                    numbers.append(np.stack([at, hashes.view(np.int64), readings[0][1][at].view(np.int64)]))
                    slots += [[words[i].strip(AROUND) for i in range(a, a + window) if i < len(is_slot) and is_slot[i]]
                              if words else [] for a in at.tolist()]
            places, found, plain = np.concatenate(numbers, axis=1)
            yield pd.DataFrame({
                "id": pd.Series(ids, dtype=object), "at": places.astype(np.int32), "hash": found, "plain": plain,
                "size": np.array(lengths, np.int32), "slots": pd.Series(slots, dtype=object),
            })

    return rows


def leaked_items(
    documents: DataFrame, benchmark: DataFrame, window: int = WINDOW, min_coverage: float = MIN_COVERAGE,
    id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text",
) -> DataFrame:
    """``id_col, item_col, coverage, altered``: each benchmark item that a document holds.

    ``coverage`` is the share of the item's distinct windows in the document;
    ``altered`` says whether numbers, names or units differ.  Null texts count
    as empty, and empty texts hold nothing and are held by nothing.  Rows of
    the benchmark that repeat an item id count as one item; other columns are ignored.
    """
    items = benchmark.select(F.col(item_col).cast("string").alias("id"), text_or_empty(item_text_col).alias("text"))
    schema = "id {}, at int, hash long, plain long, size int, slots array<string>"
    items = map_batches(items, _window_rows([window], None), schema.format("string")).persist()
    try:
        bit = F.pmod(F.conv(F.hex("hash"), 16, 10).cast("decimal(20,0)"), F.lit(MAP_BITS)).cast("long")
        # At most MAP_BITS / 64 rows, whatever the benchmark's size.
        words = items.select(bit.alias("bit")).groupBy(F.shiftright("bit", 6).alias("word")).agg(
            F.bit_or(F.expr("shiftleft(1L, cast(bit & 63 as int))")).alias("bits")
        ).toPandas()
        # Items shorter than a window are looked for by windows of their own length.
        short = [row["size"] for row in items.where(F.col("size") < window).select("size").distinct().collect()]
    finally:
        items.unpersist()
    bit_map = np.zeros(MAP_BITS // 64, np.uint64)
    bit_map[words["word"].to_numpy(np.int64)] = words["bits"].to_numpy(np.int64).view(np.uint64)

    texts = documents.select(F.col(id_col).alias("id"), text_or_empty(text_col).alias("text"))
    found = map_batches(texts, _window_rows([window, *sorted(short)], bit_map), schema.format("long"))
    found = found.drop("size", "plain").withColumn("slots", F.transform("slots", lambda v: F.lower(v)))
    wanted = items.select(
        F.col("id").alias("item"), F.col("at").alias("item_at"), "hash", "plain", "size",
        F.transform("slots", lambda v: F.lower(v)).alias("item_slots"),
    )
    matches = found.join(wanted, "hash").select(
        "id", "item", "plain", (F.col("at") - F.col("item_at")).alias("offset"), (F.size("slots") < F.col("size")).alias("worded"),
        (F.col("hash") != F.col("plain")).alias("unsure"),
        F.filter(F.arrays_zip("item_slots", "slots"), lambda v: v["item_slots"] != v["slots"]).alias("changes"),
    )
    # One alignment of an item in a document: it has each window of the item
    # twice at most, so its lists are no longer than two items.
    aligned = matches.groupBy("id", "item", "offset").agg(
        F.collect_set(F.struct("plain", (F.size("changes") > 0).alias("altered"), "unsure")).alias("windows"),
        F.array_distinct(F.flatten(F.collect_list("changes"))).alias("changes"),
        F.array_distinct(F.flatten(F.collect_list(F.when(~F.col("unsure"), F.col("changes"))))).alias("sure_changes"),
        F.max("worded").alias("worded"),
    )

    def consistent(changes: str) -> Column:
        # Placeholders alone would fit any list of numbers.
        return F.col("worded") & (F.size(changes) == F.size(F.array_distinct(f"{changes}.item_slots")))

    # Other words at sentence starts than the item's need not be names: then the plain reading decides.
    counted = F.when(consistent("changes"), F.col("windows")).when(
        consistent("sure_changes"), F.filter("windows", lambda w: ~w["altered"] | ~w["unsure"])
    ).otherwise(F.filter("windows", lambda w: ~w["altered"]))
    covered = aligned.select("id", "item", F.inline(counted)).groupBy("id", "item", "plain").agg(
        F.min("altered").alias("altered")
    ).groupBy("id", "item").agg(F.count("plain").alias("n"), F.max("altered").alias("altered"))
    sizes = wanted.groupBy("item").agg(F.count_distinct("plain").alias("of"))
    kind = dict(benchmark.dtypes)[item_col]
    return covered.join(sizes, "item").where(F.col("n") >= min_coverage * F.col("of")).select(
        F.col("id").alias(id_col), F.col("item").cast(kind).alias(item_col),
        (F.col("n") / F.col("of")).alias("coverage"), "altered",
    )


def drop_contaminated(documents: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``documents`` that hold no benchmark item, all columns kept."""
    leaked = leaked_items(documents, benchmark, id_col=id_col, text_col=text_col).select(id_col).distinct()
    return documents.join(leaked, id_col, "left_anti")
