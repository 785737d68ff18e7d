"""Repeated lines and sentences cut from documents, keeping the earliest.

A text is divided into units: its lines, and the sentences of a line.  Units
are compared by a 128-bit digest after lower-casing and evening out white
space.  Of equal units the one in the document with the smallest id, and there
the first, stays; all others are cut, and their places in the original text are
reported.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import regex
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyho.llm.workers import map_batches, text_or_empty

#: A unit with the white space behind it: up to a line's end or a sentence's.  A run
#: of full stops is tried once, from its start, so that long runs take no longer.
UNIT = regex.compile(r"[^\n]*?(?:(?<![.!?])[.!?]++(?=\s)[^\S\n]*\n*|\n+|$)")
#: Shorter units stay wherever they are.  With 1, every unit but white space is compared.
MIN_WORDS = 1


def units_of(text: str, min_words: int = MIN_WORDS) -> Iterator[tuple[int, int, bytes]]:
    """Start, end and digest of every unit that has enough words."""
    for match in UNIT.finditer(text):
        words = match[0].lower().split()
        if len(words) >= min_words:
            digest = xxhash.xxh3_128_digest(" ".join(words).encode("utf-8", "surrogatepass"))
            yield match.start(), match.end(), digest


def _unit_rows(min_words: int):
    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for key, text in zip(batch["id"], batch["text"]):
                seen = set()
                for start, end, digest in units_of(text, min_words):
                    out.append((key, start, end, int.from_bytes(digest[:8], "big", signed=True),
                                int.from_bytes(digest[8:], "big", signed=True), digest in seen))
                    seen.add(digest)
            yield pd.DataFrame(out, columns=["id", "start", "end", "high", "low", "again"])

    return rows


def _cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        texts = []
        for text, spans in zip(batch["text"], batch["removed"]):
            kept, at = [], 0
            for span in spans:
                kept.append(text[at : span["start"]])
                at = span["end"]
            texts.append("".join([*kept, text[at:]]))
        batch["text"] = texts
        yield batch


def cut_repeated_units(
    documents: DataFrame, min_words: int = MIN_WORDS, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``id_col, text_col, removed`` for every document that repeats a unit.

    ``text_col`` is what is left; ``removed`` lists ``start, end`` (characters
    of the original text) and ``first_id``, the document that keeps the unit.
    Documents that repeat nothing, empty and null texts among them, have no
    row.  Ids are expected to be unique: rows that share one are taken for one
    document.  Other columns are ignored.
    """
    texts = documents.select(F.col(id_col).alias("id"), text_or_empty(text_col).alias("text"))
    units = map_batches(texts, _unit_rows(min_words), "id long, start int, end int, high long, low long, again boolean")
    # Counted before the shuffle, so a line that everyone has is no burden.
    shared = units.groupBy("high", "low").agg(F.min("id").alias("first_id"), F.count(F.lit(1)).alias("n"))
    shared = shared.where("n > 1").drop("n").hint("rebalance")
    removed = units.join(shared, ["high", "low"]).where((F.col("first_id") < F.col("id")) | F.col("again"))
    removed = removed.groupBy("id").agg(F.array_sort(F.collect_set(F.struct("start", "end", "first_id"))).alias("removed"))
    cut = map_batches(
        texts.join(removed, "id"), _cut,
        "id long, text string, removed array<struct<start: int, end: int, first_id: long>>",
    )
    return cut.withColumnsRenamed({"id": id_col, "text": text_col})
