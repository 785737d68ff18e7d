"""Near-duplicates by SimHash fingerprints compared in bit-sliced form.

A fingerprint holds, for each of 64 bits, the majority over the hashes of a
text's word shingles; texts are linked when their fingerprints differ in at
most ``radius`` bits.

Two fingerprints within the radius agree on at least two of ``radius + 2``
blocks of bits, so fingerprints are compared only inside buckets that share
two blocks.  Inside a bucket the fingerprints are stored as 64 vertical bit
planes.  One pass compares every fingerprint with the one ``shift`` places on:
the differing bits of each plane are added to all distances at once by
carry-save counters, and the pass is given up as soon as every distance has
passed the radius.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyho.llm.workers import map_batches, text_or_empty
from tallyho.operators.graph import connected_components
from tallyho.session import shared_dir

BITS = 64
#: Seed of the shingle hash.
SEED = 42
#: Most fingerprints of one bucket that one task compares; larger buckets are
#: divided into slots, and every two slots meet in a task of their own.
SLOT_ROWS = 8192
#: Fingerprints held as planes at once, but for a bucket that has more.
BLOCK_ROWS = 32768
#: Planes added between two tests for an early end.
PLANES_PER_TEST = 8


def shingle_hashes(text: str, words_per_shingle: int) -> np.ndarray:
    """XXH64 of every word shingle, repeats included; of all words if there are fewer.

    Words are runs of characters other than space, tab, line feed, vertical
    tab, form feed and carriage return; only A-Z are lower-cased.
    """
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    runs = zip(*(words[i:] for i in range(words_per_shingle))) if len(words) >= words_per_shingle else [words]
    digest = xxhash.xxh64_intdigest
    return np.fromiter((digest(b" ".join(run), SEED) for run in runs), np.uint64)


def simhash(hashes: np.ndarray) -> int:
    """The bits that over half of the hashes have set, as an unsigned number."""
    if len(hashes) == 0:
        return 0
    counts = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), BLOCK_ROWS):
        part = hashes[start : start + BLOCK_ROWS].astype("<u8").view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(counts * 2 > len(hashes), bitorder="little").tobytes(), "little")


def fingerprints(
    documents: DataFrame, words_per_shingle: int = 3, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``id_col, fingerprint`` (the 64 bits as a signed long) for every row."""

    def hash_texts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            prints = np.array([simhash(shingle_hashes(t, words_per_shingle)) for t in batch["text"]], np.uint64)
            yield pd.DataFrame({"id": batch["id"], "fingerprint": prints.view(np.int64)})

    rows = documents.select(F.col(id_col).alias("id"), text_or_empty(text_col).alias("text"))
    return map_batches(rows, hash_texts, "id long, fingerprint long").withColumnRenamed("id", id_col)


def bucket_keys(fingerprint: Column, radius: int) -> Column:
    """Array of longs: one key for each two of the ``radius + 2`` blocks of bits."""
    edges = [round(i * BITS / (radius + 2)) for i in range(radius + 3)]
    blocks = list(zip(edges, edges[1:]))
    keys = []
    for number, two in enumerate(combinations(blocks, 2)):
        key = F.lit(number).cast("long")
        for low, high in two:
            part = F.shiftrightunsigned(fingerprint, low).bitwiseAND(F.lit((1 << (high - low)) - 1).cast("long"))
            key = F.shiftleft(key, high - low).bitwiseOR(part)
        keys.append(key)
    return F.array(*keys)


def bit_planes(prints: np.ndarray) -> list[int]:
    """Plane k as one long number: its bit i is bit k of ``prints[i]``."""
    bits = np.unpackbits(prints.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    rows = np.packbits(bits.T, axis=1, bitorder="little")
    return [int.from_bytes(row.tobytes(), "little") for row in rows]


def _mask(flags: np.ndarray) -> int:
    return int.from_bytes(np.packbits(flags, bitorder="little").tobytes(), "little")


def _positions(mask: int) -> np.ndarray:
    data = np.frombuffer(mask.to_bytes((mask.bit_length() + 7) // 8, "little"), np.uint8)
    return np.flatnonzero(np.unpackbits(data, bitorder="little"))


def close_pairs(buckets: np.ndarray, prints: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of all pairs in one bucket within ``radius`` bits, in batches.

    ``buckets`` is sorted; equal values form a bucket.
    """
    planes = bit_planes(prints)
    lanes = (1 << len(prints)) - 1
    width = radius.bit_length()
    # Counters start so high that the step past the radius overflows them.
    start = (1 << width) - 1 - radius
    together = _mask(buckets[1:] == buckets[:-1])
    compared, shift = together, 1
    while compared:
        counters = [lanes if start >> j & 1 else 0 for j in range(width)]
        beyond = 0
        for k, plane in enumerate(planes, 1):
            carry = plane ^ (plane >> shift)
            for j, counter in enumerate(counters):
                counters[j], carry = counter ^ carry, counter & carry
            beyond |= carry
            if k % PLANES_PER_TEST == 0 and compared & ~beyond == 0:
                break
        close = compared & ~beyond
        if close:
            left = _positions(close)
            yield left, left + shift
        compared &= together >> shift
        shift += 1


def spanning_links(buckets: np.ndarray, prints: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """Fewest pairs of positions that connect all that :func:`close_pairs` connects."""
    root = np.arange(len(prints))
    links = []
    for left, right in close_pairs(buckets, prints, radius):
        while True:
            apart = np.flatnonzero(root[left] != root[right])
            if len(apart) == 0:
                break
            # One link for each root at a time; the rest is looked at again.
            a, b = root[left[apart]], root[right[apart]]
            low, high = np.minimum(a, b), np.maximum(a, b)
            chosen, at = np.unique(high, return_index=True)
            links += zip(left[apart][at].tolist(), right[apart][at].tolist())
            parent = np.arange(len(prints))
            parent[chosen] = low[at]
            while not np.array_equal(parent, parent[parent]):
                parent = parent[parent]
            root = parent[root]
    return links


def _links_of(rows: pd.DataFrame, radius: int) -> pd.DataFrame:
    """Links inside each bucket of ``rows``, which are sorted by bucket."""
    place = rows[["key", "slots"]].to_numpy()
    starts = np.flatnonzero(np.r_[True, (place[1:] != place[:-1]).any(axis=1)])
    sizes = np.diff(np.r_[starts, len(rows)])
    bucket = np.repeat(np.arange(len(sizes)), sizes)
    # Buckets of like size go together, so that no pass drags along buckets
    # that it has been through already.
    kind = np.repeat(np.frexp(sizes)[1], sizes)
    node, prints = rows["node"].to_numpy(), rows["fingerprint"].to_numpy().view(np.uint64)
    out = []
    for k in np.unique(kind[kind > 1]):
        at = np.flatnonzero(kind == k)
        out += [(node[at[a]], node[at[b]]) for a, b in spanning_links(bucket[at], prints[at], radius)]
    return pd.DataFrame(out, columns=["src", "dst"], dtype="int64")


def _link_buckets(radius: int):
    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for batch in batches:
            held = batch if held is None else pd.concat([held, batch], ignore_index=True)
            if len(held) >= BLOCK_ROWS:
                last = held.iloc[-1]
                open_rows = (held["key"] == last["key"]) & (held["slots"] == last["slots"])  # more may follow
                if not open_rows.all():
                    yield _links_of(held[~open_rows], radius)
                    held = held[open_rows]
        if held is not None and len(held):
            yield _links_of(held, radius)

    return link


def fingerprint_links(prints: DataFrame, radius: int, slot_rows: int = SLOT_ROWS) -> DataFrame:
    """``src, dst``: links that connect every two nodes within ``radius`` bits.

    ``prints`` has distinct ``fingerprint`` values with a ``node`` id each.
    Pairs that others already connect are left out.
    """
    keyed = prints.select("node", "fingerprint", F.explode(bucket_keys(F.col("fingerprint"), radius)).alias("key"))
    sizes = keyed.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
    # Dealt anew after the count, so that the join may split a large bucket.
    sizes = sizes.select("key", F.ceil(F.col("n") / slot_rows).cast("int").alias("parts")).hint("rebalance")
    placed = keyed.join(sizes, "key").withColumn("own", F.pmod(F.xxhash64("node"), F.col("parts")).cast("int"))
    # Slot pairs (own, other): each two slots of a bucket meet exactly once.
    dealt = placed.select(
        "node", "fingerprint", "key",
        F.explode(F.transform(
            F.sequence(F.lit(0), F.col("parts") - 1),
            lambda other: F.least("own", other).cast("long") * (1 << 31) + F.greatest("own", other),
        )).alias("slots"),
    )
    dealt = dealt.repartition("key", "slots").sortWithinPartitions("key", "slots")
    return map_batches(dealt, _link_buckets(radius), "src long, dst long")


def near_duplicates(
    documents: DataFrame, words_per_shingle: int = 3, radius: int = 3,
    id_col: str = "doc_id", text_col: str = "text", slot_rows: int = SLOT_ROWS,
) -> DataFrame:
    """``id_col, fingerprint, component_id`` for every row of ``documents``.

    ``fingerprint`` is 16 lowercase hex digits; ``component_id`` is the
    smallest id reachable over links of at most ``radius`` differing bits.  A
    null text counts as empty; a text without words has fingerprint zero and
    is linked like any other.  Repeated rows get repeated results, other
    columns are ignored, and an empty table gives an empty result.
    """
    shared_dir(documents.sparkSession)
    marked = fingerprints(documents, words_per_shingle, id_col, text_col).checkpoint()
    # Equal fingerprints are one node, named after the smallest id.
    prints = marked.groupBy("fingerprint").agg(F.min(id_col).alias("node")).checkpoint()
    links = fingerprint_links(prints, radius, slot_rows)
    components = connected_components(prints.select(F.col("node").alias("vertex")), links)
    named = prints.join(components, prints["node"] == components["vertex"]).select("fingerprint", "component")
    return marked.join(named, "fingerprint").select(
        id_col, F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        F.col("component").alias("component_id"),
    )


def drop_near_duplicates(
    documents: DataFrame, words_per_shingle: int = 3, radius: int = 3, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One document, that of the smallest id, of each group of near-duplicates; all columns kept."""
    groups = near_duplicates(documents, words_per_shingle, radius, id_col, text_col)
    kept = groups.where(F.col("component_id") == F.col(id_col)).select(id_col).distinct()
    return documents.join(kept, id_col, "left_semi")
