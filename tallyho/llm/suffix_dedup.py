"""Repeated passages removed by a distributed merge sort of suffixes.

Only suffixes that begin at anchors are sorted.  Every string of ``length``
bytes has an anchor, the short string (gram) inside it with the smallest hash,
and equal strings have theirs at the same place.  So two equal strings always
meet as surroundings of equal grams, and grams that occur once need no sorting.

1. Documents are dealt to runs of bounded size; each run names its grams, and
   those that occur again anywhere are sent back to it.
2. Each run sorts the suffixes at these grams and stores them front-coded: the
   number of bytes that a suffix shares with the one before it, and the rest.
   Of suffixes with equal surroundings only the earliest leaves the run, which
   bounds what a passage held by many documents can send anywhere.
3. Runs are exchanged by ranges of the order, and a loser tree merges those of
   a range.  It knows how much of each string equals the last one put out, so
   the stored prefix lengths decide most matches and no known prefix is
   compared again.
4. Around each gram, every string of ``length`` bytes that also starts earlier
   is found; the bytes that these cover are removed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyho.llm.workers import map_batches, share_package, text_or_empty

LENGTH = 100
#: Text bytes of one run, and runs for each range of the order.
RUN_BYTES, RUNS_PER_RANGE = 8 << 20, 8
#: Ranges of the order that any input has, so that small ones are merged in parallel.
LEAST_RANGES = 24
#: Positions hashed at once; their numbers fit into ``PLACE``.
BLOCK = 1 << 20
PLACE = np.uint64((1 << 24) - 1)
#: Suffixes with like grams compared at once.
COMPARED = 20_000
#: Odd multipliers of the gram hash and of window fingerprints.
MIX, BASE = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)
RUN_SCHEMA = "range int, tails binary, shared binary, ids binary, starts binary"


def gram_bytes(length: int) -> int:
    """Bytes of a gram: the largest power of two up to a third of ``length``."""
    return 1 << max(length // 3, 1).bit_length() - 1


def gram_hashes(data: np.ndarray, gram: int) -> np.ndarray:
    """A 64-bit hash of the ``gram`` bytes from each position on."""
    hashes, width = data.astype(np.uint64) + np.uint64(1), 1
    while width < gram:
        hashes = hashes[:-width] * MIX + hashes[width:]
        hashes ^= hashes >> np.uint64(29)
        width *= 2
    return hashes * MIX


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` neighbours."""
    reach = 1
    while 2 * reach <= width:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    return np.minimum(values[: len(values) - (width - reach)], values[width - reach :])


class Texts:
    """Some documents laid end to end."""

    def __init__(self, rows: pd.DataFrame):
        self.ids = rows["id"].to_numpy(np.int64)
        self.data = np.frombuffer(b"".join(rows["data"]), np.uint8)
        self.ends = np.cumsum([len(d) for d in rows["data"]], dtype=np.int64)
        self.begins = np.r_[0, self.ends[:-1]].astype(np.int64)

    def anchors(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Positions and gram hashes of all anchors, in order of position."""
        gram, places, hashes = gram_bytes(length), [np.empty(0, np.int64)], [np.empty(0, np.uint64)]
        for low in range(0, len(self.data) - length + 1, BLOCK):
            part = self.data[low : low + BLOCK + length - 1]
            own = gram_hashes(part, gram)
            least = sliding_minimum((own & ~PLACE) | np.arange(len(own), dtype=np.uint64), length - gram + 1)
            # Strings that would run from one document into the next are none.
            inside = np.zeros(len(least) + 1, np.int64)
            np.add.at(inside, np.clip(self.begins - low, 0, len(least)), 1)
            np.add.at(inside, np.clip(np.maximum(self.ends - length + 1, self.begins) - low, 0, len(least)), -1)
            chosen = np.zeros(len(own), bool)
            chosen[(least[np.cumsum(inside[:-1]) > 0] & PLACE).astype(np.int64)] = True
            places.append(np.flatnonzero(chosen) + low)
            hashes.append(own[chosen])
        places, first = np.unique(np.concatenate(places), return_index=True)
        return places, np.concatenate(hashes)[first]

    def surroundings(self, places: np.ndarray, hashes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """One string to sort for each anchor, its document's id and its start there.

        The string is the gram's hash (mixed again, as anchors have small ones,
        so that it fills all ranges of the order alike), the suffix from the gram on (``length``
        bytes), the bytes before the gram from right to left, and how many
        bytes the document has on each side; what it lacks is zero.
        """
        gram = gram_bytes(length)
        side = length - gram
        document = np.searchsorted(self.ends, places, "right")
        before = np.minimum(places - self.begins[document], side)
        after = np.minimum(self.ends[document] - places - gram, side)
        padded = np.r_[np.zeros(side, np.uint8), self.data, np.zeros(length, np.uint8)]
        around = np.lib.stride_tricks.sliding_window_view(padded, side + length)[places]
        offsets = np.arange(side)
        right = around[:, length:] * (offsets < after[:, None])
        left = around[:, :side][:, ::-1] * (offsets < before[:, None])
        mixed = (hashes ^ (hashes >> np.uint64(32))) * BASE
        strings = np.hstack([
            mixed.astype(">u8").view(np.uint8).reshape(-1, 8), around[:, side:length], right, left,
            before[:, None].astype(np.uint8), after[:, None].astype(np.uint8),
        ])
        return strings, self.ids[document], places - self.begins[document]


def merged_spans(ids: np.ndarray, lows: np.ndarray, highs: np.ndarray) -> pd.DataFrame:
    """``id, low, high``: the same bytes in the fewest spans."""
    order = np.lexsort((lows, ids))
    spans = pd.DataFrame({"id": ids[order], "low": lows[order], "high": highs[order]})
    reach = spans.groupby("id")["high"].cummax()
    opens = (spans["id"] != spans["id"].shift()) | (spans["low"] > reach.shift())
    return spans.groupby(opens.cumsum()).agg({"id": "first", "low": "first", "high": "max"}).astype("int64")


def whole_spans(starts: np.ndarray, before: np.ndarray, after: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Bytes covered by all strings around each gram; an empty span if there are none."""
    side = length - gram_bytes(length)
    some = before.astype(np.int64) + after >= side
    return starts - np.where(some, before, 0), np.where(some, starts + length - side + after, starts)


class Run:
    """A front-coded run of sorted strings, read from front to back."""

    def __init__(self, tails: bytes, shared: bytes, ids: bytes, starts: bytes, width: int):
        self.tails, self.width = tails, width
        self.shared = np.frombuffer(shared, "<u2").tolist()
        self.ids, self.starts = np.frombuffer(ids, "<i8").tolist(), np.frombuffer(starts, "<i8").tolist()
        self.row, self.at, self.head = -1, 0, b""

    def advance(self) -> int | None:
        """Read the next string; return what it shares with the one before, None at the end."""
        self.row += 1
        if self.row == len(self.shared):
            return None
        shared = self.shared[self.row]
        end = self.at + self.width - shared
        self.head = self.head[:shared] + self.tails[self.at : end]
        self.at = end
        return shared


def merge_runs(runs: list[Run]) -> Iterator[tuple[int, bytes, tuple[int, int]]]:
    """All strings in order: bytes shared with the one before, the string, its (document, start)."""
    size = 1 << max(len(runs) - 1, 0).bit_length()
    shared: list[int | None] = [run.advance() for run in runs] + [None] * (size - len(runs))
    losers = [0] * size

    def play(a: int, b: int) -> tuple[int, int]:
        """Winner and loser of two runs; the loser learns what it shares with the winner."""
        known_a, known_b = shared[a], shared[b]
        if known_a is None or known_b is None:
            return (b, a) if known_a is None else (a, b)
        if known_a != known_b:  # the one that shares more with the last string comes first
            return (a, b) if known_a > known_b else (b, a)
        left, right, at = runs[a].head, runs[b].head, known_a
        while at < len(left) and left[at] == right[at]:
            at += 1
        if at < len(left) and left[at] > right[at]:
            a, b = b, a
        shared[b] = at
        return a, b

    def build(node: int) -> int:
        if node >= size:
            return node - size
        winner, losers[node] = play(build(2 * node), build(2 * node + 1))
        return winner

    winner = build(1) if size > 1 else 0
    while runs and shared[winner] is not None:
        run = runs[winner]
        yield shared[winner], run.head, (run.ids[run.row], run.starts[run.row])
        shared[winner] = run.advance()
        node = (winner + size) // 2
        while node:
            winner, losers[node] = play(winner, losers[node])
            node //= 2


def compare_around_grams(strings: list[bytes], owners: list[tuple[int, int]], length: int) -> pd.DataFrame:
    """Spans of the strings of ``length`` bytes around these grams that also start earlier."""
    order = sorted(range(len(owners)), key=owners.__getitem__)
    ids, starts = np.array([owners[i] for i in order], np.int64).T
    rows = np.frombuffer(b"".join([strings[i] for i in order]), np.uint8).reshape(len(order), -1)
    side = length - gram_bytes(length)
    before, after = rows[:, -2], rows[:, -1]
    text = np.ascontiguousarray(np.hstack([rows[:, 8 + length : 8 + length + side][:, ::-1], rows[:, 8 : 8 + length]]))
    # prefix[i] is the fingerprint of the first i bytes; two of them give that of any window.
    prefix = np.zeros((text.shape[1] + 1, len(text)), np.uint64)
    for i in range(text.shape[1]):
        prefix[i + 1] = prefix[i] * BASE + text[:, i] + np.uint64(1)
    shift = np.uint64(pow(int(BASE), length, 1 << 64))
    least, most = np.full(len(text), side + 1), np.full(len(text), -1)
    for back in range(side + 1):
        at = np.flatnonzero((before >= back) & (after >= side - back))
        if len(at) < 2:
            continue
        low = side - back
        _, first, group = np.unique((prefix[low + length] - prefix[low] * shift)[at], return_index=True, return_inverse=True)
        windows = text[:, low : low + length]
        if (windows[at] != windows[at[first[group]]]).any():  # unequal strings share a fingerprint
            whole = np.ascontiguousarray(windows[at]).view(f"S{length}").ravel()
            _, first, group = np.unique(whole, return_index=True, return_inverse=True)
        earliest = at[first[group]]
        again = at[(ids[earliest] != ids[at]) | (starts[earliest] != starts[at])]
        least[again] = np.minimum(least[again], back)
        most[again] = back
    hit = most >= 0
    return merged_spans(ids[hit], (starts - most)[hit], (starts - least + length)[hit])


def repeated_spans(runs: list[Run], length: int) -> Iterator[pd.DataFrame]:
    """Merge the runs of one range; ``id, low, high`` of passages that also start earlier."""
    like = 8 + gram_bytes(length)
    waiting, owners = [], []  # strings of grams with more than one surrounding
    group, group_owners = [], []
    settled: list[tuple[int, int, int, int]] = []
    for shared, string, owner in merge_runs(runs):
        if group and shared == len(string):
            later, group_owners[-1] = max(owner, group_owners[-1]), min(owner, group_owners[-1])
            if later != group_owners[-1]:
                settled.append((*later, string[-2], string[-1]))
            continue
        if shared < like:
            if len(group) > 1:
                waiting += group
                owners += group_owners
                if len(waiting) >= COMPARED:
                    yield compare_around_grams(waiting, owners, length)
                    waiting, owners = [], []
            group, group_owners = [], []
        group.append(string)
        group_owners.append(owner)
    if len(group) > 1:
        waiting += group
        owners += group_owners
    if waiting:
        yield compare_around_grams(waiting, owners, length)
    if settled:
        ids, starts, before, after = np.array(settled, np.int64).T
        yield merged_spans(ids, *whole_spans(starts, before, after, length))


def sorted_run(texts: Texts, repeated: np.ndarray, ranges: int, length: int) -> Iterator[tuple]:
    """Rows of ``RUN_SCHEMA``: front-coded suffixes at repeated grams, one row for each range.

    A last row, of range -1, has the spans that the run itself shows to be repeated.
    """
    places, hashes = texts.anchors(length)
    wanted = np.isin(hashes, repeated)
    strings, ids, starts = texts.surroundings(places[wanted], hashes[wanted], length)
    if not len(strings):
        return
    width = strings.shape[1]
    order = np.lexsort((starts, ids))
    order = order[np.argsort(strings[order].view(f"S{width}").ravel(), kind="stable")]
    strings, ids, starts = strings[order], ids[order], starts[order]
    differs = strings[1:] != strings[:-1]
    shared = np.r_[0, np.where(differs.any(axis=1), differs.argmax(axis=1), width)]
    fresh = shared < width
    earliest = np.maximum.accumulate(np.where(fresh, np.arange(len(fresh)), 0))
    again = (ids != ids[earliest]) | (starts != starts[earliest])
    spans = merged_spans(ids[again], *whole_spans(starts[again], strings[again, -2], strings[again, -1], length))
    strings, ids, starts, shared = strings[fresh], ids[fresh], starts[fresh], shared[fresh]
    number = (strings[:, :4].copy().view(">u4").ravel().astype(np.int64) * ranges) >> 32
    cuts = np.searchsorted(number, np.arange(ranges + 1))
    for i, (low, high) in enumerate(zip(cuts, cuts[1:])):
        if low < high:
            own = shared[low:high].copy()
            own[0] = 0
            tails = strings[low:high][np.arange(width) >= own[:, None]]
            yield i, tails.tobytes(), own.astype("<u2").tobytes(), ids[low:high].tobytes(), starts[low:high].tobytes()
    if len(spans):
        yield -1, spans["high"].to_numpy().tobytes(), b"", spans["id"].to_numpy().tobytes(), spans["low"].to_numpy().tobytes()


def _merge_ranges(length: int):
    width = 2 * length - gram_bytes(length) + 10

    def merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Merge the runs of each range; rows come sorted by range."""
        number, runs = None, []
        for batch in batches:
            for row in batch.itertuples(index=False):
                if row.range == -1:
                    yield pd.DataFrame({
                        "id": np.frombuffer(row.ids, "<i8"), "low": np.frombuffer(row.starts, "<i8"), "high": np.frombuffer(row.tails, "<i8"),
                    })
                    continue
                if row.range != number:
                    yield from repeated_spans(runs, length)
                    runs = []
                number = row.range
                runs.append(Run(row.tails, row.shared, row.ids, row.starts, width))
        yield from repeated_spans(runs, length)

    return merge


def cut_spans(rows: pd.DataFrame, spans: pd.DataFrame) -> pd.DataFrame:
    """What is left of each text without its spans."""
    of = {key: part[["low", "high"]].to_numpy() for key, part in spans.groupby("id")}
    out = []
    for key, data in zip(rows["id"], rows["data"]):
        change = np.zeros(len(data) + 1, np.int64)
        if key in of:
            low, high = np.minimum(of[key], len(data)).T
            np.add.at(change, low, 1)
            np.add.at(change, high, -1)
        removed = np.cumsum(change[:-1]) > 0
        kept = np.frombuffer(data, np.uint8)[~removed].tobytes()
        n_spans = int(np.count_nonzero(np.diff(np.r_[0, removed.astype(np.int8)]) == 1))
        out.append((key, len(data), int(removed.sum()), n_spans, hashlib.sha256(kept).hexdigest(), kept))
    return pd.DataFrame(out, columns=["id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])


def remove_repeated_passages(
    documents: DataFrame, length: int = LENGTH, id_col: str = "doc_id", text_col: str = "text", run_bytes: int = RUN_BYTES,
) -> DataFrame:
    """``id_col, n_bytes, n_removed, n_spans, kept_sha256, kept`` for every document.

    A byte goes if a string of ``length`` bytes (6 to 300) around it also starts
    earlier: in a document with a smaller id, or further up in the same one.
    Matches stay within documents and are judged on the input.  ``kept`` are the
    bytes left.  Null texts count as empty and an empty table gives an empty
    result; rows that repeat an id and text get the same result, as one
    document, and other columns are ignored.
    """
    share_package(documents.sparkSession)
    data = text_or_empty(text_col).cast("binary")
    total = documents.agg(F.sum(F.octet_length(data))).first()[0] or 0
    n_runs = total // run_bytes + 1
    ranges = n_runs // RUNS_PER_RANGE + LEAST_RANGES
    run = F.pmod(F.xxhash64("id"), F.lit(n_runs)).cast("int").alias("run")
    # All three passes over the texts read this one exchange.
    texts = documents.select(F.col(id_col).cast("long").alias("id"), data.alias("data")).select("*", run).groupBy("run")

    def name_grams(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        hashes, counts = np.unique(Texts(rows).anchors(length)[1], return_counts=True)
        return pd.DataFrame({"run": np.int32(key[0]), "gram": hashes.view(np.int64), "twice": counts > 1})

    grams = texts.applyInPandas(name_grams, "run int, gram long, twice boolean")
    same = Window.partitionBy("gram")  # one row for each run at most
    repeated = grams.withColumn("n", F.count(F.lit(1)).over(same)).where("n > 1 or twice").select("run", "gram")

    def sort_run(rows: pd.DataFrame, marks: pd.DataFrame) -> pd.DataFrame:
        found = sorted_run(Texts(rows), marks["gram"].to_numpy(np.int64).view(np.uint64), ranges, length) if len(marks) else ()
        return pd.DataFrame(list(found), columns=["range", "tails", "shared", "ids", "starts"])

    runs = texts.cogroup(repeated.groupBy("run")).applyInPandas(sort_run, RUN_SCHEMA)
    runs = runs.repartition(ranges, "range").sortWithinPartitions("range")
    spans = map_batches(runs, _merge_ranges(length), "id long, low long, high long")
    schema = "id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"
    return texts.cogroup(spans.select("*", run).groupBy("run")).applyInPandas(cut_spans, schema).withColumnRenamed("id", id_col)
