"""Byte-level BPE encoding and decoding with a finite-state transducer.

Merging byte pairs by rank gives each text one encoding, and every prefix of
that encoding is the encoding of the bytes it covers.  So a reader can keep,
for each place where a token may still begin, the last token before it, and
emit whatever all these places have in common.  The reader's state is then
only the token emitted last and the few bytes behind it: a transducer.  Its
states are worked out when a text first reaches them (lazy determinisation),
and the number of bytes it holds back is bounded by the vocabulary.

Decoding is a stream as well: an incremental UTF-8 state machine holds back a
character that is split between two tokens until its last byte arrives.
"""

from __future__ import annotations

import base64
import codecs
import gc
import hashlib
import os
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyho.llm.workers import map_arrow, map_batches, text_or_empty, text_slices

#: Splits a text into the pieces that are encoded one by one: English
#: contractions, letters, digits and other characters with at most one
#: leading space, and white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: States and pieces remembered by one worker before it starts anew.
MAX_STATES = 200_000
MAX_PIECES = 200_000
#: Longer pieces are encoded without being remembered.
MAX_PIECE_CHARS = 64
BYTES = [bytes((i,)) for i in range(256)]
#: Above every rank.
NEVER = 1 << 60
#: Text whose ids a worker holds at once.
SLICE_BYTES = 1 << 20
#: Tokens decoded at once.
DECODE_TOKENS = 65_536


def parse_ranks(data: bytes) -> dict[bytes, int]:
    """Token bytes to id, from lines of base64 token and id."""
    return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in data.splitlines() if line)}


class _State(dict):
    """What the transducer knows between two bytes.

    One entry for each place where a token may have begun: the bytes read
    since then, the token before that place (None at the start of a piece),
    and the packed ids settled on the way there but not yet emitted.  As a
    dictionary it holds, for each byte read from here so far, what that emits
    and the state that follows.
    """

    __slots__ = ("entries", "machine")

    def __init__(self, entries: tuple[tuple[bytes, bytes | None, bytes], ...], machine: BpeTransducer):
        self.entries, self.machine = entries, machine

    def __missing__(self, byte: int) -> tuple[bytes, _State]:
        result = self[byte] = self.machine.step(self, byte)
        return result


class BpeTransducer:
    """Encodes pieces of text by the merge ranks of a byte-level vocabulary."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.packed = {token: rank.to_bytes(4, "little") for token, rank in ranks.items()}
        self.openings = {token[:i] for token in ranks for i in range(1, len(token))}
        self._adjacent: dict[tuple[bytes | None, bytes], bool] = {}
        self._edges: dict[bytes, tuple[list, list] | None] = {}
        self.states: dict[tuple, _State] = {}
        self._reset()

    def _reset(self) -> None:
        for state in self.states.values():
            state.clear()  # states lead to each other, so dropping them alone would free nothing
        self.states.clear()
        self.start = _State(((b"", None, b""),), self)

    def merge(self, data: bytes, down_to: int = 1) -> list[bytes]:
        """Merge neighbours by rank, lowest and leftmost first; for short strings."""
        parts = [data[i : i + 1] for i in range(len(data))]
        while len(parts) > down_to:
            rank, at = min((self.ranks.get(a + b, NEVER), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank == NEVER:
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _ends(self, token: bytes) -> tuple[list, list] | None:
        """The parts that stand at a token's left and right end while it is merged.

        Each comes with its own rank and the rank at which it is merged into
        the next; None if merging never makes the token.
        """
        if token not in self._edges:
            ends: tuple[list, list] | None = ([(token, self.ranks[token], NEVER)], [(token, self.ranks[token], NEVER)])
            if len(token) > 1:
                parts = self.merge(token, 2)
                inner = [self._ends(part) if part in self.ranks else None for part in parts]
                if len(parts) > 2 or None in inner:
                    ends = None
                else:
                    until = self.ranks[token]
                    for side, part in enumerate(inner):
                        (own, rank, _), *deeper = part[side]
                        ends[side].extend([(own, rank, until), *deeper])
            self._edges[token] = ends
        return self._edges[token]

    def _may_follow(self, left: bytes | None, right: bytes) -> bool:
        """Whether the encoding of ``left + right`` is these two tokens.

        It is unless two parts that stand side by side at the seam merge
        before either is merged into its own token.
        """
        known = self._adjacent.get((left, right))
        if known is None:
            after = self._ends(right)
            known = after is not None
            if known and left is not None:
                for a, a_rank, a_until in self._ends(left)[1]:
                    for b, b_rank, b_until in after[0]:
                        rank = self.ranks.get(a + b, NEVER)
                        if rank < a_until and rank <= b_until and rank < NEVER and a_rank < b_until and b_rank < a_until:
                            known = False
            self._adjacent[left, right] = known
        return known

    def step(self, state: _State, byte: int) -> tuple[bytes, _State]:
        """Read one byte: the packed ids it settles and the state that follows."""
        entries = []
        for read, before, ids in state.entries:
            read += BYTES[byte]
            if read in self.openings:
                entries.append((read, before, ids))
            if read in self.packed and self._may_follow(before, read):
                entries.append((b"", read, ids + self.packed[read]))  # a token ends here, in one way at most
        settled = entries[0][2]
        if len(entries) > 1 and settled:
            low, high = min(e[2] for e in entries), max(e[2] for e in entries)
            same = 0
            while same < len(low) and low[same : same + 4] == high[same : same + 4]:
                same += 4
            settled = low[:same]
        key = tuple([(read, before, ids[len(settled) :]) for read, before, ids in entries])
        following = self.states.get(key)
        if following is None:
            following = self.states[key] = _State(key, self)
        return settled, following

    def encode(self, piece: bytes) -> bytes:
        """The ids of one piece as little-endian unsigned 32-bit numbers."""
        whole = self.packed.get(piece)
        if whole is not None:
            return whole
        if len(self.states) > MAX_STATES:
            self._reset()
        if len(self._adjacent) > MAX_STATES // 2:  # only new steps ask for these
            self._adjacent.clear()
        state, out = self.start, []
        for byte in piece[:-1]:
            ids, state = state[byte]
            if ids:
                out.append(ids)
        # After the last byte only the token that ends there matters.
        for read, before, ids in state.entries:
            read += piece[-1:]
            if read in self.packed and self._may_follow(before, read):
                out += (ids, self.packed[read])
                break
        return b"".join(out)


class _Pieces(dict):
    """Encoded pieces by their text, worked out when first asked for."""

    def __init__(self, transducer: BpeTransducer):
        super().__init__()
        self.transducer = transducer

    def __missing__(self, piece: str) -> bytes:
        ids = self.transducer.encode(piece.encode("utf-8"))
        if len(piece) <= MAX_PIECE_CHARS:
            self[piece] = ids
        return ids


class _Uneven(Exception):
    """A text has white space beside a space."""


class _Words(dict):
    """Encoded words, each with the space before it.

    Between two characters that are not white space, a single space always
    begins a piece.  So a word and its space can be encoded, and remembered,
    without the text around them.
    """

    def __init__(self, pieces: _Pieces, find):
        super().__init__()
        self.pieces, self.find = pieces, find

    def __missing__(self, word: str) -> bytes:
        if not word or word[0].isspace() or word[-1].isspace():
            raise _Uneven
        if word.isalpha():  # one piece, kept here alone
            ids = self.pieces.transducer.encode(b" " + word.encode("utf-8"))
        else:
            ids = b"".join(map(self.pieces.__getitem__, self.find(" " + word)))
        if len(word) <= MAX_PIECE_CHARS:
            self[word] = ids
        return ids


class Tokenizer:
    """Texts to token ids and back, without special tokens."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.pieces = _Pieces(BpeTransducer(ranks))
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.find = regex.compile(pattern).findall
        self.words = _Words(self.pieces, self.find)

    def encode(self, text: str) -> np.ndarray:
        for known in (self.pieces, self.words):
            if len(known) > MAX_PIECES:
                known.clear()
        first, space, rest = text.partition(" ")
        try:
            if not first or first[-1].isspace() or not space:
                raise _Uneven
            ids = [*map(self.pieces.__getitem__, self.find(first)), *map(self.words.__getitem__, rest.split(" "))]
        except _Uneven:
            ids = map(self.pieces.__getitem__, self.find(text))
        return np.frombuffer(b"".join(ids), "<u4")

    def decode_stream(self, ids: Iterable[np.ndarray]) -> Iterator[str]:
        """Text for each batch of ids as soon as its characters are complete.

        Bytes that are no UTF-8 come out as U+FFFD.
        """
        machine = codecs.getincrementaldecoder("utf-8")("replace")
        for batch in ids:
            yield machine.decode(b"".join(map(self.tokens.__getitem__, batch.tolist())))
        yield machine.decode(b"", final=True)


@lru_cache(maxsize=2)
def tokenizer(ranks_file: bytes, pattern: str = SPLIT_PATTERN) -> Tokenizer:
    """The tokenizer of a rank file's content, one for each worker."""
    # Its many small, lasting objects would make each garbage collection long.
    gc.set_threshold(200_000, 20, 50)
    return Tokenizer(parse_ranks(ranks_file), pattern)


def ranks_path(folder: str | None = None, name: str = "byte_bpe_multi_50k.tiktoken") -> str:
    """A rank file in ``folder``, by default the folder named by ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def encode_documents(
    documents: DataFrame, ranks_file: str | None = None, pattern: str = SPLIT_PATTERN,
    id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """``id_col, ids`` (array of int): the token ids of every row's whole text.

    A null text counts as empty and has no ids.  Other columns are ignored,
    repeated rows give repeated results.
    """
    with open(ranks_file or ranks_path(), "rb") as file:
        ranks = file.read()  # bounded by the vocabulary

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = tokenizer(ranks, pattern)
        for some in text_slices(batches, "text", SLICE_BYTES):
            ids = [own.encode(text).view("<i4") for text in some["text"].to_pylist()]
            ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
            yield pa.RecordBatch.from_arrays([some["id"], pa.ListArray.from_arrays(ends, np.concatenate(ids))], ["id", "ids"])

    rows = documents.select(F.col(id_col).cast("long").alias("id"), text_or_empty(text_col).alias("text"))
    return map_arrow(rows, encode, "id long, ids array<int>").withColumnRenamed("id", id_col)


def decode_documents(
    encoded: DataFrame, ranks_file: str | None = None, id_col: str = "doc_id", ids_col: str = "ids"
) -> DataFrame:
    """``id_col, text`` from token ids; null ids give the empty text."""
    with open(ranks_file or ranks_path(), "rb") as file:
        ranks = file.read()

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = tokenizer(ranks)
        for batch in batches:
            texts = ["".join(own.decode_stream(_slices(ids))) for ids in batch["ids"]]
            yield pd.DataFrame({"id": batch["id"], "text": texts})

    rows = encoded.select(F.col(id_col).alias("id"), F.coalesce(F.col(ids_col), F.array().cast("array<int>")).alias("ids"))
    return map_batches(rows, decode, "id long, text string").withColumnRenamed("id", id_col)


def _slices(ids: np.ndarray) -> Iterator[np.ndarray]:
    return (ids[i : i + DECODE_TOKENS] for i in range(0, len(ids), DECODE_TOKENS))


def round_trip(
    documents: DataFrame, ranks_file: str | None = None, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Encode every text, decode the ids, and return digests of both.

    Returns ``id_col, n_tokens, ids_sha256, decoded_sha256``: the ids hashed
    as little-endian unsigned 32-bit numbers, the decoded text as UTF-8.  The
    ids stay in the task that made them.
    """
    with open(ranks_file or ranks_path(), "rb") as file:
        ranks = file.read()

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = tokenizer(ranks)
        for batch in batches:
            rows = []
            for text in batch["text"]:
                ids = own.encode(text)
                decoded = hashlib.sha256()
                for part in own.decode_stream(_slices(ids)):
                    decoded.update(part.encode("utf-8"))
                rows.append((len(ids), hashlib.sha256(ids.tobytes()).hexdigest(), decoded.hexdigest()))
            out = pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])
            out.insert(0, "id", batch["id"].to_numpy())
            yield out

    rows = documents.select(F.col(id_col).alias("id"), text_or_empty(text_col).alias("text"))
    schema = "id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    return map_batches(rows, digest, schema).withColumnRenamed("id", id_col)
