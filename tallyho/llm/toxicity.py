"""Toxic texts found by a string-kernel classifier.

Two words are alike when they share subsequences of letters, also with gaps:
"idiot", "id-iot" and "iddiiot" have most of theirs in common.  A support
vector machine over this kernel is trained on labelled texts.  It sees a text by
its most suspicious word, and a word through its kernel values with a fixed
set of landmark words (Nystroem features).  Which word that is depends on the
machine, so fitting and choosing the words take turns; ordinary words keep the
machine from calling everything toxic.  Toxic texts that look clean throughout take no
part in a turn, as their labels may be wrong.

Words made only of single letters ("i d i o t") are read as one word.  A
model is one weight for each hashed subsequence, so its size is fixed.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyho.llm.workers import map_batches, text_or_empty

#: Letters in a subsequence, and the most places that it may span.
LENGTH = 4
SPAN = 7
#: Weight of each letter skipped.
DECAY = 0.6
#: Subsequences are hashed to so many weights.
TABLE_BITS = 20
#: Offsets of the letters of a subsequence from its first one, with their weight.
SHAPES = [((0, *rest), DECAY ** (rest[-1] - LENGTH + 1)) for rest in combinations(range(1, SPAN), LENGTH - 1)]
#: Labelled texts of each class that a model is fitted on at most.
MAX_LABELLED = 6000
#: Ordinary words that the machine is trained on besides the texts, about.
ORDINARY_WORDS = 15000
#: An ordinary word makes a text less than so many times likelier to be toxic.
MAX_RATIO = 10
#: How often the texts' most suspicious words are chosen anew.
ROUNDS = 3
LANDMARKS = 300
#: Words whose scores a worker remembers, and how many it scores at once.
MAX_WORDS, WORDS_AT_ONCE, TEXTS_AT_ONCE = 200_000, 2_000, 50
SPELLED_OUT = re.compile(r"(?<!\S)\w(?:\s\w){3,}(?!\S)")


def words_of(text: str) -> list[str]:
    """Lower-case words between white space, and runs of single letters as one word."""
    text = text.lower()
    return text.split() + ["".join(run.split()) for run in SPELLED_OUT.findall(text)]


def _letters() -> np.ndarray:
    """A code from 1 to 63 for every 16-bit character: a-z have their own, 0 starts a word."""
    codes = 27 + (np.arange(1 << 16) * 2654435761 >> 7) % 37
    codes[ord("a") : ord("z") + 1] = np.arange(1, 27)
    codes[ord("\n")] = 0
    return codes.astype(np.int64)


LETTERS = _letters()


def subsequences(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word number, hashed subsequence and weight of everything that the words contain.

    The weights of a word have length 1 when seen as a vector.
    """
    text = "".join(["\n" + w.ljust(LENGTH - 1) for w in words])
    codes = LETTERS[np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4") & 0xFFFF]
    word = np.cumsum(codes == 0) - 1
    where, keys, weights = [], [], []
    for shape, weight in SHAPES:
        size = len(codes) - shape[-1]
        if size <= 0:
            continue
        inside = np.flatnonzero(word[:size] == word[shape[-1] :])
        key = np.zeros(len(inside), np.int64)
        for step in shape:
            key = key * 64 + codes[inside + step]
        where.append(word[inside])
        keys.append((key * 0x9E3779B1 & 0xFFFFFFFF) >> (32 - TABLE_BITS))
        weights.append(np.full(len(inside), weight))
    if not where:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)
    where, keys, weights = map(np.concatenate, (where, keys, weights))
    norms = np.sqrt(np.bincount(where, weights**2, len(words)))
    return where, keys, weights / norms[where]


@dataclass
class ToxicityModel:
    """Weights of hashed subsequences, an offset, and the scale that makes scores probabilities."""

    weights: np.ndarray
    offset: float
    slope: float = 4.0
    shift: float = 0.0

    def margins(self, words: list[str]) -> np.ndarray:
        """Above 0 for words that look like those of toxic texts."""
        found = [np.empty(0)]
        for start in range(0, len(words), WORDS_AT_ONCE):
            some = words[start : start + WORDS_AT_ONCE]
            where, keys, weights = subsequences(some)
            found.append(np.bincount(where, weights * self.weights[keys], len(some)) + self.offset)
        return np.concatenate(found)

    def probability(self, margin: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * margin + self.shift, -30, 30)))


class _WordMargins(dict):
    """Margins of the words met so far."""

    def __init__(self, model: ToxicityModel):
        super().__init__()
        self.model = model

    def _known(self, texts: list[str]) -> Iterator[list[str]]:
        """The words of each text, once their margins are known."""
        for first in range(0, len(texts), TEXTS_AT_ONCE):
            if len(self) > MAX_WORDS:
                self.clear()
            words = [words_of(text) for text in texts[first : first + TEXTS_AT_ONCE]]
            fresh = list({w for own in words for w in own if w not in self})
            self.update(zip(fresh, self.model.margins(fresh).tolist()))
            yield from words

    def highest(self, texts: list[str]) -> list[float]:
        """The margin of each text's most suspicious word; the model's offset if it has none."""
        return [max(map(self.__getitem__, own), default=self.model.offset) for own in self._known(texts)]

    def most_suspicious(self, texts: list[str]) -> list[str | None]:
        """Each text's word with the highest margin, the first of several."""
        return [max(own, key=self.__getitem__, default=None) for own in self._known(texts)]


def _kernel(words: list[str], rows: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Kernel values of words with the landmarks; ``table[rows[key]]`` are the landmarks' weights for a key."""
    out = np.zeros((len(words), table.shape[1]))
    for start in range(0, len(words), 250):
        where, keys, weights = subsequences(words[start : start + 250])
        known = np.flatnonzero(rows[keys] >= 0)
        known = known[np.argsort(where[known], kind="stable")]
        if len(known):
            own, first = np.unique(where[known], return_index=True)
            out[start + own] = np.add.reduceat(table[rows[keys[known]]] * weights[known, None], first)
    return out


def _support_vector_machine(x: np.ndarray, y: np.ndarray, weight: np.ndarray, penalty: float) -> tuple[np.ndarray, float]:
    """Linear machine with squared hinge loss, solved by Newton steps on the margin's violators."""
    x = np.hstack([x, np.ones((len(x), 1))])
    ridge = np.full(x.shape[1], penalty)
    ridge[-1] = 1e-6
    w = np.zeros(x.shape[1])
    for _ in range(50):
        wrong = y * (x @ w) < 1
        near = x[wrong] * weight[wrong, None]
        new = np.linalg.solve(near.T @ x[wrong] + np.diag(ridge), near.T @ y[wrong])
        if np.allclose(new, w, atol=1e-8):
            break
        w = new
    return w[:-1], float(w[-1])


def train(toxic: dict[str, float], clean: dict[str, float], ordinary: list[str], landmarks: int = LANDMARKS) -> ToxicityModel:
    """Fit a model to the most suspicious words of toxic and of clean texts, with the number of texts each, and ordinary words."""
    if not toxic or not (clean or ordinary):
        return ToxicityModel(np.zeros(1 << TABLE_BITS), -1.0)
    positive, negative = (sorted(words, key=lambda word: (-words[word], word)) for words in (toxic, clean))
    chosen = positive[: landmarks // 2] + (ordinary or negative)[: landmarks // 2]
    where, keys, weights = subsequences(chosen)
    known, row = np.unique(keys, return_inverse=True)
    rows = np.full(1 << TABLE_BITS, -1)
    rows[known] = np.arange(len(known))
    table = np.zeros((len(known), len(chosen)))
    np.add.at(table, (row, where), weights)
    values, vectors = np.linalg.eigh(table.T @ table)
    large = values > 1e-6 * max(values.max(), 1e-12)
    root = vectors[:, large] / np.sqrt(values[large])  # inverse square root of the landmarks' kernel
    x = _kernel(positive + negative + ordinary, rows, table) @ root
    y = np.r_[np.ones(len(positive)), -np.ones(len(negative) + len(ordinary))]
    # Toxic texts weigh as much as all else, clean texts as much as ordinary words.
    parts = [np.array([toxic[word] for word in positive], float)]
    others = [part for part in (np.array([clean[word] for word in negative], float), np.ones(len(ordinary))) if len(part)]
    share = np.concatenate([part / part.sum() for part in parts] + [part / part.sum() / len(others) for part in others])
    w, offset = _support_vector_machine(x, y, share * len(y) / 2, penalty=1.0)
    out = np.zeros(1 << TABLE_BITS)
    out[known] = table @ (root @ w)
    return ToxicityModel(out, offset)


def _calibrate(model: ToxicityModel, margin: np.ndarray, toxic: np.ndarray, weight: np.ndarray) -> None:
    """Fit the logistic curve from margins to probabilities (Platt scaling); ``weight`` is how many texts a row stands for."""
    n1, n0 = (weight * toxic).sum(), (weight * (1 - toxic)).sum()
    if not n1 or not n0:
        return
    target = np.where(toxic == 1, (n1 + 1) / (n1 + 2), 1 / (n0 + 2))
    x = np.c_[margin, np.ones(len(margin))]
    w = np.array([model.slope, model.shift])

    def loss(w: np.ndarray) -> float:
        return (weight * (np.logaddexp(0, x @ w) - target * (x @ w))).sum() + 5e-4 * (w @ w)

    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        curved = weight * (p * (1 - p) + 1e-9)
        step = np.linalg.solve((x * curved[:, None]).T @ x + 1e-3 * np.eye(2), x.T @ (weight * (p - target)) + 1e-3 * w)
        if np.abs(step).max() < 1e-6:
            break
        # A full step can overshoot and swing between two points for ever.
        while loss(w - step) > loss(w) and np.abs(step).max() > 1e-9:
            step = step / 2
        w = w - step
    if w[0] > 0:
        model.slope, model.shift = map(float, w)


def _suspicious_words(texts: DataFrame, model: ToxicityModel) -> list[dict[str, float]]:
    """For clean ``texts``, and for toxic ones that look it, their most suspicious words and how many texts have each."""

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = _WordMargins(model)
        for batch in batches:
            found = pd.DataFrame({"toxic": batch["toxic"], "word": known.most_suspicious(batch["text"].tolist())}).dropna()
            margin = model.margins(found["word"].tolist())
            yield found[(found["toxic"] == 0) | (margin > 0)]

    words = map_batches(texts.select("toxic", "text"), find, "toxic int, word string")
    rows = words.groupBy("toxic", "word").count().collect()  # no more than labelled texts
    return [{row["word"]: row["count"] for row in rows if row["toxic"] == kind} for kind in (0, 1)]


def _some_rows(rows: DataFrame, key: str, n: int, most: int) -> DataFrame:
    """About ``most`` of ``n`` rows, or all if they are fewer: those whose key has a small hash."""
    # Rows are chosen where they are, so no task sends on more than its share.
    return rows.where(F.pmod(F.xxhash64(key), F.lit(1 << 40)) < int((1 << 40) * min(1.0, most / max(n, 1))))


def text_margins(rows: DataFrame, model: ToxicityModel, schema: str) -> DataFrame:
    """``rows`` with the column ``text`` replaced by ``margin``; ``schema`` names the result."""

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = _WordMargins(model)
        for batch in batches:
            batch["margin"] = known.highest(batch.pop("text").tolist())
            yield batch

    return map_batches(rows, score, schema)


def fit(
    documents: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    label_col: str = "toxic", max_labelled: int = MAX_LABELLED,
) -> ToxicityModel:
    """Train on about ``max_labelled`` labelled texts of each class, chosen by a hash of their ids.

    Probabilities follow the share of toxic texts among all labels, not the
    sample's.  Rows without a label are left out.  Without toxic or without
    clean texts the model finds nothing toxic.
    """
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("toxic"))
    known = known.where(F.col("toxic").isin(0, 1))
    sizes = {row["toxic"]: row["count"] for row in known.groupBy("toxic").count().collect()}
    sample = _some_rows(known.where(F.col("toxic") == 1), "id", sizes.get(1, 0), max_labelled).unionByName(
        _some_rows(known.where(F.col("toxic") == 0), "id", sizes.get(0, 0), max_labelled)
    )
    stands_for = {row["toxic"]: sizes[row["toxic"]] / row["count"] for row in sample.groupBy("toxic").count().collect()}
    # The sample has a fixed bound, so sending it to every task is safe.
    texts = documents.select(F.col(id_col).alias("id"), text_or_empty(text_col).alias("text")).join(
        F.broadcast(sample), "id"
    )
    texts = texts.withColumn("words", F.array_distinct(F.split(F.lower(F.trim("text")), r"\s+")))
    # Near-copies mostly share the words with the smallest hashes.  Counting such
    # families instead of texts keeps words out that only copies of one text have.
    smallest = [F.array_min(F.transform("words", lambda word: F.xxhash64(word, F.lit(seed)))) for seed in (1, 2)]
    texts = texts.withColumn("family", F.xxhash64(*smallest)).persist()
    words = texts.select("id", "toxic", "family", F.explode("words").alias("word")).where(F.col("word") != "")
    counts = words.groupBy("word").agg(
        F.count_distinct(F.when(F.col("toxic") == 1, F.col("family"))).alias("n_toxic"),
        F.sum(1 - F.col("toxic")).alias("n_clean"),
    ).persist()
    try:
        share = texts.agg(F.avg("toxic")).first()[0] or 0.0
        share = min(max(share, 1e-6), 0.99)
        # How unlikely the toxic texts among a word's texts are by chance (Chernoff
        # bound), and the odds that they give, smoothed towards the usual ones.
        both = F.col("n_toxic") + F.col("n_clean")
        surprise = F.col("n_toxic") * F.ln(F.col("n_toxic") / both / share) + F.when(
            F.col("n_clean") > 0, F.col("n_clean") * F.ln(F.col("n_clean") / both / (1 - share))
        ).otherwise(0.0)
        ratio = (F.col("n_toxic") + share) / (F.col("n_clean") + 1 - share) * (1 - share) / share
        ordinary = counts.where((F.col("n_clean") > 0) & (ratio < MAX_RATIO)).select("word")
        ordinary = _some_rows(ordinary, "word", ordinary.count(), ORDINARY_WORDS).orderBy(F.xxhash64("word"), "word")
        ordinary = [row.word for row in ordinary.collect()]
        # To begin with, a toxic text's most suspicious word is the one whose counts are least likely by chance.
        by_chance = float(np.log(10 * max(counts.count(), 1)))
        rated = counts.where((F.col("n_toxic") > 0) & (ratio >= MAX_RATIO) & (surprise > by_chance)).select("word", surprise.alias("surprise"))
        first = words.where(F.col("toxic") == 1).join(rated, "word").groupBy("id").agg(
            F.max(F.struct("surprise", "word"))["word"].alias("word")
        )
        toxic = {row["word"]: row["count"] for row in first.groupBy("word").count().collect()}
        model = train(toxic, {}, ordinary)
        clean: dict[str, float] = {}
        for _ in range(ROUNDS if toxic else 0):
            new, found = _suspicious_words(texts, model)
            toxic = found or toxic
            # What looked toxic in clean texts before still counts, or it would come back.
            clean = {word: clean.get(word, 0) + new.get(word, 0) for word in clean.keys() | new.keys()}
            model = train(toxic, clean, ordinary)
        seen = text_margins(texts.select("toxic", "text"), model, "toxic int, margin double").toPandas()
    finally:
        counts.unpersist()
        texts.unpersist()
    _calibrate(model, seen["margin"].to_numpy(float), seen["toxic"].to_numpy(float), seen["toxic"].map(stands_for).to_numpy(float))
    return model


def toxicity_scores(documents: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, score`` for every row: the probability that its text is toxic.

    A null text counts as empty; a text without words gets the score of an
    ordinary word.  Repeated rows get repeated results, other columns are
    ignored.
    """
    rows = documents.select(F.col(id_col).alias("id"), text_or_empty(text_col).alias("text"))
    scored = text_margins(rows, model, "id long, margin double")
    curve = 1 / (1 + F.exp(-(F.col("margin") * model.slope + model.shift)))
    return scored.select(F.col("id").alias(id_col), curve.alias("score"))
