"""What Python workers hold at once does not grow with their share of the texts."""

import gc
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyho.llm import bpe, ngram_scores, toxicity


def test_forgotten_tokenizer_states_are_freed_at_once():
    machine = bpe.BpeTransducer({bytes((i,)): i for i in range(256)} | {b"ab": 256, b"abc": 257})

    def states() -> int:
        return sum(type(o) is bpe._State and o.machine is machine for o in gc.get_objects())

    gc.disable()
    try:
        machine.encode(b"abab cabcab")
        assert states() > 2
        machine._reset()
        assert states() == 1
    finally:
        gc.enable()


def test_margins_look_at_few_words_at_once(monkeypatch):
    model = toxicity.ToxicityModel(np.random.default_rng(1).normal(size=1 << toxicity.TABLE_BITS), 0.1)
    words = [f"word{i}" for i in range(10)]
    whole, sizes = model.margins(words), []
    monkeypatch.setattr(toxicity, "WORDS_AT_ONCE", 3)
    monkeypatch.setattr(toxicity, "subsequences", lambda some, real=toxicity.subsequences: sizes.append(len(some)) or real(some))
    assert model.margins(words).tolist() == whole.tolist() and max(sizes) == 3


def test_likelihoods_look_at_little_text_at_once(monkeypatch):
    sizes = []
    real = ngram_scores.tokens_of
    monkeypatch.setattr(ngram_scores, "tokens_of", lambda texts: sizes.append(pc.sum(pc.binary_length(texts)).as_py()) or real(texts))
    known = SimpleNamespace(value=(np.empty(0, np.uint64), np.empty(0, np.int64)))
    nothing = SimpleNamespace(value=ngram_scores.CountFilter(1, np.zeros(ngram_scores.SLICE_BITS // 8, np.uint8)))
    batch = pa.RecordBatch.from_pydict({"id": list(range(40)), "text": ["word " * 40_000] * 40})
    list(ngram_scores._scorer(known, nothing, 1.0, 0, ngram_scores.CELLS)([batch]))
    assert sum(sizes) == 8_000_000 and max(sizes) <= 2 << 20
