"""Likelihoods against a sum over every way to cut a word into pieces."""

from __future__ import annotations

import math
import os
from collections import Counter
from pathlib import Path

import numpy as np
import pytest

from playlake.llm import lattice


@pytest.fixture(scope="module")
def vocabulary() -> str:
    return str(Path(os.environ["TOKENIZER_DIR"]) / "piece_bpe_32k.model")


def _pieces(model: lattice.Lattice, text: bytes):
    """Each piece that begins ``text``: its length and log probability."""
    state = 0
    for at, byte in enumerate(text, 1):
        state = model.follow[state * 256 + byte]
        if not state:
            return
        if model.piece[state] >= 0:
            yield at, model.log_p[model.piece[state]]


def _all_segmentations(model: lattice.Lattice, text: bytes) -> float:
    return sum(math.exp(p) * _all_segmentations(model, text[n:]) for n, p in _pieces(model, text)) if text else 1.0


def test_scores_sum_over_all_segmentations(spark, vocabulary):
    texts = ["the Cat sat on the mat", "", None, "été zq9", "the", "the"]
    docs = spark.createDataFrame([(i, t, 5) for i, t in enumerate(texts)], "doc_id long, text string, score long")
    got = {r.doc_id: r for r in lattice.score_texts(docs, docs, vocabulary).collect()}
    words = [(t or "").replace("C", "c").encode().split() for t in texts]
    counts = Counter(w for text in words for w in text)
    fitted = lattice.fit(lattice.read_vocabulary(vocabulary), spark.createDataFrame([(bytearray(w), n) for w, n in counts.items()], "word binary, n long"), len(texts))
    total, kinds = sum(counts.values()) + len(texts), len(counts) + 1
    for i, text in enumerate(words):
        assert got[i].score == pytest.approx((sum(math.log(_all_segmentations(fitted, b" " + w)) for w in text) + fitted.end) / math.log(10))
        assert got[i].base_score == pytest.approx(sum(math.log10((c + 1) / (total + kinds + 1)) for c in [*(counts[w] for w in text), len(texts)]))
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(text) + 1, len(text) + 1, total)


def test_long_words_and_no_texts(spark, vocabulary):
    model = lattice.read_vocabulary(vocabulary)
    # A made-up word beyond the length that is scored with others, against the plain recursion.
    word = b" " + b"abcdefghij" * 200
    sums = np.full(len(word) + 1, -np.inf)
    sums[0] = 0
    for at in range(len(word)):
        for n, p in _pieces(model, word[at : at + 60]):
            sums[at + n] = np.logaddexp(sums[at + n], sums[at] + p)
    data = np.frombuffer(word[1:], np.uint8)
    assert lattice.word_likelihoods(model, data, np.array([0]), np.array([len(data)]))[0][0] == pytest.approx(sums[-1])
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert lattice.score_texts(empty, empty, vocabulary).count() == 0
