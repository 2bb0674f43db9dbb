"""Spelling variants against a comparison of all words with each other."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from playlake.llm import spelling


def _near(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(a == b[:i] + b[i + 1 :] for i in range(len(b)))


def _brute_force(texts: list[str | None]) -> dict[str, tuple]:
    counts = Counter()
    for text in texts:
        counts.update(re.sub("[A-Z]", lambda m: m.group().lower(), w) for w in re.findall("[A-Za-zÀ-ÿ]+", text or ""))
    words = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    near = {w: [x for x in words if _near(w, x)] for w in words}
    best = {w: min(near[w], key=lambda x: (-words[x], x)) for w in words if near[w]}
    form = {w: f for w, f in best.items() if words[f] >= 5 * words[w]}

    def last(word: str) -> str:
        return last(form[word]) if word in form else word

    return {w: (form.get(w), last(w), words[w], len(near[w]), words.get(form.get(w))) for w in words}


def _check(spark, texts):
    docs = spark.createDataFrame([(t, "x") for t in texts], "text string, word string")
    got = {r.word: tuple(r)[1:] for r in spelling.group_variants(docs).collect()}
    assert got == _brute_force(texts)
    return got


def test_variants_match_brute_force(spark):
    # Made-up words from few letters, so that many are one edit apart.
    draw = random.Random(5)
    words = ["".join(draw.choices("aeéÉz", k=draw.choice((6, 7, 8)))) for _ in range(300)]
    texts = [" ".join(draw.choices(words, weights=[1 / (i + 1) for i in range(300)], k=2000)) for _ in range(12)]
    chain = "abcdef " * 150 + "abcdeg " * 30 + "abcdgg " * 5
    got = _check(spark, [*texts, None, "", "1 2 3", "Letter-Letter letter×y " * 9, chain])
    assert got["abcdgg"][:2] == ("abcdeg", "abcdef")


def test_long_words_and_no_words(spark):
    # A made-up run of letters as long as a page.
    long = "abcdefgh" * 500
    got = _check(spark, [" ".join([long] * 30), " ".join([long[:-1]] * 5)])
    assert got[long[:-1]][0] == long
    assert _check(spark, [None, ""]) == {}


@pytest.mark.parametrize("most", [64, 1 << 20])
def test_filters_in_rounds_lose_nothing(spark, monkeypatch, most):
    monkeypatch.setattr(spelling, "MOST_BYTES", most)
    draw = random.Random(6)
    words = ["".join(draw.choices("abc", k=6)) for _ in range(150)]
    _check(spark, [" ".join(words * 5)])
