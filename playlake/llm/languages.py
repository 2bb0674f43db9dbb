"""Language identification: letter scripts, per-word scores and Viterbi labelling of mixed text.

Training counts three-byte sequences and letter scripts per language over all
given documents.  A word can only take languages that use one of its scripts; each remaining
language scores the word by its sequences, and the best path through a text's
words, paying a penalty at each change of language, labels spans of one language.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlake.llm.words import Words, blocks

FEATURE_BITS = 16
#: Script names with the first and last code point of their letters.
SCRIPTS = [
    ("latin", 0x00C0, 0x024F), ("greek", 0x0370, 0x03FF), ("cyrillic", 0x0400, 0x052F), ("armenian", 0x0530, 0x058F),
    ("hebrew", 0x0590, 0x05FF), ("arabic", 0x0600, 0x077F), ("devanagari", 0x0900, 0x097F), ("bengali", 0x0980, 0x09FF),
    ("tamil", 0x0B80, 0x0BFF), ("thai", 0x0E00, 0x0E7F), ("georgian", 0x1080, 0x10FF), ("kana", 0x3040, 0x30FF),
    ("han", 0x3400, 0x9FFF), ("hangul", 0xAC00, 0xD7BF),
]
#: A script belongs to a language if it has this share of the language's letters.
SCRIPT_SHARE = 0.01
#: Bytes of text labelled and learned from at once; each takes some 50 bytes of working memory.
LABEL_BYTES = 2 << 20
LEARN_BYTES = 1 << 19
SPAN = "struct<first_word:int,end_word:int,lang:string>"


def _script_table() -> np.ndarray:
    """Script bit by the first two UTF-8 bytes of a character, which fix its code point to within 64."""
    table = np.zeros(1 << 16, np.int32)
    for letter in [*range(65, 91), *range(97, 123)]:
        table[letter << 8 : (letter + 1) << 8] = 1
    for bit, (_, low, high) in enumerate(SCRIPTS):
        for point in range(low, high + 1, 64):
            lead = chr(point).encode()
            if len(lead) == 2:
                table[lead[0] << 8 : (lead[0] + 1) << 8] |= 1 << bit
            else:
                table[lead[0] << 8 | lead[1]] |= 1 << bit
    return table


SCRIPT_OF = _script_table()


def _features(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """For each byte, the number of the three-byte sequence that it ends and its letter's script bit."""
    data = words.data[:-7].astype(np.uint32)
    before = np.concatenate((np.full(2, 32, np.uint32), data[:-1]))
    code = before[:-2] << 16 | before[1:-1] << 8 | data[:-1]
    return ((code * np.uint32(0x9E3779B1)) >> np.uint32(32 - FEATURE_BITS)).astype(np.int64), SCRIPT_OF[data[:-1] << 8 | data[1:]]


@dataclass
class LanguageModel:
    """languages: sorted names; weights: log-likelihood by language and sequence; scripts: bits that each language uses."""

    languages: list[str]
    weights: np.ndarray
    scripts: np.ndarray


def train_languages(docs: DataFrame, text: str = "text", lang: str = "lang") -> LanguageModel:
    """Count sequences and scripts per language over all rows with a text and a language.

    The counts brought together are one number for each language and sequence at most,
    whatever the number of documents.  Rows with a null text or language teach nothing;
    without any other row the model knows no language.
    """
    size = 1 << FEATURE_BITS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[str, np.ndarray] = {}
        for block in blocks(batches, most=LEARN_BYTES):
            names = np.array(block.column("lang").to_pylist(), object)
            words = Words.of(block.column("text"), lower=True)
            feature, script = _features(words)
            for name in set(names):
                total = seen.setdefault(name, np.zeros(size + len(SCRIPTS), np.int64))
                inside = np.repeat(names == name, np.diff(words.offsets))
                total[:size] += np.bincount(feature[inside], minlength=size)
                bits = np.bincount(script[inside], minlength=1 << len(SCRIPTS))
                total[size:] += [bits[(np.arange(len(bits)) >> k & 1) == 1].sum() for k in range(len(SCRIPTS))]
        for name, total in seen.items():
            at = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(at), pa.string()), pa.array(at, pa.int32()), pa.array(total[at])], ["lang", "feature", "n"])

    rows = docs.where(F.col(text).isNotNull() & F.col(lang).isNotNull()).select(F.col(text).alias("text"), F.col(lang).cast("string").alias("lang"))
    counts = rows.mapInArrow(count, "lang string, feature int, n long").groupBy("lang", "feature").agg(F.sum("n").alias("n")).toArrow()
    names = counts["lang"].to_numpy()
    languages = sorted(set(names))
    table = np.zeros((len(languages), size + len(SCRIPTS)))
    table[np.searchsorted(languages, names) if len(names) else [], counts["feature"].to_numpy()] = counts["n"].to_numpy()
    seen, letters = table[:, :size], table[:, size:]
    weights = np.log((seen + 0.5) / (seen.sum(1, keepdims=True) + 0.5 * size)).astype(np.float32)
    used = letters >= SCRIPT_SHARE * np.maximum(letters.sum(1, keepdims=True), 1)
    return LanguageModel(languages, weights, (used * (1 << np.arange(len(SCRIPTS)))).sum(1))


def best_path(scores: np.ndarray, first: np.ndarray, penalty: float) -> np.ndarray:
    """The state of each word on its row's best path: highest sum of scores less ``penalty`` for each change.

    Row i has the words first[i]:first[i + 1].  All rows advance together, one word at
    a time, the longest first, so that rows that have ended fall off the end.
    """
    length = np.diff(first)
    order = np.argsort(-length, kind="stable")
    begin, length = first[:-1][order], length[order]
    longest = int(length[0]) if len(length) else 0
    active = np.searchsorted(-length, -np.arange(longest), "left")
    label = np.zeros(len(scores), np.int16)
    came = np.zeros(scores.shape, np.int16)
    states = np.arange(scores.shape[1], dtype=np.int16)
    value = np.zeros((len(length), scores.shape[1]), np.float32)
    for t in range(longest):
        n = active[t]
        at = begin[:n] + t
        now = value[:n]
        if t:
            best = now.argmax(1)
            jump = now[np.arange(n), best][:, None] - penalty
            came[at] = np.where(jump > now, best[:, None], states)
            np.maximum(now, jump, out=now)
            now -= now.max(1, keepdims=True)
        now += scores[at]
    state = value.argmax(1)
    for t in range(longest - 1, -1, -1):
        n = active[t]
        at = begin[:n] + t
        label[at] = state[:n]
        state[:n] = came[at, state[:n]] if t else state[:n]
    return label


def _labeller(model: LanguageModel, penalty: float) -> Callable[[pa.Array], tuple[np.ndarray, np.ndarray, list]]:
    """A function from a text column to each row's language, its share of the letters and its spans."""
    languages, weights, scripts = np.array([*model.languages, "und"]), model.weights, model.scripts

    def judge(column: pa.Array) -> tuple[np.ndarray, np.ndarray, list]:
        words = Words.of(column, lower=True)
        rows, known = len(column), len(languages) - 1
        feature, script = _features(words)
        ascii_letters = np.concatenate(([0], np.cumsum((words.data[:-8] >= 97) & (words.data[:-8] <= 122))))[words.offsets]
        lettered = np.diff(ascii_letters) > 0
        for i in np.flatnonzero(~lettered & (np.diff(words.offsets) > 0)):
            lettered[i] = any(x.isalpha() for x in column[i].as_py())
        share, best, spans = np.zeros(rows), np.full(rows, known), [[] for _ in range(rows)]
        if len(words) and known:
            letters = np.concatenate(([0], np.cumsum(script > 0)))
            letters = letters[words.end] - letters[words.start]
            # a text in scripts that the table lacks is judged by the bytes of its words
            unlisted = np.bincount(words.row, letters, rows)[words.row] == 0
            letters = np.where(unlisted, words.end - words.start, letters)
            used = np.bitwise_or.reduceat(script, words.start)
            scores = np.empty((len(words), known), np.float32)
            for k in range(known):
                total = np.concatenate(([0.0], np.cumsum(weights[k][feature], dtype=np.float64)))
                scores[:, k] = total[words.end] - total[words.start]
            fits = (used[:, None] & scripts[None, :]) != 0
            scores -= np.where(fits | ~fits.any(1, keepdims=True), 0, 1000).astype(np.float32)
            scores[letters == 0] = 0
            path = best_path(scores, words.first, penalty)
            held = np.bincount(words.row * known + path, letters, rows * known).reshape(rows, known)
            share = held.max(1) / np.maximum(held.sum(1), 1)
            best = np.where(lettered, held.argmax(1), known)
            change = np.flatnonzero(np.concatenate(([True], (path[1:] != path[:-1]) | (words.row[1:] != words.row[:-1]))))
            for a, b in zip(change, [*change[1:], len(words)], strict=True):
                i = words.row[a]
                if lettered[i]:
                    spans[i].append({"first_word": a - words.first[i], "end_word": b - words.first[i], "lang": languages[path[a]]})
        return languages[best], np.where(lettered & (best < known), share, 0.0), spans

    return judge


def label_languages(docs: DataFrame, model: LanguageModel, key: str = "doc_id", text: str = "text", penalty: float = 12.0) -> DataFrame:
    """The language of each document and its spans of one language.

    Returns ``key``, lang_pred, score and spans.  lang_pred is the language with most
    letters along the best path and score its share of the letters; spans gives
    ranges of words.  A null text, one without letters, and any text under a model without
    languages get ``und``, 0 and no spans.  Repeated rows are labelled alike.
    """
    judge = _labeller(model, penalty)

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, most=LABEL_BYTES):
            best, share, spans = judge(block.column("text"))
            kind = pa.list_(pa.struct([("first_word", pa.int32()), ("end_word", pa.int32()), ("lang", pa.string())]))
            yield pa.RecordBatch.from_arrays([block.column("key"), pa.array(best), pa.array(share), pa.array(spans, kind)], ["key", "lang_pred", "score", "spans"])

    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(label, f"key {kind}, lang_pred string, score double, spans array<{SPAN}>").withColumnRenamed("key", key)


def in_known_language(docs: DataFrame, model: LanguageModel, text: str = "text", penalty: float = 12.0) -> DataFrame:
    """The rows of ``docs`` that :func:`label_languages` gives a language, with all their columns, in one pass."""
    judge = _labeller(model, penalty)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, text, LABEL_BYTES):
            yield block.filter(pa.array(judge(block.column(text))[0] != "und"))

    return docs.mapInArrow(keep, docs.schema)
