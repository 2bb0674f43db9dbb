"""Quality rules from distributions: how far a text's characters and common words lie from its language.

References are the histograms of character classes and of common words of each
language over the whole corpus.  A document is dropped when its own histogram is
far from the reference by Jensen-Shannon distance.  A short text strays by chance,
so the limits widen with the distance that sampling alone would give, and texts
below a minimum length are not compared at all.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlake.llm.storage import stored
from playlake.llm.words import SPACE, Words, add_up, blocks, hash_ranges, row_sums, runs

CLASSES = ["lower", "upper", "letter without case", "digit", "space", "sentence mark", "symbol"]
SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
#: Summed counts are handed on when a task holds this many keys.
KEYS_HELD = 2_000_000


def _class_table() -> np.ndarray:
    """Character class by code point, from Unicode's categories; of ASCII's punctuation only some are sentence marks."""
    by_category = {"Ll": "lower", "Lu": "upper", "Lt": "upper", "L": "letter without case", "M": "letter without case", "N": "digit", "Z": "space", "P": "sentence mark"}
    number = {category: CLASSES.index(name) for category, name in by_category.items()}
    symbol = CLASSES.index("symbol")
    table = np.fromiter((number.get(c, number.get(c[0], symbol)) for c in map(unicodedata.category, map(chr, range(sys.maxunicode + 1)))), np.uint8)
    table[[i for i in range(128) if unicodedata.category(chr(i))[0] == "P" and chr(i) not in ".,;:'\"?()-"]] = symbol
    table[:128][SPACE[:128]] = CLASSES.index("space")
    return table


CLASS_OF = _class_table()


@dataclass
class References:
    """By language: shares of the character classes, and the hashes (in order) and shares of the common words."""

    classes: dict[str, np.ndarray]
    words: dict[str, tuple[np.ndarray, np.ndarray]]


def class_counts(words: Words) -> np.ndarray:
    """Characters of each class in each row."""
    data = words.data[: words.offsets[-1]]
    kind = CLASS_OF[:256][data]
    kind[data >= 128] = len(CLASSES)  # bytes within a character count for none; its first byte does below
    lead = np.flatnonzero(data >= 0xC0)
    byte = [words.data[lead + k].astype(np.int64) & 63 for k in range(4)]
    two, three = data[lead] < 0xE0, data[lead] < 0xF0
    point = np.where(two, (byte[0] & 31) << 6 | byte[1], np.where(three, (byte[0] & 15) << 12 | byte[1] << 6 | byte[2], (byte[0] & 7) << 18 | byte[1] << 12 | byte[2] << 6 | byte[3]))
    kind[lead] = CLASS_OF[point]
    return np.stack([row_sums((kind == k).view(np.int8), words.offsets) for k in range(len(CLASSES))], 1)


def learn_references(docs: DataFrame, text: str = "text", lang: str = "lang", common_share: float = 0.002) -> References:
    """Histograms of every language in ``lang``, over all rows with a text and a language.

    A common word makes up at least ``common_share`` of its language's words, so a
    language has at most 1 / common_share of them.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, list[tuple[np.ndarray, np.ndarray]]] = {}
        classes: dict[str, np.ndarray] = {}

        def out(name: str, kind: int, keys: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([name] * len(keys), pa.string()), pa.array(np.full(len(keys), kind), pa.int32()), pa.array(keys.view(np.int64)), pa.array(counts.astype(np.int64))], ["lang", "kind", "item", "n"])

        for block in blocks(batches):
            names = np.array(block.column("lang").to_pylist(), object)
            words = Words.of(block.column("text"), lower=True)
            cased = class_counts(Words.of(block.column("text")))
            hashes = words.hashes()
            for name in set(names):
                rows = names == name
                chosen = hashes[rows[words.row]]
                classes[name] = classes.get(name, 0) + np.append(cased[rows].sum(0), len(chosen))
                parts = held.setdefault(name, [])
                parts.append(add_up(chosen, np.ones(len(chosen), np.int64)))
                if sum(len(keys) for keys, _ in parts) > KEYS_HELD:
                    yield out(name, 1, *add_up(*map(np.concatenate, zip(*parts, strict=True))))
                    parts.clear()
        for name, parts in held.items():
            if parts:
                yield out(name, 1, *add_up(*map(np.concatenate, zip(*parts, strict=True))))
            yield out(name, 0, np.arange(len(CLASSES) + 1), classes[name])

    rows = docs.where(F.col(text).isNotNull() & F.col(lang).isNotNull()).select(F.col(text).alias("text"), F.col(lang).cast("string").alias("lang"))
    counts = stored(rows.mapInArrow(count, "lang string, kind int, item long, n long").groupBy("lang", "kind", "item").agg(F.sum("n").alias("n")), "language-counts")
    classes: dict[str, np.ndarray] = {}
    for r in counts.where("kind = 0").collect():
        classes.setdefault(r.lang, np.zeros(len(CLASSES) + 1))[r["item"]] = r.n
    words = {}
    for name, total in classes.items():
        top = counts.where((F.col("kind") == 1) & (F.col("lang") == name) & (F.col("n") >= common_share * max(total[-1], 1))).toArrow()
        keys, n = top["item"].to_numpy().view(np.uint64), top["n"].to_numpy()
        order = np.argsort(keys)
        words[name] = keys[order], n[order] / max(total[-1], 1)
    return References({name: total[:-1] / max(total[:-1].sum(), 1) for name, total in classes.items()}, words)


def distance(counts: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance (base 2, 0 to 1) of each row of counts from a distribution; 1 for a row without counts."""
    total = counts.sum(1, keepdims=True)
    p = counts / np.maximum(total, 1)
    middle = (p + reference) / 2
    with np.errstate(divide="ignore", invalid="ignore"):
        apart = np.where(p > 0, p * np.log2(p / middle), 0).sum(1) + np.where(reference > 0, reference * np.log2(reference / middle), 0).sum(1)
    return np.where(total[:, 0] > 0, np.sqrt(np.clip(apart / 2, 0, 1)), 1.0)


def by_chance(bins: int, count: np.ndarray) -> np.ndarray:
    """About the distance that a sample of ``count`` items has from its own source with ``bins`` bins."""
    return np.sqrt(np.maximum(bins - 1, 1) / (8 * np.log(2) * np.maximum(count, 1)))


def repeated_words(words: Words, hashes: np.ndarray, size: int = 5) -> np.ndarray:
    """Words of each row inside a run of ``size`` words that the row holds twice or more."""
    at, run = runs(hashes, words.row, size)
    run = run ^ (words.row[at].astype(np.uint64) * np.uint64(0xBF58476D1CE4E5B9))
    order = np.argsort(run, kind="stable")
    same = run[order][1:] == run[order][:-1]
    twice = np.zeros(len(run), bool)
    twice[order[1:][same]] = twice[order[:-1][same]] = True
    depth = np.bincount(at[twice], minlength=len(words) + 1) - np.bincount(at[twice] + size, minlength=len(words) + 1)
    return row_sums((np.cumsum(depth[:-1]) > 0).view(np.int8), words.first)


def repeated_lines(block: pa.RecordBatch) -> np.ndarray:
    """Lines of each row that hold a word and equal an earlier line of the row."""
    data = Words.of(block.column("text"))
    size = data.offsets[-1]
    breaks = np.flatnonzero(data.data[:size] == 10)
    start = np.sort(np.concatenate((data.offsets[:-1], breaks + 1)), kind="stable")
    row = np.searchsorted(data.offsets, start, "right") - 1
    end = np.sort(np.concatenate((data.offsets[1:], breaks)), kind="stable")
    filled = np.searchsorted(data.start, end) > np.searchsorted(data.start, start)
    start, end, row = start[filled], end[filled], row[filled]
    line = hash_ranges(data.data, start, end) ^ (row.astype(np.uint64) * np.uint64(0xBF58476D1CE4E5B9))
    _, first = np.unique(line, return_index=True)
    again = np.ones(len(line), bool)
    again[first] = False
    return np.bincount(row[again], minlength=block.num_rows)


def score_quality(
    docs: DataFrame,
    references: References,
    key: str = "doc_id",
    text: str = "text",
    lang: str = "lang",
    most_class_distance: float = 0.15,
    most_word_distance: float = 0.30,
    least_chars: int = 150,
    least_words: int = 30,
    chance: float = 0.5,
) -> DataFrame:
    """Counts, rule results and distances of each document.

    A document is compared with its own language, or with the nearest one if its
    language is null or has no reference.  Null and empty texts have no words and
    fail the base rules.  Distances are null for texts shorter than the guards, and
    without any reference; such texts are kept unless a base rule fails.  ``chance``
    times the distance expected of a sample of the text's length is added to the limits.
    """
    names = sorted(references.classes)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            column = block.column("text")
            words, lower = Words.of(column), Words.of(column, lower=True)
            data = words.data[: words.offsets[-1]]
            n_words, classes = words.counts(), class_counts(words)
            chars = classes.sum(1)
            word_chars = row_sums((~SPACE[data] & ((data & 0xC0) != 0x80)).view(np.int8), words.offsets)
            hashes = lower.hashes()
            by_class, by_word = np.full((block.num_rows, len(names)), 9.0), np.full((block.num_rows, len(names)), 9.0)
            slack = np.zeros((block.num_rows, len(names)))
            given = np.array(block.column("lang").to_pylist(), object)
            for k, name in enumerate(names):
                rows = np.flatnonzero((given == name) | ~np.isin(given.astype(str), names))
                common, share = references.words[name]
                reference = np.append(share, max(0.0, 1 - share.sum()))
                at = np.searchsorted(common, hashes) if len(common) else np.zeros(len(hashes), np.int64)
                if len(common):
                    at = np.where(common[np.minimum(at, len(common) - 1)] == hashes, at, len(common))
                held = np.bincount(words.row * len(reference) + at, minlength=block.num_rows * len(reference)).reshape(block.num_rows, -1)
                by_class[rows, k] = distance(classes[rows], references.classes[name])
                by_word[rows, k] = distance(held[rows], reference)
                slack[:, k] = by_chance(len(reference), n_words)
            nearest = by_class.argmin(1) if names else np.zeros(block.num_rows, np.int64)
            pick = (np.arange(block.num_rows), nearest)
            long_enough = (chars >= least_chars) & (n_words >= least_words) & bool(names)
            class_distance, word_distance = (by_class[pick], by_word[pick]) if names else (np.zeros(block.num_rows),) * 2
            far = long_enough & ((class_distance > most_class_distance + chance * by_chance(len(CLASSES), chars)) | (word_distance > most_word_distance + chance * (slack[pick] if names else 0)))
            repeats = repeated_words(words, words.hashes())
            failed = (n_words < 10) | (100 * repeats > 20 * n_words)
            counts = [n_words, word_chars, row_sums(SYMBOLS[data].view(np.int8), words.offsets), repeated_lines(block), repeats]
            yield pa.RecordBatch.from_arrays(
                [block.column("key"), *(pa.array(np.asarray(x, np.int64)) for x in counts), pa.array(failed), pa.array(~failed & ~far), *(pc.if_else(pa.array(long_enough), pa.array(x), None) for x in (class_distance, word_distance))],
                ["key", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "class_distance", "word_distance"],
            )

    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"), F.col(lang).cast("string").alias("lang"))
    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(
        score, f"key {kind}, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, kept boolean, class_distance double, word_distance double"
    ).withColumnRenamed("key", key)
