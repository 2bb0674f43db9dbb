"""Spelling variants: words one edit apart, each rare one led to the frequent one it stands for.

Every word's deletions and replacements are probed against Bloom filters of the vocabulary, one for each word length.
Insertions need no probe, as they are another word's deletions.  Only edits that a filter knows leave the task; a join with
the vocabulary removes the false ones.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlake.llm.storage import stored
from playlake.llm.words import ODD, Words, blocks, mix, text_bytes

#: Bytes of filter for each word, and of all filters that are broadcast at a time.  A larger vocabulary takes several rounds.
WORD_BYTES, MOST_BYTES = 2, 16 << 20
#: Words of this length or more share a filter.
LONGEST = 64
#: The letters a word can have.
LETTERS = np.array([*range(ord("a"), ord("z") + 1), *range(0xC0, 0x100)], np.uint32)
VALUES = mix(np.arange(1, 0x101, dtype=np.uint64) * ODD)
#: Words probed at a time.
TOGETHER = 1 << 14


def letter_runs(column: pa.Array) -> Words:
    """Each row's runs of the letters A-Z, a-z and U+00C0 to U+00FF, with A-Z in lower case."""
    data, offsets = text_bytes(column, lower=True)
    text = data[: offsets[-1]]
    lead = text == 0xC3  # of the two bytes of U+00C0 to U+00FF
    letter = ((text - np.uint8(ord("a"))) < 26) | lead
    letter[1:] |= lead[:-1]
    return Words.between(data, offsets, ~letter)


def pick(words: Words, chosen: np.ndarray) -> pa.Array:
    """The text of the chosen words."""
    start, end = words.start[chosen], words.end[chosen]
    step = np.zeros(len(words.data) + 1, np.int8)
    step[start] += 1
    step[end] -= 1
    inside = np.cumsum(step[:-1], dtype=np.int8).view(bool)
    offsets = np.concatenate(([0], np.cumsum(end - start))).astype(np.int64)
    return pa.LargeStringArray.from_buffers(len(start), pa.py_buffer(offsets), pa.py_buffer(words.data[inside]))


def vocabulary(docs: DataFrame, text: str, letters: int, times: int) -> DataFrame:
    """word and n for every word of at least ``letters`` letters that occurs ``times`` times or more."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            words = letter_runs(block.column("text"))
            before = np.concatenate(([0], np.cumsum((words.data & 0xC0) != 0x80)))
            found = pc.value_counts(pick(words, before[words.end] - before[words.start] >= letters))
            yield pa.RecordBatch.from_arrays([found.field("values").cast(pa.string()), found.field("counts")], ["word", "n"])

    counts = docs.select(F.col(text).alias("text")).mapInArrow(count, "word string, n long")
    return counts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= times)


def by_length(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Words of equal length together, some at a time: their places and a matrix of their letters."""
    length = pc.utf8_length(words).to_numpy(zero_copy_only=False)
    order = np.argsort(length, kind="stable")
    for same in np.split(order, np.flatnonzero(np.diff(length[order])) + 1) if len(order) else ():
        for at in range(0, len(same), TOGETHER):
            places = same[at : at + TOGETHER]
            yield places, np.array(words.take(pa.array(places)).to_pylist()).view(np.uint32).reshape(len(places), -1)


def powers(length: int) -> np.ndarray:
    """ODD to the power of each place."""
    return np.cumprod(np.concatenate((np.ones(1, np.uint64), np.full(max(length - 1, 0), ODD))), dtype=np.uint64)


class Filters:
    """Blocked Bloom filters by word length: each word sets four bits of one 64-bit block."""

    def __init__(self, counts: dict[int, int], rounds: int) -> None:
        sizes = np.zeros(LONGEST + 1, np.int64)
        for length, n in counts.items():
            sizes[length] = -(-n * WORD_BYTES // (8 * rounds)) + 1
        self.sizes, self.first, self.rounds = sizes, np.cumsum(sizes) - sizes, rounds

    def slots(self, hashes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Round, block and bits of words of one length."""
        hashes = mix(hashes + np.uint64(length * int(ODD) % (1 << 64)))
        block = ((hashes >> np.uint64(32)) * np.uint64(self.sizes[min(length, LONGEST)])) >> np.uint64(32)
        bits = np.zeros(len(hashes), np.uint64)
        for k in range(4):
            bits |= np.uint64(1) << ((hashes >> np.uint64(6 * k)) & np.uint64(63))
        turn = mix(hashes) % np.uint64(self.rounds) if self.rounds > 1 else np.zeros(1, np.uint64)
        return turn, block.astype(np.int64) + self.first[min(length, LONGEST)], bits

    def fill(self, words: DataFrame, turn: int) -> np.ndarray:
        """The blocks of all filters, with the words of one round."""

        def bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for _, letters in by_length(batch.column("word")):
                    hashes = (VALUES[letters] * powers(letters.shape[1])).sum(1, dtype=np.uint64)
                    own, block, mask = self.slots(hashes, letters.shape[1])
                    own = np.broadcast_to(own == turn, len(block))
                    yield pa.RecordBatch.from_arrays([pa.array(block[own]), pa.array(mask[own].view(np.int64))], ["block", "bits"])

        filled = words.select("word").mapInArrow(bits, "block long, bits long").groupBy("block").agg(F.bit_or("bits").alias("bits")).toArrow()
        out = np.zeros(int(self.sizes.sum()) + 1, np.uint64)  # one to spare: lengths without words look there
        out[filled["block"].to_numpy()] = filled["bits"].to_numpy().view(np.uint64)
        return out


def edits(letters: np.ndarray, filters: Filters, known: np.ndarray, turn: int, least: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows of ``letters`` and their edits that the filters know: deletions, and replacements by a later letter."""
    count, length = letters.shape
    power = powers(length)
    parts = VALUES[letters] * power
    whole = parts.sum(1, dtype=np.uint64)
    back = np.uint64(pow(int(ODD), -1, 1 << 64))
    before = np.zeros(count, np.uint64)

    def test(hashes: np.ndarray, size: int) -> np.ndarray:
        own, block, mask = filters.slots(hashes, size)
        return np.flatnonzero((known[block] & mask == mask) & (own == turn))

    for at in range(length):
        rest = whole - before - parts[:, at]
        if length > least:
            row = np.flatnonzero(letters[:, at] != letters[:, at - 1]) if at else np.arange(count)
            row = row[test(before[row] + rest[row] * back, length - 1)]
            if len(row):
                yield row, np.delete(letters[row], at, 1)
        row, new = np.nonzero(LETTERS > letters[:, at, None])
        found = test((before + rest)[row] + VALUES[LETTERS[new]] * power[at], length)
        if len(found):
            changed = letters[row[found]]
            changed[:, at] = LETTERS[new[found]]
            yield row[found], changed
        before += parts[:, at]


def near_words(words: DataFrame, least: int) -> DataFrame:
    """a, n_a, b and n_b for each two words (word, n) of at least ``least`` letters that are one edit apart."""
    sizes = words.groupBy(F.least(F.length("word"), F.lit(LONGEST)).alias("length")).count().collect()
    rounds = max(1, -(-sum(r["count"] for r in sizes) * WORD_BYTES // MOST_BYTES))
    filters = Filters({r["length"]: r["count"] for r in sizes}, rounds)
    found = None
    for turn in range(rounds):
        known = words.sparkSession.sparkContext.broadcast(filters.fill(words, turn))

        def probe(batches: Iterator[pa.RecordBatch], known=known, turn=turn) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for places, letters in by_length(batch.column("word")):
                    for row, edited in edits(letters, filters, known.value, turn, least):
                        source = batch.take(pa.array(places[row]))
                        text = np.ascontiguousarray(edited).view(f"U{edited.shape[1]}")[:, 0].tolist()
                        yield pa.RecordBatch.from_arrays([source.column("word"), source.column("n"), pa.array(text, pa.string())], ["a", "n_a", "b"])

        edited = words.select("word", "n").mapInArrow(probe, "a string, n_a long, b string")
        real = edited.join(words.select(F.col("word").alias("b"), F.col("n").alias("n_b")), "b").select("a", "n_a", "b", "n_b")
        found = real if found is None else found.unionByName(real)
    return found


def group_variants(docs: DataFrame, text: str = "text", letters: int = 6, times: int = 5, ratio: int = 5) -> DataFrame:
    """word, form, root, n, n_near and form_n of every word of the texts.

    Words are runs of Latin letters, with A-Z in lower case, that have at least ``letters`` letters and occur ``times``
    times or more; ``ratio`` is more than 1.  n_near counts the words one inserted, deleted or replaced letter away.  The most frequent of them, the first
    in code-point order among equals, is the word's form if it occurs at least ``ratio`` times as often; else the form is null.  root
    follows the forms to the last.  Null and empty texts have no words; repeated rows count each time.
    """
    words = stored(vocabulary(docs, text, letters, times), "vocabulary")
    pairs = near_words(words, letters)
    ends = F.explode(F.array(F.struct(F.col("a").alias("word"), F.col("b").alias("near"), F.col("n_b").alias("n_near")),
                             F.struct(F.col("b").alias("word"), F.col("a").alias("near"), F.col("n_a").alias("n_near"))))
    best = F.min(F.struct((-F.col("n_near")).alias("less"), "near"))
    near = pairs.select(ends.alias("end")).select("end.*").groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    led = F.col("best")["less"] * -1 >= F.col("n") * ratio
    table = stored(words.join(near, "word", "left").select(
        "word", F.when(led, F.col("best")["near"]).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(led, -F.col("best")["less"]).alias("form_n")), "word-forms")

    # Counts grow by the ratio with every form, which bounds the steps; each round doubles the steps taken.
    steps = math.log(max(1, (words.agg(F.max("n")).first()[0] or 1) / times), ratio)
    roots = table.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    for _ in range(math.ceil(math.log2(steps + 1))):
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = stored(roots.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "word-roots")
    return table.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
