"""Benchmark items in training texts, also paraphrased: latent semantic search, then sequence and answer checks.

Texts are cut into passages.  A passage is a TF-IDF vector over the telling words of the benchmark, and a
randomised singular value decomposition over all passages of the corpus gives the latent space.  Long items are cut into
pieces of a passage's length.  Where a passage is close to an item or a piece of it, the text around is compared with the
whole item word by word: the longest common subsequence must cover
most of the item, or half of it if the item's last words, its answer, are there too.

A benchmark is a stated set of questions and is held in every task, in groups of items if it is large.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlake.llm.storage import stored
from playlake.llm.words import Words, blocks

#: Words in half a passage; passages overlap by half.
HALF = 20
#: Pieces of items searched for at once.
GROUP = 256
#: Bytes of encoded words compared with a group at once; their tables of passages by pieces are some 60 times as large.
SEARCH_BYTES = 1 << 20
#: Dimensions of the latent space.
RANK = 128
#: Each item's rarest words that always count, also when copies of the item make them frequent.
KEPT = 8
SLOT_BITS = 16
PAIR = "item_id long, similarity double, common_share double, answer_share double, first_word long, end_word long"


@dataclass
class Terms:
    """The benchmark's words, found by hash: ``slot`` gives the place in ``codes`` by a code's last bits, or where its run begins."""

    codes: np.ndarray
    table: np.ndarray

    @classmethod
    def of(cls, codes: np.ndarray) -> Terms:
        """Codes that share a slot with another are kept in order behind it."""
        slot = codes & np.uint64((1 << SLOT_BITS) - 1)
        order = np.lexsort((codes, slot))
        codes, slot = codes[order], slot[order].astype(np.int64)
        return cls(codes, np.searchsorted(slot, np.arange((1 << SLOT_BITS) + 1)).astype(np.int32))

    def find(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of the given codes are terms, and which term each is."""
        slot = (codes & np.uint64((1 << SLOT_BITS) - 1)).astype(np.int64)
        at, until = self.table[slot], self.table[slot + 1]
        here = np.flatnonzero(at < until)
        at, until = at[here], until[here]
        found, term = [], []
        while len(here):
            hit = self.codes[at] == codes[here]
            found.append(here[hit])
            term.append(at[hit])
            more = ~hit & (at + 1 < until)
            here, at, until = here[more], at[more] + 1, until[more]
        if not found:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        found, term = np.concatenate(found), np.concatenate(term)
        order = np.argsort(found, kind="stable")
        return found[order], term[order]


def encode(texts: DataFrame, terms: Terms) -> DataFrame:
    """key and words: four bytes for each word of a text, the number of its term, or -1 for a word that no item has."""

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            words = Words.of(block.column("text"), lower=True)
            out = np.full(len(words), -1, np.int32)
            at, term = terms.find(words.hashes())
            out[at] = term
            column = pa.Array.from_buffers(pa.large_binary(), block.num_rows, [None, pa.py_buffer(words.first * 4), pa.py_buffer(out)])
            yield pa.RecordBatch.from_arrays([block.column("key"), column.cast(pa.binary())], ["key", "words"])

    return texts.mapInArrow(number, f"key {texts.schema['key'].dataType.simpleString()}, words binary")


@dataclass
class Halves:
    """Half passages of a block of encoded texts.

    words, first: terms of all words, and each row's first word; half, term: the telling words; row:
    each half's row; begin: each row's first half.
    """

    words: np.ndarray
    first: np.ndarray
    half: np.ndarray
    term: np.ndarray
    row: np.ndarray
    begin: np.ndarray

    @classmethod
    def of(cls, column: pa.Array, telling: np.ndarray) -> Halves:
        column = column.cast(pa.large_binary())
        offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
        words = np.frombuffer(column.buffers()[2] or b"", np.int32)[offsets[0] // 4 : offsets[-1] // 4]
        first = (offsets - offsets[0]) // 4
        count = -(-np.diff(first) // HALF)
        begin = np.concatenate(([0], np.cumsum(count)))
        at = np.flatnonzero(np.append(telling, False)[words])
        row = np.repeat(np.arange(len(column)), np.diff(first))[at]
        return cls(words, first, begin[row] + (at - first[row]) // HALF, words[at], np.repeat(np.arange(len(count)), count), begin)


def sum_by(group: np.ndarray, vectors: np.ndarray, pick: np.ndarray, out: np.ndarray) -> None:
    """Add vectors[pick] to out[group], where ``group`` is sorted: all first members at once, then all second ones, and so on."""
    begin = np.flatnonzero(np.concatenate(([True], group[1:] != group[:-1]))) if len(group) else np.zeros(0, np.int64)
    count = np.diff(np.append(begin, len(group)))
    while len(begin):
        out[group[begin]] += vectors[pick[begin]]
        more = count > 1
        begin, count = begin[more] + 1, count[more] - 1


def _sum_vectors(parts: DataFrame, width: int, terms: int) -> np.ndarray:
    """Add up (term, vector) rows by term across tasks, and bring the sums together: one vector a term."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for term, vector in zip(batch.column("term").to_pylist(), batch.column("vector").to_pylist(), strict=True):
                total[term] = total.get(term, 0) + np.frombuffer(vector, np.float32).astype(np.float64)
        yield _vectors(np.array(list(total), np.int64), np.array(list(total.values()), np.float32).reshape(-1, width))

    table = parts.repartition("term").mapInArrow(add, "term long, vector binary").toArrow()
    out = np.zeros((terms, width))
    if table.num_rows:
        out[table["term"].to_numpy()] = np.frombuffer(b"".join(table["vector"].to_pylist()), np.float32).reshape(-1, width)
    return out


def _vectors(term: np.ndarray, vectors: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(term), pa.array([x.tobytes() for x in np.ascontiguousarray(vectors, np.float32)], pa.binary())], ["term", "vector"])


def common_words(item: list[int], passage: list[int]) -> list[bool]:
    """For each word of ``item``, whether the longest common subsequence with ``passage`` uses it."""
    where: dict[int, int] = {}
    for k, word in enumerate(item):
        where[word] = where.get(word, 0) | 1 << k
    full = (1 << len(item)) - 1
    state = full
    for word in passage:
        hit = state & where.get(word, 0)
        state = ((state + hit) | (state - hit)) & full
    return [not state >> k & 1 for k in range(len(item))]


def pieces(counts: np.ndarray) -> np.ndarray:
    """Number of pieces that items of so many words are cut into: one up to three half passages, else as many as passages fit."""
    return np.where(counts <= 3 * HALF, 1, -(-counts // (2 * HALF)))


def rarest(n: np.ndarray, item: np.ndarray, term: np.ndarray, count: int) -> np.ndarray:
    """The terms that are among the ``count`` rarest of an item, where ``n`` has each term's frequency and (item, term) are the items' words."""
    item, term = np.unique(np.stack((item, term)), axis=1)
    order = np.lexsort((term, n[term], item))
    place = np.arange(len(order)) - np.searchsorted(item, item)
    return np.unique(term[order][place < count])


def latent_space(encoded: DataFrame, size: int, rank: int, common: float, item: np.ndarray, term: np.ndarray) -> np.ndarray:
    """One vector for each of ``size`` terms: its TF-IDF weight times its place in the latent space of all passages.

    Words in more than ``common`` of the passages say nothing and get zeros, except for the rarest of each item:
    an item that many texts hold makes its own words frequent.  Those weigh as much as words at the border.
    (item, term) are the items' words.  The singular vectors come
    from one pass that multiplies the passage matrix and its transpose with random vectors.
    """

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, halves = np.zeros(size), 0
        for block in blocks(batches, "words"):
            here = Halves.of(block.column("words"), np.ones(size, bool))
            order = np.sort(here.half * size + here.term)
            total += np.bincount(order[np.append(order[1:] != order[:-1], True)[: len(order)]] % size, minlength=size)
            halves += len(here.row)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size + 1)), pa.array(np.append(total, halves))], ["term", "n"])

    counted = encoded.mapInArrow(frequencies, "term long, n double").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    n = np.zeros(size + 1)
    n[counted["term"].to_numpy()] = counted["n"].to_numpy()
    halves = max(n[-1], 1)
    border = max(common * halves, 20)
    counts = n[:-1] <= border
    counts[rarest(n, item, term, KEPT)] = True
    weight = np.where(counts, np.log1p(halves / np.clip(n[:-1], 1, border)), 0).astype(np.float32)
    width = min(rank, size)
    start = (np.random.default_rng(0).standard_normal((size, width)) * weight[:, None]).astype(np.float32)
    telling = weight > 0

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, width), np.float32)
        for block in blocks(batches, "words"):
            here = Halves.of(block.column("words"), telling)
            image = np.zeros((len(here.row), width), np.float32)
            sum_by(here.half, start, here.term, image)
            order = np.argsort(here.term, kind="stable")
            sum_by(here.term[order], image, here.half[order], total)
        seen = np.flatnonzero(total.any(1))
        yield _vectors(seen, total[seen])

    image = _sum_vectors(encoded.mapInArrow(sketch, "term long, vector binary"), width, size) * weight[:, None]
    basis, _ = np.linalg.qr(image)
    return (basis * weight[:, None]).astype(np.float32)


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    least_similarity: float = 0.35,
    least_common: float = 0.8,
    least_paraphrased: float = 0.5,
    answer_words: int = 8,
    common: float = 0.01,
) -> DataFrame:
    """Pairs of document and benchmark item (item_id, text) where the document holds the item.

    Returns ``key``, item_id, the passage's similarity, the share of the item's words and of its last
    ``answer_words`` in the common subsequence, and where in the document's words the passage lies; one row a pair, the best passage.
    A pair counts from ``least_common`` of the item's words, or from ``least_paraphrased`` of both shares.
    Null and empty texts and items match nothing, repeated documents match alike, and equal items each match.
    """
    texts = docs.where(F.length(text) > 0).select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = texts.schema["key"].dataType.simpleString()
    table = benchmark.where(F.length("text") > 0).select(F.col("item_id").cast("long"), "text").orderBy("item_id", "text").toArrow()
    found = []
    last = np.cumsum(pieces(_words(table).counts())) if table.num_rows else np.zeros(0, np.int64)
    at = 0
    while at < table.num_rows:
        until = max(at + 1, int(np.searchsorted(last, (last[at - 1] if at else 0) + GROUP, "right")))
        group, at = table.slice(at, until - at).combine_chunks(), until
        found.append(_search(texts, group, kind, least_similarity, least_common, least_paraphrased, answer_words, common))
    empty = docs.sparkSession.createDataFrame([], f"key {kind}, {PAIR}")
    return reduce(DataFrame.unionByName, found, empty).withColumnRenamed("key", key)


def _words(items: pa.Table) -> Words:
    column = items["text"].combine_chunks()
    return Words.of(column.chunk(0) if isinstance(column, pa.ChunkedArray) else column, lower=True)


def _search(texts: DataFrame, group: pa.Table, kind: str, least_similarity: float, least_common: float, least_paraphrased: float, answer_words: int, common: float) -> DataFrame:
    ids = group["item_id"].to_pylist()
    words = _words(group)
    terms = Terms.of(np.unique(words.hashes()))
    codes = terms.find(words.hashes())[1]
    items = [codes[a:b].tolist() for a, b in zip(words.first, words.first[1:], strict=False)]
    # each word's piece, and each piece's item
    parts = pieces(words.counts())
    whole = np.repeat(np.arange(len(ids)), parts)
    place = np.arange(len(words)) - words.first[words.row]
    piece = (np.cumsum(parts) - parts)[words.row] + place * parts[words.row] // words.counts()[words.row]
    encoded = stored(encode(texts, terms), "encoded-texts")
    space = latent_space(encoded, len(terms.codes), RANK, common, piece, codes)
    telling = space.any(1)
    wanted = np.zeros((len(whole), space.shape[1]), np.float32)
    sum_by(piece, space, codes, wanted)
    size = np.maximum(np.linalg.norm(wanted, axis=1), 1e-9)
    wanted /= size[:, None]
    # pieces by telling term, and how many of a piece's must be near a passage before its item is compared word by word
    pairs = np.unique(codes[telling[codes]].astype(np.int64) * len(whole) + piece[telling[codes]])
    holders, begins = pairs % len(whole), np.searchsorted(pairs // len(whole), np.arange(len(telling) + 1))
    needed = 0.8 * least_paraphrased * np.bincount(holders, minlength=len(whole))
    # an item of more pieces than a group has is searched for in smaller blocks of texts
    most = SEARCH_BYTES * GROUP // max(GROUP, len(whole))

    def shared(here: Halves) -> np.ndarray:
        """Telling words that each half passage has in common with each piece."""
        times = np.diff(begins)[here.term]
        at = np.repeat(begins[here.term] - np.concatenate(([0], np.cumsum(times)[:-1])), times) + np.arange(times.sum())
        pair = np.repeat(here.half, times) * len(whole) + holders[at]
        return np.bincount(pair, minlength=len(here.row) * len(whole)).reshape(-1, len(whole)).astype(np.int32)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "words", most):
            here = Halves.of(block.column("words"), telling)
            both = np.zeros((len(here.row) + 1, space.shape[1]), np.float32)
            sum_by(here.half, space, here.term, both)
            inner = np.flatnonzero(here.row[1:] == here.row[:-1])
            both[inner] += both[inner + 1]
            norm = np.linalg.norm(both, axis=1)
            some = np.flatnonzero(norm >= least_similarity * size.min() / 2)
            # a passage with few of the telling words is near many items by chance
            likeness = (both[some] @ wanted.T) / np.maximum(norm[some, None], size / 2)
            best: dict[tuple[int, int], tuple] = {}
            half, part = np.nonzero(likeness >= least_similarity)
            held = np.pad(shared(here), ((1, 2), (0, 0)))
            near = sum((held[some[half] + k, part] for k in range(4)), np.zeros(len(half)))
            half, part = half[near >= needed[part]], part[near >= needed[part]]
            # the most similar first: once a text holds all of an item, no other passage of it is better
            order = np.argsort(likeness[half, part], kind="stable")[::-1]
            compared = set()
            for half, part in zip(half[order].tolist(), part[order].tolist(), strict=True):
                item = int(whole[part])
                row, sought = int(here.row[some[half]]), items[item]
                if (half, item) in compared or best.get((row, item), (0, 0))[:2] == (1, 1):
                    continue
                compared.add((half, item))
                begin, end = here.first[row], here.first[row + 1]
                start = begin + (some[half] - here.begin[row]) * HALF
                a, b = max(begin, start - len(sought)), min(end, start + 2 * HALF + len(sought))
                passage = here.words[a:b]
                used = common_words(sought, passage[passage >= 0].tolist())
                share, answer = sum(used) / len(used), sum(used[-answer_words:]) / len(used[-answer_words:])
                if share >= least_common or min(share, answer) >= least_paraphrased:
                    pair = (share, answer, float(likeness[half, part]), int(a - begin), int(b - begin))
                    best[row, item] = max(best.get((row, item), pair), pair)
            rows = [(ids[item], x[2], x[0], x[1], x[3], x[4]) for (_, item), x in best.items()]
            columns = [pa.array([x[k] for x in rows], t) for k, t in enumerate((pa.int64(), pa.float64(), pa.float64(), pa.float64(), pa.int64(), pa.int64()))]
            yield pa.RecordBatch.from_arrays([block.column("key").take(pa.array([row for row, _ in best], pa.int64())), *columns], ["key", "item_id", "similarity", "common_share", "answer_share", "first_word", "end_word"])

    return encoded.mapInArrow(search, f"key {kind}, {PAIR}")
