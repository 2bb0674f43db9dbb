"""Subword lattice likelihood: the probability of a text summed over all its segmentations.

The pieces come from an existing tokenizer vocabulary.  Each has a probability, and
a word's likelihood is the sum over every way to cut it into pieces, computed by
forward recursion in log space.  Pieces never cross the border of a word, so a
text's log-likelihood is the sum over its words and its end.

The vocabulary's own scores are the starting point; rounds of expectation
maximisation over the counted words of the training documents fit them to the corpus.
A second score also knows whole words: a word of the training documents is one more edge, weighted by its
discounted count, and the discounts pay for all the segmentations into pieces.
Texts are folded from A-Z to a-z and split at white space.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlake.llm.storage import stored
from playlake.llm.words import Words, add_up, blocks, mix

#: Words longer than this many bytes are scored one by one.
LONG = 48
#: Taken off the count of each training word and given to its segmentations.
DISCOUNT = 0.3
#: Words with this share of all tokens are looked up in memory by each task, a million at most; all others by a join.
FREQUENT = 1e-6


@dataclass
class Lattice:
    """Pieces as a byte trie: following state by state * 256 + byte, the piece that a state completes (or -1), log probabilities, and that of the end."""

    follow: np.ndarray
    piece: np.ndarray
    log_p: np.ndarray
    end: float


def read_vocabulary(path: str) -> Lattice:
    """The lower-case pieces of a SentencePiece model file, with every single byte as a piece of its own.

    A piece that begins a word begins with a space here.  Models that store merge ranks
    instead of log probabilities give each piece a share that falls with its rank.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    scores: dict[bytes, float] = {}
    for i in range(model.get_piece_size()):
        if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i)):
            piece = model.id_to_piece(i).replace("▁", " ").encode()
            if piece == piece.lower() and b" " not in piece[1:] and piece != b" ":
                scores[piece] = model.get_score(i)
    ranks = min(scores.values(), default=0) < -1000
    weight = {piece: 1 / (10 - score) if ranks else math.exp(score) for piece, score in scores.items()}
    least = min(weight.values(), default=1.0)
    for byte in range(256):
        weight.setdefault(bytes([byte]), least)
    follow, piece = [np.zeros(256, np.int32)], [-1]
    for number, text in enumerate(weight):
        state = 0
        for byte in text:
            if not follow[state][byte]:
                follow[state][byte] = len(follow)
                follow.append(np.zeros(256, np.int32))
                piece.append(-1)
            state = follow[state][byte]
        piece[state] = number
    p = np.array(list(weight.values()))
    return Lattice(np.concatenate(follow), np.array(piece, np.int32), np.log(p / p.sum() * 0.99), math.log(0.01))


def _steps(lattice: Lattice, letters: np.ndarray, length: np.ndarray, at: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Pieces that begin at byte ``at`` of words sorted by falling length: where each ends, which words, which piece."""
    alive = np.arange(np.searchsorted(-length, -at, "left"))
    state = np.zeros(len(alive), np.int32)
    until = at
    while len(alive):
        state = lattice.follow[state.astype(np.int64) * 256 + letters[until, alive]]
        until += 1
        going = state > 0
        alive, state = alive[going], state[going]
        piece = lattice.piece[state]
        whole = piece >= 0
        if whole.any():
            yield until, alive[whole], piece[whole]
        going = length[alive] > until
        alive, state = alive[going], state[going]


def _log_add(x: np.ndarray, at: tuple, y: np.ndarray) -> None:
    x[at] = np.logaddexp(x[at], y)


def word_likelihoods(lattice: Lattice, data: np.ndarray, start: np.ndarray, end: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Log-likelihood of each word (a byte range of ``data``), and with ``counts`` the expected uses of each piece.

    Words count with the space before them.
    """
    out, used = np.zeros(len(start)), np.zeros(len(lattice.log_p))
    size = end - start + 1
    order = np.argsort(-size, kind="stable")
    long = int(np.searchsorted(-size[order], -LONG, "left"))
    for i in order[:long]:
        out[i], uses = _long_word(lattice, b" " + data[start[i] : end[i]].tobytes(), counts is not None)
        if counts is not None:
            np.add.at(used, uses[0], uses[1] * counts[i])
    for part in np.split(order[long:], range(50_000, len(order) - long, 50_000)):
        if not len(part):
            continue
        length = size[part]
        longest = int(length[0])
        letters = np.zeros((longest, len(part)), np.uint8)
        letters[0] = 32
        for k in range(1, longest):
            n = np.searchsorted(-length, -k, "left")
            letters[k, :n] = data[start[part[:n]] + k - 1]
        forward = np.full((longest + 1, len(part)), -np.inf)
        forward[0] = 0
        for at in range(longest):
            for until, words, piece in _steps(lattice, letters, length, at):
                _log_add(forward, (until, words), forward[at, words] + lattice.log_p[piece])
        total = forward[length, np.arange(len(part))]
        out[part] = total
        if counts is None:
            continue
        backward = np.full((longest + 1, len(part)), -np.inf)
        backward[length, np.arange(len(part))] = 0
        for at in range(longest - 1, -1, -1):
            for until, words, piece in _steps(lattice, letters, length, at):
                through = lattice.log_p[piece] + backward[until, words]
                _log_add(backward, (at, words), through)
                used += np.bincount(piece, np.exp(forward[at, words] + through - total[words]) * counts[part[words]], len(used))
    return out, used


def _long_word(lattice: Lattice, word: bytes, uses: bool) -> tuple[float, tuple[np.ndarray, np.ndarray]]:
    """The same for one long word, with a rolling scale so that its arrays stay one number a byte."""
    forward = np.full(len(word) + 1, -np.inf)
    forward[0] = 0
    found = []
    for at in range(len(word)):
        state = 0
        for until in range(at, len(word)):
            state = lattice.follow[state * 256 + word[until]]
            if not state:
                break
            if (piece := lattice.piece[state]) >= 0:
                forward[until + 1] = np.logaddexp(forward[until + 1], forward[at] + lattice.log_p[piece])
                if uses:
                    found.append((at, until + 1, piece))
    backward = np.full(len(word) + 1, -np.inf)
    backward[-1] = 0
    share = np.zeros(len(found))
    for k in range(len(found) - 1, -1, -1):
        at, until, piece = found[k]
        through = lattice.log_p[piece] + backward[until]
        backward[at] = np.logaddexp(backward[at], through)
        share[k] = math.exp(forward[at] + through - forward[-1])
    return float(forward[-1]), (np.array([x[2] for x in found], np.int64), share)


def count_words(docs: DataFrame, text: str = "text") -> DataFrame:
    """word, code (its hash) and n: how often each word occurs in all texts; null texts have none."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, most=16 << 20):
            words = Words.of(block.column("text"), lower=True)
            hashes = words.hashes()
            codes, first, n = np.unique(hashes, return_index=True, return_counts=True)
            start, end = words.start[first], words.end[first]
            offsets = np.concatenate(([0], np.cumsum(end - start)))
            letters = words.data[np.arange(offsets[-1]) + np.repeat(start - offsets[:-1], end - start)]
            column = pa.Array.from_buffers(pa.large_binary(), len(codes), [None, pa.py_buffer(offsets), pa.py_buffer(letters)]).cast(pa.binary())
            yield pa.RecordBatch.from_arrays([column, pa.array(codes.view(np.int64)), pa.array(n)], ["word", "code", "n"])

    return docs.select(F.col(text).alias("text")).mapInArrow(count, "word binary, code long, n long").groupBy("word", "code").agg(F.sum("n").alias("n"))


def fit(lattice: Lattice, counts: DataFrame, texts: int, rounds: int = 2) -> Lattice:
    """Refit the pieces' probabilities to counted words by expectation maximisation.

    A round sums one number a piece over all tasks.  ``texts`` is the number of training texts, each
    with one end.  Every piece keeps half an occurrence, so no text becomes impossible.
    """
    for _ in range(rounds):
        now = lattice

        def expect(batches: Iterator[pa.RecordBatch], now: Lattice = now) -> Iterator[pa.RecordBatch]:
            used = np.zeros(len(now.log_p))
            for batch in batches:
                words = batch.column("word").cast(pa.large_binary())
                offsets = np.frombuffer(words.buffers()[1], np.int64)[words.offset : words.offset + len(words) + 1]
                if len(words):
                    used += word_likelihoods(now, np.frombuffer(words.buffers()[2], np.uint8), offsets[:-1], offsets[1:], batch.column("n").to_numpy())[1]
            at = np.flatnonzero(used)
            yield pa.RecordBatch.from_arrays([pa.array(at, pa.int32()), pa.array(used[at])], ["piece", "uses"])

        uses = np.full(len(lattice.log_p), 0.5)
        table = counts.select("word", "n").mapInArrow(expect, "piece int, uses double").groupBy("piece").agg(F.sum("uses").alias("uses")).toArrow()
        uses[table["piece"].to_numpy()] += table["uses"].to_numpy()
        total = uses.sum() + texts + 0.5
        lattice = replace(lattice, log_p=np.log(uses / total), end=math.log((texts + 0.5) / total))
    return lattice


def score_texts(docs: DataFrame, train: DataFrame, vocabulary: str, key: str = "doc_id", text: str = "text", rounds: int = 2) -> DataFrame:
    """Log10 likelihood of every text under the lattice and under a plain word model.

    Both learn from ``train``.  Returns ``key``, n_tokens, n_known, train_tokens, base_score, score and mixed_score.
    score is the sum over all segmentations into pieces; mixed_score also has whole words as edges.  A text's tokens are its words and its end; a null or empty text is its end alone.
    The word model gives a token seen c times (c + 1) / (N + 1 * (V + 1)).  The most
    frequent words are looked up in the tasks; the rest are joined to the counts, so
    that no task holds the vocabulary of the corpus.
    """
    counts = stored(count_words(train, text), "word-counts")
    texts = train.count()
    seen = counts.agg(F.count("*").alias("v"), F.coalesce(F.sum("n"), F.lit(0)).alias("n")).first()
    tokens, kinds = seen.n + texts, seen.v + (texts > 0)
    floor = tokens + kinds + 1
    spared = DISCOUNT * kinds / tokens if tokens else 1.0
    lattice = fit(read_vocabulary(vocabulary), counts, texts, rounds)
    frequent = counts.select("code", "n").where(F.col("n") >= FREQUENT * tokens).toArrow()
    codes, n = frequent["code"].to_numpy().view(np.uint64), frequent["n"].to_numpy()
    order = np.argsort(codes)
    end = math.log10(max(texts - DISCOUNT, 0) / max(tokens, 1) + spared * math.exp(lattice.end))
    codes, n = np.append(codes[order], np.uint64(2**64 - 1)), np.append(n[order], 0)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One row a text with what is known here, and one for each word and text still to be looked up.

        The first kind has no ``times``; its code only spreads the rows over the join's tasks.
        """
        names = ["key", "row", "code", "times", "likely", "n_tokens", "n_known", "base", "mixed", "score"]
        for block in blocks(batches, most=12 << 20):
            words = Words.of(block.column("text"), lower=True)
            kinds_here, first, which = np.unique(words.hashes(), return_index=True, return_inverse=True)
            likely = word_likelihoods(lattice, words.data, words.start[first], words.end[first])[0]
            at = np.searchsorted(codes, kinds_here)
            count = np.where(codes[at] == kinds_here, n[at], 0)
            known = (count > 0)[which]
            spelled = spared * np.exp(np.maximum(likely, -700))
            whole = np.log10((count - DISCOUNT) / max(tokens, 1) + spelled, where=count > 0, out=np.zeros(len(count)))
            sums = [np.bincount(words.row, x[which], block.num_rows) for x in (count > 0, np.where(count > 0, np.log10((count + 1) / floor), 0), whole)]
            row = block.column("row").to_numpy()
            head = [block.column("key"), block.column("row"), pa.array(mix(row.astype(np.uint64)).view(np.int64)), pa.nulls(len(row), pa.int64()), pa.nulls(len(row), pa.float64()), pa.array(words.counts() + 1)]
            head += [pa.array(sums[0].astype(np.int64) + (texts > 0)), pa.array(sums[1] + math.log10((texts + 1) / floor)), pa.array(sums[2] + end)]
            head.append(pa.array((np.bincount(words.row, likely[which], block.num_rows) + lattice.end) / math.log(10)))
            yield pa.RecordBatch.from_arrays(head, names)
            pairs = words.row[~known].astype(np.uint64) << np.uint64(32) | which[~known].astype(np.uint64)
            pairs, times = add_up(pairs, np.ones(len(pairs), np.int64))
            code = kinds_here[(pairs & np.uint64(2**32 - 1)).astype(np.int64)]
            spell = (likely + math.log(spared))[(pairs & np.uint64(2**32 - 1)).astype(np.int64)] / math.log(10)
            none = [pa.nulls(len(pairs), t) for t in (pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.float64())]
            yield pa.RecordBatch.from_arrays([pa.nulls(len(pairs), block.column("key").type), pa.array(row[(pairs >> np.uint64(32)).astype(np.int64)]), pa.array(code.view(np.int64)), pa.array(times), pa.array(spell), *none], names)

    rows = docs.select(F.col(key).alias("key"), F.monotonically_increasing_id().alias("row"), F.col(text).alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    parts = rows.mapInArrow(score, f"key {kind}, row long, code long, times long, likely double, n_tokens long, n_known long, base double, mixed double, score double")
    found = parts.join(counts.select("code", F.col("n").alias("count")), "code", "left")
    spelled_or_whole = F.when(F.col("count").isNull(), F.col("likely")).otherwise(F.log10((F.col("count") - DISCOUNT) / max(tokens, 1) + F.pow(F.lit(10.0), "likely")))
    looked_up = F.col("times") * F.log10((F.coalesce("count", F.lit(0)) + 1) / F.lit(float(floor)))
    return (
        found.groupBy("row")
        .agg(
            F.max("key").alias(key),
            F.max("n_tokens").alias("n_tokens"),
            F.sum(F.coalesce("n_known", F.when(F.col("count").isNotNull(), F.col("times")), F.lit(0))).alias("n_known"),
            F.lit(tokens).cast("long").alias("train_tokens"),
            F.sum(F.coalesce("base", looked_up)).alias("base_score"),
            F.max("score").alias("score"),
            F.sum(F.coalesce("mixed", F.col("times") * spelled_or_whole)).alias("mixed_score"),
        )
        .drop("row")
    )
