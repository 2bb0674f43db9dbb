"""Passages that occur more than once, found with a sparse suffix array over all texts.

Only suffixes at content-selected positions are kept: where the hash of the next words is lowest
among its neighbours.  Equal passages select equal positions, so every repeat of enough words keeps a common suffix.
Sorted, repeats are neighbours; each is extended word by word to the left and right, and a text's extended
matches are joined to its repeated passages.

The first sort carries hashes and positions alone and drops the suffixes that occur once.  Only texts with
a repeated suffix are read again for the words around it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlake.llm.storage import stored
from playlake.llm.words import Words, blocks, runs

#: Slots by which a scan skips texts without repeated suffixes.
SLOTS = 1 << 20


def lowest(values: np.ndarray, width: int) -> np.ndarray:
    """Whether each value is the lowest, and the first of equals, in some window of ``width`` values."""
    count = len(values) - width + 1
    if count <= 0:
        return np.zeros(len(values), bool)
    best, at = values[:count].copy(), np.arange(count)
    for k in range(1, width):
        less = values[k : k + count] < best
        best[less] = values[k : k + count][less]
        at[less] = np.flatnonzero(less) + k
    out = np.zeros(len(values), bool)
    out[at] = True
    return out


def suffixes(texts: DataFrame, match: int, window: int) -> DataFrame:
    """code, key and place of every retained suffix: the hash of its first ``match`` words, its text and its first word."""

    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            words = Words.of(block.column("text"), lower=True)
            at, code = runs(words.hashes(), words.row, match)
            first = np.searchsorted(at, words.first)
            # windows across two texts select too much at the borders, never too little
            chosen = lowest(code, window)
            for begin, end in zip(first[:-1], first[1:], strict=True):
                if 0 < end - begin < window:
                    chosen[begin + code[begin:end].argmin()] = True
            at, code = at[chosen], code[chosen]
            row = words.row[at]
            yield pa.RecordBatch.from_arrays([pa.array(code.view(np.int64)), block.column("key").take(pa.array(row)), pa.array((at - words.first[row]).astype(np.int32))], ["code", "key", "place"])

    return texts.mapInArrow(select, f"code long, key {texts.schema['key'].dataType.simpleString()}, place int")


def _around(repeated: DataFrame, texts: DataFrame, match: int, reach: int) -> DataFrame:
    """The repeated suffixes with hashes of ``reach`` words after their match and before it, the nearest first."""
    slot = F.pmod(F.xxhash64("key"), F.lit(SLOTS)).cast("int")
    named = np.zeros(SLOTS, bool)
    named[repeated.select(slot.alias("slot")).distinct().toArrow()["slot"].to_numpy()] = True

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(named[batch.column("slot").to_numpy()]))

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            words = Words.of(block.column("text"), lower=True)
            # beyond the ends of a text lie numbers that match nothing else there
            codes = words.hashes().astype(np.uint32).astype(">u4")
            lists = block.column("found").combine_chunks() if isinstance(block.column("found"), pa.ChunkedArray) else block.column("found")
            count = np.diff(lists.offsets.to_numpy())
            flat = lists.flatten()
            row = np.repeat(np.arange(block.num_rows), count)
            at = words.first[row] + flat.field("place").to_numpy()
            sides = []
            for step, start in ((1, at + match), (-1, at - 1)):
                spots = start[:, None] + step * np.arange(reach)
                inside = (spots >= words.first[row][:, None]) & (spots < words.first[row + 1][:, None])
                side = np.where(inside, codes[np.clip(spots, 0, len(codes) - 1)], 0).astype(">u4")
                sides.append(pa.array([x.tobytes() for x in side], pa.binary()))
            yield pa.RecordBatch.from_arrays([flat.field("code"), block.column("key").take(pa.array(row)), flat.field("place"), *sides], ["code", "key", "place", "after", "before"])

    rows = texts.withColumn("slot", slot)
    kept = rows.mapInArrow(keep, rows.schema).drop("slot")
    found = repeated.groupBy("key").agg(F.collect_list(F.struct("code", "place")).alias("found"))
    kind = texts.schema["key"].dataType.simpleString()
    return kept.join(found, "key").select("key", "text", "found").mapInArrow(look, f"code long, key {kind}, place int, after binary, before binary")


def _neighbours(rows: DataFrame, order: str, reach: int) -> DataFrame:
    """Adds how many words each suffix shares with a neighbour beyond the match, on the side named ``order``.

    Rows are dealt by code and that side's words and read in order, so the neighbours share most.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, told = None, 0  # the last rows, and how many of them have been handed on already
        for batch in batches:
            held = batch if held is None else pa.concat_batches([held, batch])
            if held.num_rows > told + 1:
                yield measure(held, told, held.num_rows - 1)
                held, told = held.slice(held.num_rows - 2), 1
        if held is not None:
            yield measure(held, told, held.num_rows)

    def measure(rows: pa.RecordBatch, begin: int, end: int) -> pa.RecordBatch:
        code = rows.column("code").to_numpy()
        words = np.frombuffer(b"".join(rows.column(order).to_pylist()), ">u4").reshape(-1, reach)
        same = (words[1:] == words[:-1]) & (words[1:] != 0) & (code[1:] == code[:-1])[:, None]
        shared = np.pad(np.logical_and.accumulate(same, 1).sum(1), 1)
        return pa.RecordBatch.from_arrays([*rows.columns, pa.array(np.maximum(shared[1:], shared[:-1]).astype(np.int32))], [*rows.schema.names, f"shared_{order}"]).slice(begin, end - begin)

    kind = rows.schema.add(f"shared_{order}", "integer")
    return rows.repartition("code").sortWithinPartitions("code", order).mapInArrow(compare, kind)


def repeated_passages(docs: DataFrame, key: str = "doc_id", text: str = "text", least_words: int = 50, match: int = 34) -> DataFrame:
    """``key``, repeated_words, passages (first and end word of each) and first_holder of each text with a repeated passage.

    A passage is a run of at least ``least_words`` words, A-Z folded to a-z, all of them in stretches of ``match`` or more
    that occur elsewhere, in another text or the same one; every repeat of ``least_words`` words is found.  first_holder is the lowest
    key among all holders of the passages' suffixes: a text that is its own first holder can stay when copies go.  Null, empty and shorter texts
    hold none; rows that repeat a key repeat its passages.
    """
    window = least_words - match + 1
    texts = docs.where(F.length(text) > 0).select(F.col(key).alias("key"), F.col(text).alias("text"))
    kept = suffixes(texts, match, window)
    counts = kept.groupBy("code").agg(F.count("*").alias("n"), F.min("key").alias("holder")).where("n > 1")
    repeated = stored(kept.join(counts.drop("n"), "code"), "repeated-suffixes")
    around = stored(_around(repeated, texts, match, window), "suffix-words")
    right = _neighbours(around, "after", window).drop("after")
    both = _neighbours(right, "before", window)
    spans = both.select("key", "code", F.struct((F.col("place") - F.col("shared_before")).alias("first_word"), (F.col("place") + match + F.col("shared_after")).alias("end_word")).alias("span"))
    holders = repeated.groupBy("key").agg(F.min("holder").alias("first_holder"))

    def join_up(done: F.Column, span: F.Column) -> F.Column:
        last = F.element_at(done, -1)
        meets = (F.size(done) > 0) & (F.try_element_at(done, F.lit(-1))["end_word"] >= span["first_word"])
        joined = F.struct(last["first_word"].alias("first_word"), F.greatest(last["end_word"], span["end_word"]).alias("end_word"))
        return F.when(meets, F.concat(F.slice(done, 1, F.size(done) - 1), F.array(joined))).otherwise(F.concat(done, F.array(span)))

    none = F.array().cast("array<struct<first_word:int,end_word:int>>")
    merged = spans.groupBy("key").agg(F.array_sort(F.collect_set("span")).alias("spans")).select("key", F.aggregate("spans", none, join_up).alias("passages"))
    long = merged.select("key", F.filter("passages", lambda p: p["end_word"] - p["first_word"] >= least_words).alias("passages")).where(F.size("passages") > 0)
    words = F.aggregate("passages", F.lit(0), lambda n, p: n + p["end_word"] - p["first_word"])
    return long.join(holders, "key").select(F.col("key").alias(key), words.alias("repeated_words"), "passages", "first_holder")
