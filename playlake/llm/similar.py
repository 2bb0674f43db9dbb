"""Near-duplicate texts: groups linked by Jaccard similarity of word shingles, exactly.

Every text is a set of shingles in one global order, rare ones first and frequent ones last.  Two sets that are
similar enough share a combination of shingles within their extended prefixes, so only those are indexed.  A frequent
shingle is in the prefix only of texts made mostly of frequent ones.  The combination, whose size grows with the
texts, is found by counting what a pair shares: writing out all combinations of a text would take thousands of rows.

A first round links each text with one holder of its shingles, which gathers large groups of near copies.  The second
round pairs up only texts that are still apart, drops pairs whose sizes, shared prefix or bit maps rule them out, and compares the rest set by
set.  Exact copies take part once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlake.llm.components import components
from playlake.llm.storage import stored
from playlake.llm.words import Words, add_up, blocks, mix, runs

#: Bytes of each shingle's hash.
WIDTH = 8
#: Texts that must hold a shingle for it to be frequent: this many, and this share of all.
FREQUENT, FREQUENT_SHARE = 30, 1e-4
#: Slots by which a scan skips texts that no pair names.
SLOTS = 1 << 20
#: Columns of the short bit map (64 slots each) that goes with a text while texts are paired up.
MAP = ["map0", "map1", "map2", "map3"]


def pack(hashes: np.ndarray) -> bytes:
    return hashes.astype("<u8").tobytes()


def unpack(data: bytes) -> np.ndarray:
    return np.frombuffer(data, "<u8")


def parity(shingles: np.ndarray, slots: int) -> np.ndarray:
    """A bit for each slot: whether an odd number of the shingles falls into it.  Two maps differ in no more slots than the sets in shingles."""
    return np.packbits(np.bincount((shingles % np.uint64(slots)).astype(np.int64), minlength=slots) & 1 == 1, bitorder="little")


def shingle_sets(texts: DataFrame, size: int) -> DataFrame:
    """key, n, shingles (packed hashes in order), two prints of the set and its short bit map; without words n is 0."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            words = Words.of(block.column("text"), lower=True)
            hashes = words.hashes()
            at, run = runs(hashes, words.row, size)
            first = np.searchsorted(at, words.first)
            sets, prints, maps = [], np.zeros((2, block.num_rows), np.uint64), np.zeros((len(MAP), block.num_rows), np.int64)
            for row in range(block.num_rows):
                own = run[first[row] : first[row + 1]]
                few = hashes[words.first[row] : words.first[row + 1]]
                if not len(own) and len(few):
                    own = mix((few * (np.arange(1, len(few) + 1, dtype=np.uint64) * np.uint64(2) + np.uint64(1))).sum(keepdims=True))
                own = np.unique(own)
                prints[:, row] = mix(own).sum(), mix(~own).sum()
                maps[:, row] = parity(own, 64 * len(MAP)).view(np.int64)
                sets.append(pack(own))
            columns = [pa.array([len(x) // WIDTH for x in sets], pa.int64()), pa.array(sets, pa.binary()), *(pa.array(x.view(np.int64)) for x in (*prints, *maps))]
            yield pa.RecordBatch.from_arrays([block.column("key"), *columns], ["key", "n", "shingles", "print", "print2", *MAP])

    return texts.mapInArrow(build, "key long, n long, shingles binary, print long, print2 long, " + ", ".join(f"{m} long" for m in MAP))


def frequent_shingles(sets: DataFrame) -> np.ndarray:
    """Shingles that many texts hold, in order.

    Tasks count all their sets and hand over shingles seen three times or more.  Which shingles
    count as frequent decides only the order, never the result.  At most the mean set size / FREQUENT_SHARE are.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, "shingles"):
            _, distinct = np.unique(batch.column("print").to_numpy(), return_index=True)
            data = batch.column("shingles").take(pa.array(distinct)).to_pylist()
            keys = np.sort(unpack(b"".join(data)))
            keys, n = add_up(keys, np.ones(len(keys), np.int64))
            yield pa.RecordBatch.from_arrays([pa.array(keys[n > 2].view(np.int64)), pa.array(n[n > 2])], ["token", "n"])

    least = max(FREQUENT, FREQUENT_SHARE * sets.count())
    counts = sets.select("shingles", "print").mapInArrow(count, "token long, n long").groupBy("token").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
    return np.sort(counts.select("token").toArrow()["token"].to_numpy().view(np.uint64))


def prefixes(sets: DataFrame, frequent: np.ndarray, percent: int) -> DataFrame:
    """token, key and n for each shingle in the extended prefix of each set, rare shingles before frequent ones."""

    known = np.append(frequent, ~np.uint64(0))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, "shingles"):
            size = batch.column("n").to_numpy()
            own = unpack(b"".join(batch.column("shingles").to_pylist()))
            row, first = np.repeat(np.arange(len(size)), size), np.cumsum(size) - size
            often = known[np.searchsorted(known, own)] == own
            order = np.argsort(row * 2 + often, kind="stable")
            reach = size - -(-percent * size // 100) + 1 + (size > 1)
            chosen = order[np.arange(len(own)) - first[row] < reach[row]]
            row = row[chosen]
            yield pa.RecordBatch.from_arrays([pa.array(own[chosen].view(np.int64)), pa.array(batch.column("key").to_numpy()[row]), pa.array(size[row])], ["token", "key", "n"])

    return sets.where("n > 0").select("key", "n", "shingles").mapInArrow(sign, "token long, key long, n long")


def held_twice(tokens: DataFrame) -> DataFrame:
    """Rows whose token has another row: dealt by token and read in order, equal tokens are neighbours."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, joined = None, False
        for batch in batches:
            now = batch if last is None else pa.concat_batches([last, batch])
            if now.num_rows:
                token = now.column("token").to_numpy()
                same = token[1:] == token[:-1]
                wanted = np.append(same, False) | np.append(joined, same)
                yield now.slice(0, now.num_rows - 1).filter(pa.array(wanted[:-1]))
                last, joined = now.slice(now.num_rows - 1), bool(wanted[-1])
        if joined:
            yield last

    return tokens.repartition("token").sortWithinPartitions("token").mapInArrow(keep, tokens.schema)


def bit_maps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """key, n and value: a bit map of about 2n slots."""
    for batch in blocks(batches, "value"):
        out = []
        for data in batch.column("value").to_pylist():
            own = unpack(data)
            width = max(64, 1 << int(2 * len(own)).bit_length())
            out.append(parity(own, width).tobytes())
        yield pa.RecordBatch.from_arrays([batch.column("key"), batch.column("n"), pa.array(out, pa.binary())], ["key", "n", "value"])


def _attach(pairs: DataFrame, table: DataFrame, percent: int) -> DataFrame:
    """Both texts' n and value beside each pair whose sizes allow a link."""
    for side in ("a", "b"):
        pairs = pairs.join(table.select(F.col("key").alias(side), F.col("n").alias(f"n_{side}"), F.col("value").alias(f"value_{side}")), side)
    return pairs.where(100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b"))


def _named(pairs: DataFrame, sets: DataFrame, change: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]] = iter) -> DataFrame:
    """key, n and value (the shingles, or what ``change`` makes of them) of the sets that may be in a pair.

    The scan tests a bit for each of a fixed number of slots, so that few other sets reach the joins.
    """
    slot = lambda key: F.pmod(F.xxhash64(key), F.lit(SLOTS)).cast("int")
    named = np.zeros(SLOTS, bool)
    named[pairs.select(F.explode(F.array(slot("a"), slot("b"))).alias("slot")).distinct().toArrow()["slot"].to_numpy()] = True

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.select(["key", "n", "value"]).filter(pa.array(named[batch.column("slot").to_numpy()]))

    rows = sets.select("key", "n", F.col("shingles").alias("value"), slot("key").alias("slot"))
    return rows.mapInArrow(lambda batches: change(keep(batches)), "key long, n long, value binary")


def sizes_alike(n_a: np.ndarray, n_b: np.ndarray | int, percent: int) -> np.ndarray:
    """Whether sets of these sizes can link: the smaller holds all that they share.  Bit maps can't tell, as a large set fills a small map."""
    return 100 * np.minimum(n_a, n_b) >= percent * np.maximum(n_a, n_b)


def verify(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) that link: 100 * shared shingles >= percent * all of both."""

    def possible(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, "value_a"):
            keep = []
            for x, y, n in zip(batch.column("value_a").to_pylist(), batch.column("value_b").to_pylist(), (batch.column("n_a").to_numpy() + batch.column("n_b").to_numpy()), strict=True):
                x, y = sorted((x, y), key=len)
                y = int.from_bytes(y, "little")
                half = 1 << max(0, y.bit_length())
                size = len(batch) and 8 * len(x)
                while half > 1 << size:
                    y = (y >> size) ^ (y & ((1 << size) - 1))
                    half = 1 << y.bit_length()
                keep.append((int.from_bytes(x, "little") ^ y).bit_count() * (100 + percent) <= (100 - percent) * n)
            alike = sizes_alike(batch.column("n_a").to_numpy(), batch.column("n_b").to_numpy(), percent)
            yield batch.select(["a", "b"]).filter(pa.array(alike & np.array(keep, bool)))

    def similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, "value_a"):
            keep = []
            for x, y in zip(batch.column("value_a").to_pylist(), batch.column("value_b").to_pylist(), strict=True):
                shared = len(np.intersect1d(unpack(x), unpack(y), assume_unique=True))
                keep.append(100 * shared >= percent * ((len(x) + len(y)) // WIDTH - shared))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    near = stored(_attach(pairs, _named(pairs, sets, bit_maps), percent).mapInArrow(possible, "a long, b long"), "pairs")
    return stored(_attach(near, _named(near, sets), percent).mapInArrow(similar, "a long, b long"), "similar-pairs")


def pairs_apart(held: DataFrame, percent: int) -> DataFrame:
    """a, b, n_a, n_b for texts of like size that share a token but no component yet; ``held`` has token, key, n, component and the short bit map.

    Pairs that the bit maps rule out never leave the task, so a large family of texts that are not
    near copies makes few rows.  Tokens are dealt over the tasks and read in order, a group at a time.
    """

    def pair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest: np.ndarray | None = None
        for batch in batches:
            rows = np.stack([batch.column(k).to_numpy() for k in range(batch.num_columns)])
            rows = rows if rest is None else np.concatenate((rest, rows), 1)
            last = int(np.searchsorted(rows[0], rows[0, -1])) if rows.shape[1] else 0
            yield from groups(rows[:, :last])
            rest = rows[:, last:]
        if rest is not None:
            yield from groups(rest)

    def groups(rows: np.ndarray) -> Iterator[pa.RecordBatch]:
        out, size = [], 0
        border = np.flatnonzero(np.diff(rows[0], prepend=rows[0, :1] - 1)) if rows.shape[1] else []
        for begin, end in zip(border, [*border[1:], rows.shape[1]], strict=True):
            _, key, n, component, *_ = rows[:, begin:end]
            maps = rows[4:, begin:end].view(np.uint64)
            if (component == component[0]).all():
                continue
            for i in range(1, end - begin):
                apart = np.flatnonzero((component[:i] != component[i]) & sizes_alike(n[:i], n[i], percent))
                if not len(apart):
                    continue
                differ = np.bitwise_count(maps[:, apart] ^ maps[:, i : i + 1]).sum(0, dtype=np.int64)
                apart = apart[differ * (100 + percent) <= (100 - percent) * (n[apart] + n[i])]
                out.append(np.stack((key[apart], np.full(len(apart), key[i]), n[apart], np.full(len(apart), n[i]))))
                size += len(apart)
                if size > 100_000:
                    yield pa.RecordBatch.from_arrays([*map(pa.array, np.concatenate(out, 1))], ["a", "b", "n_a", "n_b"])
                    out, size = [], 0
        if out:
            yield pa.RecordBatch.from_arrays([*map(pa.array, np.concatenate(out, 1))], ["a", "b", "n_a", "n_b"])

    ordered = held.select("token", "key", "n", "component", *MAP).repartition("token").sortWithinPartitions("token", "key")
    return ordered.mapInArrow(pair, "a long, b long, n_a long, n_b long")


def similar_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = 5, percent: int = 80) -> DataFrame:
    """``key``, n_shingles and component_id (the smallest key reachable by links) of every document.

    A text with fewer than ``size`` words is one shingle; null texts and ones without words have none and
    link with nothing.  Keys are integers; rows that repeat a key are one document.
    """
    sets = stored(shingle_sets(docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text")), size), "shingle-sets")
    same = F.struct(*[F.when(F.col("n") > 0, F.col(c)).otherwise(F.col("key")).alias(c) for c in ("print", "print2")], "n")
    copies = sets.select("key", "n", same.alias("same"))
    holders = stored(copies.groupBy("same").agg(F.min("key").alias("holder")), "distinct-sets")

    tokens = prefixes(sets, frequent_shingles(sets), percent)
    several = stored(held_twice(tokens), "shared-shingles")
    held = several.join(holders.select(F.col("holder").alias("key")), "key", "left_semi")
    counts = held.groupBy("token").agg(F.count("*").alias("texts"), F.min("key").alias("leader")).where("texts > 1")
    shared = stored(held.join(counts, "token"), "shared-shingles")

    star = shared.where("key != leader").groupBy("key", "leader").agg(F.count("*").alias("n")).groupBy("key").agg(F.max_by("leader", F.struct("n", -F.col("leader"))).alias("leader"))
    first = verify(star.select(F.col("leader").alias("a"), F.col("key").alias("b")), sets, percent)
    known = components(first)
    labelled = shared.join(known.withColumnRenamed("node", "key"), "key", "left").withColumn("component", F.coalesce("component", "key")).join(sets.select("key", *MAP), "key")
    reach = lambda n: F.floor((100 - percent) * n / 100) + 2
    both = F.col("n_a") + F.col("n_b")
    left = F.greatest(F.col("n_a") - reach(F.col("n_a")), F.col("n_b") - reach(F.col("n_b")))
    second = pairs_apart(labelled, percent).groupBy("a", "b", "n_a", "n_b").agg(F.count("*").alias("common")).where((F.col("common") + left) * (100 + percent) >= percent * both).select("a", "b")
    links = first.unionByName(verify(stored(second, "pairs"), sets, percent))
    found = components(links).withColumnRenamed("node", "holder")
    label: Column = F.coalesce("component", "holder")
    return copies.join(holders, "same").join(found, "holder", "left").groupBy("key").agg(F.max("n").alias("n_shingles"), F.min(label).alias("component_id")).withColumnRenamed("key", key)
