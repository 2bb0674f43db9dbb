"""Merkle manifest of a dataset: one digest for the whole, and for each row a witness that it belongs.

Rows of a group are leaves in a fixed order, eight nodes make one of the next level, and the groups' roots make the
dataset's root in the same way.  Nodes are appended from left to right.  A completed run of siblings extends the
witnesses of everything below it, so no leaf is looked at again from above.

Runs of leaves that fill whole subtrees are blocks.  A task appends the leaves of one block; the blocks' roots are
appends to the level above, in blocks of their own, until one root a group is left.  A block is bounded, so a group that holds
most of the rows is many blocks.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playlake.llm.storage import stored
from playlake.session import checkpointed

ARITY = 8
#: Levels of a block: it has up to ARITY ** LEVELS leaves.
LEVELS = 4
WITNESS = T.ArrayType(T.StructType().add("left", "string").add("right", "string"))
ABOVE = T.StructType().add("witness", WITNESS).add("subroot", "string").add("root", "string")


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def leaf_digest(*columns: str | Column) -> Column:
    """SHA-256 over the columns in order: each value as its UTF-8 byte count, a colon and its text; null as a dash."""

    def field(column: str | Column) -> Column:
        text = (F.col(column) if isinstance(column, str) else column).cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(field, columns)).cast("binary"), 256)


def proof_digest(witness: str | Column = "witness") -> Column:
    """SHA-256 over all siblings of a witness, from the leaf upwards and from left to right."""
    siblings = F.transform(witness, lambda level: F.concat(level["left"], level["right"]))
    return F.sha2(F.array_join(siblings, "").cast("binary"), 256)


def folded_root(leaf: str | Column, witness: str | Column = "witness") -> Column:
    """The root that a leaf and its witness lead to: the dataset's, if the leaf is the one that was recorded."""
    leaf = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(witness, leaf, lambda node, level: F.sha2(F.concat(level["left"], node, level["right"]).cast("binary"), 256))


class OpenTree:
    """A subtree that grows from left to right, with the witness of each leaf as far as siblings are complete."""

    def __init__(self) -> None:
        #: Nodes of each level whose run is still open: digest, first leaf below and the leaf after the last.
        self.open: list[list[tuple[str, int, int]]] = [[]]
        #: Of each leaf, the siblings to its left and right, from the bottom up.
        self.witnesses: list[list[tuple[str, str]]] = []

    def append(self, leaf: str) -> None:
        at = len(self.witnesses)
        self.witnesses.append([])
        self._add(0, (leaf, at, at + 1))

    def _add(self, level: int, node: tuple[str, int, int]) -> None:
        self.open[level].append(node)
        if len(self.open[level]) == ARITY:
            self._complete(level)

    def _complete(self, level: int) -> None:
        run, self.open[level] = self.open[level], []
        digests = [node[0] for node in run]
        for at, (_, first, end) in enumerate(run):
            siblings = "".join(digests[:at]), "".join(digests[at + 1 :])
            for witness in self.witnesses[first:end]:
                witness.append(siblings)
        if level + 1 == len(self.open):
            self.open.append([])
        self._add(level + 1, (digest("".join(digests)), run[0][1], run[-1][2]))

    def close(self, levels: int) -> str:
        """Complete the open runs of the lowest ``levels`` levels and return the root above them."""
        for level in range(levels):
            if self.open[level]:
                self._complete(level)
        return self.open[levels][0][0]


def _grown(block: pa.Table) -> tuple[OpenTree, str]:
    """The tree over one block's nodes, which are in order, and its root."""
    size, levels = block.column("size")[0].as_py(), 0
    while levels < LEVELS and ARITY**levels < size:
        levels += 1
    tree = OpenTree()
    for leaf in block.column("digest").to_pylist():
        tree.append(leaf)
    return tree, tree.close(levels)


def _placed(nodes: DataFrame, order: list[str]) -> DataFrame:
    """``nodes`` with at (place in its group, from 0) and size (nodes of the group).

    Rows are dealt in ranges of (group, order), so that a large group spreads over tasks; each task's share of a
    group then needs only the number of rows before it.
    """
    count = int(nodes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(c).asc_nulls_first() for c in ["group", *order, "digest"]]
    dealt = checkpointed(nodes.repartitionByRange(count, *keys).sortWithinPartitions(*keys))
    rows = dealt.select("*", F.spark_partition_id().alias("task"), F.monotonically_increasing_id().alias("row"))
    shares = rows.groupBy("group", "task").agg(F.min("row").alias("first"), F.count("*").alias("n"))
    group = Window.partitionBy("group")
    before = F.coalesce(F.sum("n").over(group.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    shares = shares.select("group", "task", (before - F.col("first")).alias("shift"), F.sum("n").over(group).alias("size"))
    return rows.join(shares, ["group", "task"]).withColumn("at", F.col("row") + F.col("shift")).drop("task", "row", "shift")


def _block() -> Column:
    return F.floor(F.col("at") / ARITY**LEVELS).cast("long")


def _block_roots(nodes: DataFrame) -> DataFrame:
    """group, at, size and digest of the level above: one node for each block."""

    def root(block: pa.Table) -> pa.Table:
        block = block.sort_by("at")
        size = -(-block.column("size")[0].as_py() // ARITY**LEVELS)
        return pa.table({"group": block.column("group")[:1], "at": block.column("block")[:1], "size": pa.array([size]), "digest": [_grown(block)[1]]})

    thin = nodes.select("group", "at", "size", "digest", _block().alias("block"))
    return thin.groupBy("group", "block").applyInArrow(root, "group string, at long, size long, digest string")


def _climb(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """The node tables below the groups' roots, lowest first, and those roots."""
    tiers, top = [nodes], stored(_block_roots(nodes), "manifest-blocks")
    while (top.agg(F.max("size")).first()[0] or 0) > 1:
        tiers.append(top)
        top = stored(_block_roots(top), "manifest-blocks")
    return tiers, top


def _extended(nodes: DataFrame, above: DataFrame) -> DataFrame:
    """``nodes`` with their whole witness: the siblings within the block, then the witness that ``above`` has for the block."""
    names = nodes.columns

    def attach(block: pa.Table, parent: pa.Table) -> pa.Table:
        block = block.sort_by("at")
        tree, _ = _grown(block)
        rest = [(level["left"], level["right"]) for level in parent.column("witness")[0].as_py()]
        levels = [level for witness in tree.witnesses for level in (*witness, *rest)]
        ends = np.cumsum([0, *(len(witness) + len(rest) for witness in tree.witnesses)], dtype=np.int32)
        pairs = pa.StructArray.from_arrays([pa.array([level[side] for level in levels], pa.string()) for side in (0, 1)], ["left", "right"])
        out = block.select(names).append_column("witness", pa.ListArray.from_arrays(pa.array(ends), pairs))
        for name in ("subroot", "root"):
            out = out.append_column(name, pa.array([parent.column(name)[0].as_py()] * len(block), pa.string()))
        return out

    schema = T.StructType(nodes.schema.fields + ABOVE.fields)
    left = nodes.withColumn("block", _block()).groupBy("group", "block")
    return left.cogroup(above.withColumnRenamed("at", "block").groupBy("group", "block")).applyInArrow(attach, schema)


def _descend(tiers: list[DataFrame], above: DataFrame) -> DataFrame:
    for nodes in reversed(tiers):
        above = _extended(nodes, above)
    return above


def build_manifest(rows: DataFrame, group: str, order: str, leaf: str = "leaf") -> DataFrame:
    """``rows`` with witness, subroot (the root of the row's group) and root (the dataset's).

    ``leaf`` is each row's digest (see :func:`leaf_digest`).  Leaves of a group ascend by ``order``, ties by leaf, so
    repeated rows are leaves of their own; groups ascend by their UTF-8 text, the null group first.  A group of one row is its leaf.  An empty table has no rows and no
    root.  Other columns are kept; ones named witness, subroot or root are replaced.
    """
    kept = [c for c in rows.columns if c not in ("witness", "subroot", "root")]
    named = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    packed = rows.select(named.alias("group"), F.col(order).alias("order"), F.col(leaf).alias("digest"), F.struct(*kept).alias("kept"))
    tiers, groups = _climb(stored(_placed(packed, ["order"]), "manifest-leaves"))

    # The groups' roots are leaves of one more tree.
    roots = groups.select(F.lit("").alias("group"), F.col("group").alias("name"), "digest")
    tiers_above, top = _climb(stored(_placed(roots, ["name"]), "manifest-groups"))
    none = F.array().cast(WITNESS).alias("witness")
    whole = _descend(tiers_above, top.select("group", "at", none, F.col("digest").alias("subroot"), F.col("digest").alias("root")))
    above = whole.select(F.col("name").alias("group"), F.lit(0).cast("long").alias("at"), "witness", F.col("digest").alias("subroot"), "root")
    return _descend(tiers, stored(above, "manifest-groups")).select("kept.*", "witness", "subroot", "root")
