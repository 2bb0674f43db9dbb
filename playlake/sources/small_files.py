"""Datasets of very many small files: a folder or a file for each value of a column, most with a row or two.

On a local or mounted disk, Hadoop starts a ``chmod`` process for each file, checksum and folder that it makes, which
takes many times as long as writing a small file, and Spark's readers take several milliseconds to open one.  There, tasks
write and read the files themselves; on every other file system Spark does it.  Either way Spark's readers find the same rows.

The functions travel to the executors with the tasks that call them.
"""

from __future__ import annotations

import os
import re
import sys
import uuid
from collections.abc import Callable, Iterator, Sequence
from fnmatch import fnmatchcase
from itertools import groupby
from urllib.parse import quote, unquote, urlsplit

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

cloudpickle.register_pickle_by_value(sys.modules[__name__])

NULL_FOLDER = "__HIVE_DEFAULT_PARTITION__"

#: Tasks hand small files on together, in batches of about so many bytes.
BATCH_BYTES = 1 << 22


def mounted_folder(path: str) -> str | None:
    """The plain path of an existing folder on a local or mounted disk; None for other file systems."""
    parts = urlsplit(path)
    plain = {"": path, "file": unquote(parts.path)}.get(parts.scheme)
    return plain if plain and os.path.isdir(plain) else None


def folder_name(column: str, value: object) -> str:
    """``column=value`` as Spark names the folder of a partition; NULL and empty text share one."""
    text = "" if value is None else str(value)
    return f"{column}=" + (re.sub(r"[\x01-\x1f\x7f\"#%'*/:=?\\{\[\]^]", lambda m: f"%{ord(m[0]):02X}", text) or NULL_FOLDER)


class TextFile:
    """Lines of text, from batches of one text column."""

    def __init__(self, path: str, schema: pa.Schema) -> None:
        self.file = open(path, "wb")

    def write_batch(self, rows: pa.RecordBatch) -> None:
        self.file.writelines((line or b"") + b"\n" for line in rows.column(0).cast(pa.binary()).to_pylist())

    def close(self) -> None:
        self.file.close()


class ParquetFile:
    """Rows of a Parquet file.  It is opened directly, which takes less time than to look for the file system of its path."""

    def __init__(self, path: str, schema: pa.Schema) -> None:
        self.file = pa.OSFile(path, "wb")
        self.writer = pq.ParquetWriter(self.file, schema, store_schema=False)

    def write_batch(self, rows: pa.RecordBatch) -> None:
        self.writer.write_batch(rows)

    def close(self) -> None:
        self.writer.close()
        self.file.close()


def _write_files(rows: DataFrame, root: str, by: Sequence[str], place: Callable[[tuple, int], tuple[str, str]], opened: Callable) -> None:
    """Write each run of rows with equal ``by`` to the file that ``place`` names: its folder below ``root``, and its name.

    A file gets its name once it is complete, and a repeated task replaces the files of the one before.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not os.path.isdir(root):
            raise FileNotFoundError(f"{root} is not shared with this worker")
        task = TaskContext.get().partitionId()
        key = file = unfinished = final = None
        files = 0
        for batch in batches:
            data, at = batch.drop_columns(list(by)), 0
            for found, same in groupby(zip(*[batch.column(c).to_pylist() for c in by])):
                if file is None or found != key:
                    if file is not None:
                        file.close()
                        os.replace(unfinished, final)
                    folder, name = place(found, task)
                    os.makedirs(f"{root}/{folder}", exist_ok=True)
                    key, final, unfinished = found, f"{root}/{folder}/{name}", f"{root}/{folder}/.{uuid.uuid4().hex}"
                    file = opened(unfinished, data.schema)
                    files += 1
                n = sum(1 for _ in same)
                file.write_batch(data.slice(at, n))
                at += n
        if file is not None:
            file.close()
            os.replace(unfinished, final)
        yield pa.RecordBatch.from_pydict({"files": pa.array([files], pa.int64())})

    rows.mapInArrow(write, "files long").agg({"files": "sum"}).collect()


def write_folders(rows: DataFrame, path: str, by: Sequence[str]) -> None:
    """Write ``rows`` as a new Parquet dataset partitioned by ``by``; each partition of ``rows`` is sorted by these columns."""
    rows.limit(0).write.mode("errorifexists").partitionBy(*by).parquet(path)  # the new folder, still without files
    root = mounted_folder(path)
    if root is None:
        rows.write.mode("append").partitionBy(*by).parquet(path)
        return
    _write_files(rows, root, by, lambda key, task: ("/".join(map(folder_name, by, key)), f"part-{task:05d}.parquet"), ParquetFile)


def write_text_files(rows: DataFrame, path: str, by: str) -> None:
    """Write the lines of ``rows`` (``by`` and one text column) into the new folder ``path``, one ``.txt`` file for each ``by``.

    All rows of a file are in one partition of ``rows``, together and in order.
    """
    rows.limit(0).write.mode("errorifexists").partitionBy(by).text(path)
    root = mounted_folder(path)
    if root is None:
        rows.write.mode("append").partitionBy(by).text(path)
        return

    def place(key: tuple, task: int) -> tuple[str, str]:
        # Files keep their folders, since tasks wait for each other to add a file to the same one.
        folder, _, name = re.sub("%2F(?=[^%._])", "/", folder_name(by, key[0])).rpartition("/")
        return folder, f"{name}.txt"

    _write_files(rows, root, [by], place, TextFile)


def _visible(folder: str) -> Iterator[os.DirEntry]:
    """What a folder holds, without the names that Spark's readers skip."""
    with os.scandir(folder) as entries:
        yield from (e for e in entries if e.name[0] != "." and (e.name[0] != "_" or "=" in e.name))


def _listed(folders: DataFrame, found: Callable[[str], Iterator[tuple]], schema: str) -> DataFrame:
    """What ``found`` lists for each folder, dealt over as many tasks as the session has shuffle partitions."""
    names = T.StructType.fromDDL(schema).names

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for folder in batch.column(0).to_pylist():
                rows = []
                for row in found(folder):
                    rows.append(row)
                    if len(rows) == 10_000:
                        yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*rows))), names)
                        rows = []
                if rows:
                    yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*rows))), names)

    n = int(folders.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return folders.mapInArrow(walk, schema).repartition(n, names[0])


def read_folders(spark: SparkSession, root: str, schema: T.StructType, by: Sequence[str]) -> DataFrame:
    """The rows of a Parquet dataset partitioned by ``by`` in the mounted folder ``root``."""
    folders = spark.createDataFrame([(root,)], "folder string")
    for _ in by:
        folders = _listed(folders, lambda folder: ((e.path,) for e in _visible(folder) if e.is_dir()), "folder string")
    stored = T.StructType([f for f in schema if f.name not in by])
    types = to_arrow_schema(stored)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for folder in (f for batch in batches for f in batch.column(0).to_pylist()):
            values = [unquote(part.partition("=")[2]) for part in folder.split("/")[-len(by):]]
            for file in _visible(folder):
                for rows in pq.ParquetFile(file.path).iter_batches(columns=types.names, use_threads=False):
                    keys = [pa.array([None if v == NULL_FOLDER else v] * rows.num_rows, pa.string()) for v in values]
                    columns = [rows.column(f.name).cast(f.type) for f in types]
                    held.append(pa.RecordBatch.from_arrays(columns + keys, [*types.names, *by]))
                    size += rows.nbytes
                    if size >= BATCH_BYTES or len(held) == 10_000:
                        yield from pa.Table.from_batches(held).combine_chunks().to_batches()
                        held, size = [], 0
        if held:
            yield from pa.Table.from_batches(held).combine_chunks().to_batches()

    texts = T.StructType([*stored, *[T.StructField(c, T.StringType()) for c in by]])
    return folders.mapInArrow(read, texts).select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema])


def file_uri(path: str) -> str:
    """The name that Spark's readers give to a file on a mounted disk."""
    unsafe = r"[\x00-\x20\"#%<>?\[\\\]^`{|}\x7f-\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"
    return "file:" + re.sub(unsafe, lambda m: quote(m[0]), os.path.abspath(path))


def list_files(spark: SparkSession, root: str, glob: str) -> DataFrame:
    """Path and size of every file below the mounted folder ``root`` whose name matches ``glob`` (``*`` and ``?`` only)."""

    def files(folder: str) -> Iterator[tuple]:
        below = [folder]
        while below:
            for e in _visible(below.pop()):
                if e.is_dir():
                    below.append(e.path)
                elif fnmatchcase(e.name, glob):
                    yield e.path, e.stat().st_size

    return _listed(spark.createDataFrame([(root,)], "folder string"), files, "path string, size long")


def read_whole_files(files: DataFrame) -> DataFrame:
    """source_file and content of each file of :func:`list_files`."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, contents, size = [], [], 0

        def together() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(names, pa.string()), pa.array(contents, pa.binary())], ["source_file", "content"])

        for path in (p for batch in batches for p in batch.column("path").to_pylist()):
            with open(path, "rb") as file:
                contents.append(file.read())
            names.append(file_uri(path))
            size += len(contents[-1])
            if size >= BATCH_BYTES or len(names) == 10_000:
                yield together()
                names, contents, size = [], [], 0
        yield together()

    return files.mapInArrow(read, "source_file string, content binary")
