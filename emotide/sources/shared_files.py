"""Binary files in the shared work folder, opened inside tasks."""

from __future__ import annotations

import posixpath
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import NativeFile, fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emotide.session import ensure_importable

BLOCK = 1 << 23


def _resolve(path: str) -> tuple[fs.FileSystem, str]:
    # Spark's paths are not encoded, but these addresses are
    return fs.FileSystem.from_uri(quote(path, safe="/:@?=&")) if ":" in path.split("/")[0] else (fs.LocalFileSystem(), path)


def create(path: str) -> NativeFile:
    """Open a new file for writing, with its folder."""
    system, name = _resolve(path)
    system.create_dir(posixpath.dirname(name), recursive=True)
    return system.open_output_stream(name, compression=None)


def open_file(path: str) -> NativeFile:
    """Open a file for reading from any position."""
    system, name = _resolve(path)
    return system.open_input_file(name)


def store_files(files: DataFrame, folder: str) -> None:
    """Write rows of (file_name, content) as files below a folder, in parallel."""
    ensure_importable(files.sparkSession)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch.column("file_name").to_pylist(), batch.column("content")):
                with create(f"{folder}/{name}") as file:
                    file.write(content.as_py())
            yield batch.select(["file_name"])

    rows = files.select("file_name", F.col("content").cast("binary").alias("content"))
    rows.mapInArrow(write, "file_name string").count()


def join_files(spark: SparkSession, parts: str, out: str, opening: bytes, separator: bytes, closing: bytes) -> None:
    """Join the part files in each folder of ``parts`` to a single file in the same folder of ``out``.

    Every line of the parts ends with ``separator``, of which the last one is left out.
    The text is copied in blocks, so that a file may have any size.
    """
    ensure_importable(spark)

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                with create(f"{out}/{row['folder']}/part-00000.txt") as joined:
                    joined.write(opening)
                    for number, name in enumerate(row["names"], 1):
                        with open_file(f"{parts}/{row['folder']}/{name}") as part:
                            left = part.size() - len(separator) * (number == len(row["names"]))
                            while left:
                                block = part.read(min(left, BLOCK))
                                joined.write(block)
                                left -= len(block)
                    joined.write(closing)
            yield batch.select(["folder"])

    path = F.split("path", "/")
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(parts)
    files = files.select(F.element_at(path, -2).alias("folder"), F.element_at(path, -1).alias("name"))
    in_order = F.array_sort(F.collect_list(F.struct(F.length("name").alias("size"), "name")))["name"]
    folders = files.groupBy("folder").agg(in_order.alias("names")).repartition(4 * spark.sparkContext.defaultParallelism)
    folders.mapInArrow(join, "folder string").count()
