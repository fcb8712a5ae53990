"""A folder tree of markdown notes as a table of (path, text).

Spark's file sources skip names starting with ``_`` or ``.`` and cannot read empty files as
text rows, but every ``.md`` file is a note.  So tasks list the tree, one per top-level folder,
the paths found are dealt over all tasks, and those read the files, also if all lie in one
folder.  Listing and reading go through Arrow's file systems, so the folder may be local or any
shared store that they know by its address (``hdfs://``, ``s3://``, ``gs://``).
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from spark_dwh.session import ship_package


def _files(infos: list[fs.FileInfo], suffix: str) -> list[str]:
    return [info.path for info in infos if info.type == fs.FileType.File and info.path.endswith(suffix)]


def read_markdown(spark: SparkSession, root: str, suffix: str = ".md") -> DataFrame:
    """Every file at any depth whose name ends in ``suffix`` (case-sensitive), whole and unchanged."""
    ship_package(spark)
    store, base = fs.FileSystem.from_uri(root)
    base = base.rstrip("/")
    top = store.get_file_info(fs.FileSelector(base))

    def list_folder(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = fs.FileSystem.from_uri(root)
        for batch in batches:
            for folder in batch["path"].to_pylist():
                found = _files(store.get_file_info(fs.FileSelector(folder, recursive=True)), suffix)
                yield pa.RecordBatch.from_arrays([pa.array(found, pa.string())], ["path"])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = fs.FileSystem.from_uri(root)
        for batch in batches:
            for path in batch["path"].to_pylist():
                with store.open_input_stream(path) as file:
                    text = file.read().decode("utf-8")
                yield pa.RecordBatch.from_arrays([pa.array([path[len(base) + 1:]]), pa.array([text])], ["path", "text"])

    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    folders = spark.createDataFrame([(info.path,) for info in top if info.type == fs.FileType.Directory], "path string")
    paths = folders.repartition(parts, "path").mapInArrow(list_folder, "path string").union(
        spark.createDataFrame([(path,) for path in _files(top, suffix)], "path string"))
    return paths.repartition(parts, "path").mapInArrow(read, "path string, text string")
