"""One text file per key, written by a data source of its own.

Spark's file writers make a folder per key, too, but they keep the names of all folders
on the driver and move every file twice.  Here each task goes through its sorted rows
and writes one file after another, so the number of files does not matter.  A file gets
its name only once it is whole, and always the same one: a task or a run that is
repeated replaces its own files.
"""

from __future__ import annotations

import posixpath
import sys
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, WriterCommitMessage
from pyspark.sql.types import StructType

from folio.sources.contents import locate

# Executors get this module by value, so they need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Rows are (file, line): a path below the output folder, and a line of that file.
SCHEMA = "file string, line string"


class KeyedFileWriter(DataSourceArrowWriter):
    def __init__(self, root: str):
        self.root = root

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WriterCommitMessage:
        store, root = locate(self.root, {})
        name = stream = None

        def finish() -> None:
            if stream is not None:
                stream.close()
                store.move(_unfinished(f"{root}/{name}"), f"{root}/{name}")

        for batch in iterator:
            rows = zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())
            for file, lines in groupby(rows, key=lambda row: row[0]):
                if file != name:
                    finish()
                    name = file
                    store.create_dir(posixpath.dirname(f"{root}/{name}"), recursive=True)
                    stream = store.open_output_stream(_unfinished(f"{root}/{name}"))
                stream.write("".join(f"{line}\n" for _, line in lines).encode("utf-8", "surrogatepass"))
        finish()
        return WriterCommitMessage()

    def commit(self, messages: list[WriterCommitMessage | None]) -> None:
        """Mark the output as complete, as Spark's own writers do."""
        store, root = locate(self.root, {})
        store.create_dir(root, recursive=True)
        store.open_output_stream(f"{root}/_SUCCESS").close()


def _unfinished(path: str) -> str:
    """A name that file scans skip."""
    folder, name = posixpath.split(path)
    return f"{folder}/.{name}"


class KeyedFiles(DataSource):
    @classmethod
    def name(cls) -> str:
        return "folio_keyed_files"

    def writer(self, schema: StructType, overwrite: bool) -> DataSourceArrowWriter:
        return KeyedFileWriter(self.options["path"])


def write_keyed_files(lines: DataFrame, root: str, order: str, partitions: int) -> None:
    """Write ``line`` to the file that ``file`` names below ``root``, ordered by column ``order``.

    All lines of a file are dealt to one task.
    """
    spark: SparkSession = lines.sparkSession
    spark.dataSource.register(KeyedFiles)
    dealt = lines.repartition(partitions, "file").sortWithinPartitions("file", order).select("file", "line")
    dealt.write.format(KeyedFiles.name()).mode("append").save(root)
