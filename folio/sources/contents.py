"""File contents read late: only for chosen files, inside the tasks.

A listing without its ``content`` column costs no reads.  Once a job has chosen its
files by name, ``with_contents`` brings in their bytes.
"""

from __future__ import annotations

import functools
import sys
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame

# Functions of this module run inside Python workers.  Sending them by value
# means executors need pyarrow, not an installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Bytes of files that a task holds before it passes them on.
BYTES_AT_ONCE = 32 << 20


def locate(path: str, stores: dict[str, tuple[fs.FileSystem, str]]) -> tuple[fs.FileSystem, str]:
    """The file system that holds a path, and the path's name there.

    ``path`` is written as Spark lists it: unescaped, with or without a scheme.
    ``stores`` remembers the file systems that were opened.
    """
    scheme, colon, rest = path.partition(":")
    if not colon or "/" in scheme or scheme == "file":
        return fs.LocalFileSystem(), "/" + (rest if scheme == "file" else path).lstrip("/")
    host, _, below = rest.removeprefix("//").partition("/")
    if host not in stores:
        stores[host] = fs.FileSystem.from_uri(f"{scheme}://{host}/")
    store, root = stores[host]
    return store, f"{root.rstrip('/')}/{below}"


def open_file(path: str, stores: dict[str, tuple[fs.FileSystem, str]]) -> bytes | None:
    """The bytes of a file, null if it is gone."""
    store, place = locate(path, stores)
    try:
        with store.open_input_stream(place) as stream:
            return stream.read()
    except FileNotFoundError:
        return None


def _read(batches: Iterator[pa.RecordBatch], names: list[str]) -> Iterator[pa.RecordBatch]:
    stores: dict[str, tuple[fs.FileSystem, str]] = {}
    for batch in batches:
        start, held, contents = 0, 0, []
        for row, path in enumerate(batch.column("path").to_pylist()):
            contents.append(open_file(path, stores))
            held += len(contents[-1] or b"")
            if held >= BYTES_AT_ONCE or row == batch.num_rows - 1:
                part = batch.slice(start, len(contents))
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(contents, pa.binary())], names=[*names, "content"])
                start, held, contents = row + 1, 0, []


def with_contents(chosen: DataFrame, listing: DataFrame) -> DataFrame:
    """Add ``content`` to chosen files, which are named by ``path``.

    If ``listing`` is a table that holds the bytes, they are joined, once.  If it only
    lists names, each task opens its own files, so no bytes are shuffled and no other
    file is read.  ``chosen`` then decides how many tasks read at once, and a file that
    has gone in the meantime has null content.
    """
    if "content" in listing.columns:
        return chosen.join(listing.select("path", "content"), "path")
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in chosen.schema)
    return chosen.mapInArrow(functools.partial(_read, names=chosen.columns), f"{fields}, content binary")
