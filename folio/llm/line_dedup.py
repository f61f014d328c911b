"""Removal of passages that documents share, by content-defined chunks of lines.

A document's lines are grouped into chunks of a few words.  A rolling hash over the
hashes of the lines says where chunks end, so a shared passage soon falls into the same
chunks wherever it stands.  Chunks that occur more than once in the corpus are compared.
Each is only where a passage may be: from there, the lines before and after are matched
with those of the first copy, and what agrees is removed if it is long enough.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from folio.llm.words import mix
from folio.session import work_folder

#: Lines in the rolling hash.
ROLLING_LINES = 2
#: A line of n words ends a chunk with a chance of n to this; a chunk with so many words ends anyway.
CHUNK_WORDS = 12
#: So many words make a passage.
PASSAGE_WORDS = 50
#: Parts into which the copies of one chunk are dealt, so that no task gets them all.
SHARES = 16


def _hashes(lines: Iterable[str]) -> list[int]:
    return [xxhash.xxh64_intdigest(line.encode("utf-8", "replace")) for line in lines]


def chunk_lines(lines: list[str]) -> list[tuple[int, int]]:
    """Group all lines into chunks: (first line, number of lines).

    Where a chunk ends depends on the lines there.  Only where these give no end for
    ``CHUNK_WORDS`` words, as in rows of one repeated line, it depends on the last end.
    """
    rolling = np.array(_hashes(lines), dtype=np.uint64)
    hashes = rolling.copy()
    for back in range(1, min(ROLLING_LINES, len(lines))):
        rolling[back:] += hashes[:-back] * np.uint64(2 * back + 1)
    chance = (mix(rolling) % np.uint64(CHUNK_WORDS)).tolist()
    chunks, first, total = [], 0, 0
    for at, line in enumerate(lines):
        words = len(line.split())
        total += words
        if chance[at] < words or total >= CHUNK_WORDS or at == len(lines) - 1 or len(lines[at + 1]) >= 2 * PASSAGE_WORDS - 1 and len(lines[at + 1].split()) >= PASSAGE_WORDS:
            chunks.append((first, at + 1 - first))
            first, total = at + 1, 0
    return chunks


def anchors(lines: list[str]) -> list[tuple[int, int]]:
    """Where shared passages are looked for: (first line, number of lines).

    These are the chunks that have words, and from each the shortest row of chunks that
    makes a passage: its parts may each have an earlier copy elsewhere.
    """
    chunks = chunk_lines(lines)
    words = [sum(len(line.split()) for line in lines[first : first + size]) for first, size in chunks]
    found = [chunk for chunk, count in zip(chunks, words) if count]
    end = total = 0
    for start, (first, _) in enumerate(chunks):
        while end < len(chunks) and total < PASSAGE_WORDS:
            total += words[end]
            end += 1
        if total >= PASSAGE_WORDS and end - start > 1 and words[start]:
            found.append((first, sum(chunks[end - 1]) - first))
        total -= words[start]
    return found


def _anchor_hashes(docs: DataFrame) -> DataFrame:
    """(id, first, size, hash) of every anchor of every document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            owner, first, size, digest = [], [], [], []
            for row, text in enumerate(batch.column(1)):
                lines = text.as_py().split("\n")
                for start, count in anchors(lines):
                    owner.append(row)
                    first.append(start)
                    size.append(count)
                    digest.append(xxhash.xxh64_intdigest("\n".join(lines[start : start + count]).encode("utf-8", "replace")))
            hashes = pa.array(np.array(digest, dtype=np.uint64).view(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(owner, pa.int64())), pa.array(first, pa.int32()), pa.array(size, pa.int32()), hashes], names=["id", "first", "size", "hash"])

    return docs.mapInArrow(run, f"id {docs.schema['id'].dataType.simpleString()}, first int, size int, hash long")


def _near(hashes: list[int], words: list[int], places: range) -> list[int]:
    """Hashes of the lines at ``places``, up to those that make a passage; an empty line counts as a word."""
    found, total = [], 0
    for at in places:
        found.append(hashes[at])
        total += max(1, words[at])
        if total >= PASSAGE_WORDS:
            break
    return found


def _anchor_texts(docs: DataFrame) -> DataFrame:
    """(id, first, size, content, before, after) for the ``spans`` of each document.

    ``content`` is the text, or the SHA-256 digest where that is shorter than a passage.
    ``before`` and ``after`` are hashes of the lines around it, the nearest first.
    They are only compared with those at one other place, so 64 bits are enough.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                lines = batch.column("text")[row].as_py().split("\n")
                hashes, words = np.array(_hashes(lines), dtype=np.uint64).view(np.int64).tolist(), [len(line.split()) for line in lines]
                spans = [(span["first"], span["size"]) for span in batch.column("spans")[row].as_py()]
                content = []
                for first, size in spans:
                    text = "\n".join(lines[first : first + size])
                    content.append(f"text {text}" if sum(words[first : first + size]) < PASSAGE_WORDS else f"digest {hashlib.sha256(text.encode('utf-8', 'replace')).hexdigest()}")
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("id").take(pa.array([row] * len(spans), pa.int64())),
                        pa.array([first for first, _ in spans], pa.int32()),
                        pa.array([size for _, size in spans], pa.int32()),
                        pa.array(content, pa.string()),
                        pa.array([_near(hashes, words, range(first - 1, -1, -1)) for first, _ in spans], pa.list_(pa.int64())),
                        pa.array([_near(hashes, words, range(first + size, len(lines))) for first, size in spans], pa.list_(pa.int64())),
                    ],
                    names=["id", "first", "size", "content", "before", "after"],
                )

    kind = docs.schema["id"].dataType.simpleString()
    return docs.select("id", "text", "spans").mapInArrow(run, f"id {kind}, first int, size int, content string, before array<long>, after array<long>")


def _stored(rows: DataFrame) -> DataFrame:
    """Write rows to the shared work folder and read them again, each reader its own columns."""
    path = work_folder(rows.sparkSession, "line-dedup")
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def _by_document(spans: DataFrame) -> DataFrame:
    return spans.groupBy("id").agg(F.collect_set(F.struct("first", "size")).alias("spans"))


def _agreeing(one: str, other: str) -> Column:
    """The number of entries at the start of two arrays that are equal."""
    same = F.zip_with(one, other, lambda a, b: a.eqNullSafe(b))
    differs = F.array_position(same, F.lit(False)).cast("int")
    return F.when(differs > 0, differs - 1).otherwise(F.size(same))


def _without(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Texts without the lines of those spans that make a passage, and the number of lines removed."""
    out = []
    for text, shared in zip(texts.to_pylist(), spans.to_pylist()):
        gone: set[int] = set()
        if shared and text is not None:
            lines = text.split("\n")
            before = [0, *np.cumsum([len(line.split()) for line in lines]).tolist()]
            for first, end in {(span["first"], span["first"] + span["size"]) for span in shared}:
                if before[end] - before[first] >= PASSAGE_WORDS:
                    gone.update(range(first, end))
            text = "\n".join(line for at, line in enumerate(lines) if at not in gone) if gone else text
        out.append({"text": text, "removed": len(gone)})
    return pa.array(out, pa.struct([("text", pa.string()), ("removed", pa.int32())]))


def remove_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", removed_col: str = "removed_lines") -> DataFrame:
    """Take repeated passages out of ``text_col`` and add the number of lines removed.

    A passage is a row of whole lines with ``PASSAGE_WORDS`` words or more.  Of equal
    ones, that in the document with the smallest id, there the first, stays, but for
    lines that an even earlier passage has too: the first copy of every
    line is kept.  So of two copies of a document, the later one may end up empty.  Rows
    stay: none is dropped or added, and other columns are passed on.  Rows that
    repeat id and text count as one document and are treated alike.  Null texts stay
    null.  Rows with a null id can't be told apart and stay as they are.

    A passage is missed if no chunk lies in it whole, which needs short lines
    all through it, or if other short lines before it put its chunks out of step.
    """
    # Rows may share an id but not a text, so both name a document.  Ids still decide which copy is first.
    document = F.struct(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"))
    texts = docs.filter(F.col(id_col).isNotNull() & F.col(text_col).isNotNull()).select(document.alias("id"), F.col(text_col).alias("text"))
    hashed = _stored(_anchor_hashes(texts))
    repeated = hashed.groupBy("hash").agg(F.count("*").alias("times")).filter("times > 1").select("hash")
    candidates = _by_document(hashed.join(repeated, "hash", "left_semi"))
    # Equal hashes only suggest equal lines: the texts decide.
    compared = _stored(_anchor_texts(texts.join(candidates, "id")))
    place = F.struct("id", "first")
    kept = compared.groupBy("content").agg(F.min(F.struct("id", "first", "before", "after")).alias("kept"), F.max(place).alias("other")).filter(F.struct("kept.id", "kept.first") < F.col("other"))
    # Each copy then looks up the place kept, by digest: no text moves, and a chunk with
    # very many copies is spread over several tasks.
    digest = F.sha2("content", 256).alias("digest")
    lookup = kept.select(digest, "kept", F.explode(F.sequence(F.lit(0), F.lit(SHARES - 1))).alias("share"))
    copies = compared.select(digest, "id", "first", "size", "before", "after", F.pmod(F.xxhash64("id", "first"), F.lit(SHARES)).cast("int").alias("share"))
    later = copies.join(lookup, ["digest", "share"]).filter(place != F.struct("kept.id", "kept.first"))
    back, on = _agreeing("before", "kept.before"), _agreeing("after", "kept.after")
    shared = _by_document(later.select("id", (F.col("first") - back).alias("first"), (F.col("size") + back + on).alias("size")))
    # Columns are taken from their own table, so no name of theirs can clash.
    column = {name: docs[f"`{name}`"] for name in docs.columns}
    cleaned = F.arrow_udf(_without, "text string, removed int")(column[text_col], shared["spans"])
    same = F.struct(column[id_col].alias("id"), F.xxhash64(column[text_col]).alias("text_hash")) == shared["id"]
    result = column | {text_col: cleaned.text, removed_col: cleaned.removed}
    return docs.join(shared, same, "left").select(*[value.alias(name) for name, value in result.items()])
