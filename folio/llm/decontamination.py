"""Benchmark passages in training texts, found through spaced seeds.

A seed is the hash of the words under a fixed mask that ignores some positions, so
a passage is still found when a word there was replaced.  Seeds that a document
shares with a benchmark item give an alignment of the two, which is then verified
word by word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folio.llm.words import mix, word_hashes

#: 1: the word counts, 0: it may differ.  Wherever one word in five differs, at least
#: one of these masks fits between the differing words of ten or more.
MASKS = ("1101111", "111010011", "1100101011", "11110011", "1100010111", "1010110101")
#: Items with fewer words have masks of their own length.
MASKED_WORDS = 10
#: Equal words an overlap must have, or four of five words of a shorter item.
MIN_WORDS = 12
#: What a differing word costs in equal words: at least 4 of 5 words must agree.
MISMATCH = 4
#: Bits of the filter that spares most seeds the shuffle; its size never changes.
FILTER_BITS = 1 << 24


def masks_for(size: int) -> tuple[str, ...]:
    """The masks that find an item of ``size`` words when one word in five differs."""
    if size >= MASKED_WORDS:
        return MASKS
    if size < 5:
        return ("1" * size,) if size else ()
    return ("1" * (size - 1), *("1" * k + "0" + "1" * (size - 1 - k) for k in range(1, size - 1)))


def seeds(words: np.ndarray, masks: tuple[str, ...]) -> tuple[np.ndarray, np.ndarray]:
    """The seeds of a word sequence under some masks, and the position of each."""
    found, places = [], []
    for mask in masks:
        count = len(words) - len(mask) + 1
        if count <= 0:
            continue
        total = np.full(count, int(mask, 2), dtype=np.uint64)
        for offset, used in enumerate(mask):
            if used == "1":
                total += words[offset : offset + count] * np.uint64(2 * offset + 3)
        found.append(mix(total))
        places.append(np.arange(count))
    return (np.concatenate(found), np.concatenate(places)) if found else (np.array([], np.uint64), np.array([], np.int64))


def _slots(found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    size = np.uint64(FILTER_BITS)
    return found % size, (found >> np.uint64(32)) % size


def _item_seeds(items: DataFrame) -> DataFrame:
    """(item_id, words, seeds, places, slots) per benchmark item."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            words, at = word_hashes([t or "" for t in batch["text"]])
            rows = []
            for i, item in enumerate(batch["item_id"]):
                own = words[at[i] : at[i + 1]]
                found, places = seeds(own, masks_for(len(own)))
                rows.append((item, own.view(np.int64), found.view(np.int64), places, np.unique(np.concatenate(_slots(found))).astype(np.int64)))
            yield pd.DataFrame(rows, columns=["item_id", "item_words", "seeds", "places", "slots"])

    kind = items.schema["item_id"].dataType.simpleString()
    return items.mapInPandas(run, f"item_id {kind}, item_words array<long>, seeds array<long>, places array<int>, slots array<long>")


def _filter(items: DataFrame) -> np.ndarray:
    """A bit for every slot in use, packed: 2 MB, however large the benchmark."""
    packed = items.select(F.explode("slots").alias("slot")).groupBy(F.floor(F.col("slot") / 32).alias("at")).agg(F.bit_or(F.expr("shiftleft(1L, cast(slot % 32 as int))")).alias("bits"))
    rows = packed.toPandas()
    bits = np.zeros(FILTER_BITS // 32, dtype=np.uint32)
    bits[rows["at"].to_numpy(dtype=np.int64)] = rows["bits"].to_numpy(dtype=np.int64).astype(np.uint32)
    return np.unpackbits(bits.view(np.uint8), bitorder="little").astype(bool)


def _regions(docs: DataFrame, in_use: np.ndarray, reach: int, masks: tuple[str, ...]) -> DataFrame:
    """Stretches of documents around seeds that pass the filter.

    ``reach`` is the length of the longest item: so far around a seed an overlap
    can extend.
    """
    passing = docs.sparkSession.sparkContext.broadcast(np.packbits(in_use))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.unpackbits(passing.value).astype(bool)
        for batch in batches:
            for low in range(0, batch.num_rows, 200):
                part = batch.slice(low, 200)
                words, at = word_hashes([t or "" for t in part.column(1).to_pylist()])
                found, places = seeds(words, masks)
                one, two = _slots(found)
                hits = np.flatnonzero(bits[one])
                hits = hits[bits[two[hits]]]
                hits = hits[np.argsort(places[hits], kind="stable")]
                owner = np.searchsorted(at, places[hits], side="right") - 1
                cuts = np.flatnonzero((np.diff(places[hits]) > reach) | (np.diff(owner) > 0)) + 1
                rows = []
                for group in np.split(np.arange(len(hits)), cuts) if len(hits) else []:
                    doc, spots = owner[group[0]], places[hits[group]]
                    start, end = max(at[doc], spots[0] - reach), min(at[doc + 1], spots[-1] + 2 * reach)
                    rows.append((doc, start - at[doc], words[start:end].view(np.int64), found[hits[group]].view(np.int64), spots - start))
                columns = list(zip(*rows)) or [[], [], [], [], []]
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column(0).take(pa.array(np.array(columns[0], dtype=np.int64))),
                        pa.array(columns[1], pa.int32()),
                        pa.array(columns[2], pa.list_(pa.int64())),
                        pa.array(columns[3], pa.list_(pa.int64())),
                        pa.array([p.astype(np.int32) for p in columns[4]], pa.list_(pa.int32())),
                    ],
                    names=["doc_id", "start", "words", "seeds", "places"],
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(run, f"doc_id {kind}, start int, words array<long>, seeds array<long>, places array<int>")


def overlap(words: np.ndarray, item: np.ndarray, shift: int) -> tuple[int, int, int]:
    """The best overlap of an item laid over ``words`` from ``shift`` on.

    Returns its equal words, first position in ``words`` and length.  Ends are
    chosen so that equal words, less the cost of differing ones, are most.  If that
    leaves fewer than ``MIN_WORDS``, differing words are spread over the passage, and
    the overlap is the one with most equal words of which four of five agree.
    """
    first, last = max(0, -shift), min(len(item), len(words) - shift)
    equal = words[first + shift : last + shift] == item[first:last]
    worth = np.concatenate([[0], np.cumsum(np.where(equal, 1, -MISMATCH))])
    gain = worth - np.minimum.accumulate(worth)
    end = int(gain.argmax())
    begin = end - int(np.argmin(worth[: end + 1][::-1]))
    if equal[begin:end].sum() < MIN_WORDS:
        # For each begin, the last end up to which equal words make up for differing ones.
        ends = len(equal) - np.searchsorted(np.maximum.accumulate(worth[::-1]), worth)
        agreeing = np.concatenate([[0], np.cumsum(equal)])
        begin = int(np.argmax(agreeing[ends] - agreeing))
        same = np.flatnonzero(equal[begin : ends[begin]])
        begin, end = (begin + int(same[0]), begin + int(same[-1]) + 1) if len(same) else (0, 0)
    return int(equal[begin:end].sum()), first + shift + begin, end - begin


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Return (doc_id, item_id, first_word, n_words, n_equal), one row per document and leaked item.

    An overlap counts from ``MIN_WORDS`` equal words on, or if it has four of five
    words of a shorter item, with at least four of five words equal.  Words are
    compared without case and punctuation.  Items of a few words are found wherever
    they occur, also by chance: ``n_words`` tells such finds.  Null texts
    hold nothing; repeated rows, also of one id, are reported once with their
    longest overlap; a null id is reported as null.
    """
    items = _item_seeds(benchmark.select(F.col(item_col).alias("item_id"), F.col(item_text_col).alias("text"))).checkpoint()
    size = F.size("item_words")
    reach, short = items.agg(F.max(size), F.collect_set(F.when(size < MASKED_WORDS, size))).first()
    masks = tuple(sorted({*MASKS, *(mask for length in short for mask in masks_for(length))}))
    regions = _regions(docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")), _filter(items), reach or 1, masks)
    regions = regions.withColumn("region", F.xxhash64("doc_id", "start", "words")).checkpoint()
    in_docs = regions.select("region", F.explode(F.arrays_zip("seeds", "places")).alias("s")).select("region", "s.seeds", "s.places")
    in_items = items.select("item_id", F.explode(F.arrays_zip("seeds", "places")).alias("s")).select("item_id", "s.seeds", F.col("s.places").alias("item_place"))
    laid = in_docs.join(in_items, "seeds").select("region", "item_id", (F.col("places") - F.col("item_place")).alias("shift")).distinct()

    @F.pandas_udf("equal int, first int, size int")
    def verify(words: pd.Series, item: pd.Series, shift: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([overlap(w, i, s) for w, i, s in zip(words, item, shift)], columns=["equal", "first", "size"])

    found = (
        laid.join(items.select("item_id", "item_words").distinct(), "item_id")
        .join(regions.select("region", "doc_id", "start", "words").dropDuplicates(["region"]), "region")
        .select("doc_id", "item_id", "start", F.size("item_words").alias("item_size"), verify("words", "item_words", "shift").alias("o"))
        .filter(F.col("o.equal") >= F.least(F.lit(MIN_WORDS), F.ceil(F.col("item_size") * MISMATCH / (MISMATCH + 1))))
    )
    best = F.max(F.struct("o.equal", "o.size", (F.col("start") + F.col("o.first")).alias("first"))).alias("best")
    return found.groupBy("doc_id", "item_id").agg(best).select("doc_id", "item_id", F.col("best.first").alias("first_word"), F.col("best.size").alias("n_words"), F.col("best.equal").alias("n_equal"))
