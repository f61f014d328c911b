"""Near-duplicate documents by SimHash fingerprints and ball hashing.

A fingerprint sums up a text's word shingles in 64 bits; texts that share most
shingles differ in few bits.  To find all fingerprints within a radius without
comparing all of them, every fingerprint is sent to all variants of itself within
half the radius: two fingerprints within the radius meet in the middle, on a
variant that both reach.
"""

from __future__ import annotations

from itertools import accumulate, combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from folio.llm.components import connected_components

BITS = 64
SEED = 42
_BYTE_PLACES = np.arange(8, dtype=np.uint16) * 256
_BITS_OF_BYTE = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)


def fingerprint_text(text: str | None, shingle_words: int = 3) -> int:
    """The unsigned SimHash of a text's word shingles, repeats included.

    Words are split at ASCII white space after lower-casing A-Z.  A text with
    fewer words than a shingle counts as one shingle; a text without words (or
    null) has fingerprint 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(map(len, words), lambda end, size: end + 1 + size))
    starts = [0, *(end + 1 for end in ends)]
    digest = xxhash.xxh64_digest
    ones, count = np.zeros(BITS, dtype=np.int64), max(1, len(words) - shingle_words + 1)
    for block in range(0, count, 1 << 16):
        spans = zip(starts[block : min(count, block + (1 << 16))], ends[min(block + shingle_words, len(words)) - 1 :])
        hashes = np.frombuffer(b"".join([digest(joined[s:e], SEED) for s, e in spans]), dtype=np.uint8)
        # Count the values of each byte, then the ones in them: fewer steps than counting bits.
        values = np.bincount((hashes.reshape(-1, 8) + _BYTE_PLACES).ravel(), minlength=8 * 256)
        ones += (values.reshape(8, 256) @ _BITS_OF_BYTE).ravel()
    return int.from_bytes(np.packbits(ones * 2 > count).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Return (id column, fp): one fingerprint per row, as a signed 64-bit integer."""

    @pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint_text(t, shingle_words) for t in texts], dtype=np.uint64).view(np.int64))

    return docs.select(F.col(id_col), simhash(F.col(text_col)).alias("fp"))


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >= 1 << (BITS - 1) else value


def _flips(positions: range | list[int], radius: int) -> list[int]:
    """All bit patterns with at most ``radius`` ones among the given positions."""
    return [_signed(sum(1 << p for p in chosen)) for size in range(radius + 1) for chosen in combinations(positions, size)]


def _with_company(prints: DataFrame, radius: int) -> DataFrame:
    """Keep the fingerprints that may have another one within an odd ``radius``.

    Of the differing bits of a pair, at least one lies in one of three parts of
    the fingerprint.  With that part left out, at most ``radius - 1`` bits differ,
    so the pair meets on variants within half of that: far fewer than the
    variants of whole fingerprints, which only those kept here have to emit.
    """
    views = []
    for part in range(3):
        inside = [p for p in range(BITS) if p % 3 == part]
        outside = [p for p in range(BITS) if p % 3 != part]
        tag = sum(1 << p for p in inside[: part + 1])
        views += [(_signed(sum(1 << p for p in outside)), flip ^ _signed(tag)) for flip in _flips(outside, radius // 2)]
    emitted = prints.select("fp", F.explode(F.array(*[F.col("fp").bitwiseAND(F.lit(m)).bitwiseXOR(F.lit(f)) for m, f in views])).alias("variant"))
    met = Window.partitionBy("variant").orderBy("fp")
    neighbours = emitted.select("fp", F.lag("fp").over(met).alias("lower"), F.lead("fp").over(met).alias("higher"))
    return neighbours.filter("lower is not null or higher is not null").select("fp").distinct()


def links_within(prints: DataFrame, radius: int) -> DataFrame:
    """Return links (fp, hub) that connect all fingerprints within ``radius`` bits.

    ``prints`` holds distinct fingerprints.  On each variant, the smallest
    fingerprint within the lesser half of the radius is the hub; all others that
    reach the variant within the greater half are at most ``radius`` away from it.
    So a variant shared by many yields one link for each of them, not all pairs,
    and whatever lies within the radius ends up connected.
    """
    near, far = radius // 2, radius - radius // 2
    # A few small rows make very many variants: spread them by number, not by size.
    tasks = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = prints.repartition(tasks, "fp")
    candidates = _with_company(spread, radius).repartition(tasks, "fp") if radius % 2 else spread
    flips = F.array(*[F.lit(flip) for flip in _flips(range(BITS), far)])
    emitted = candidates.select("fp", F.explode(flips).alias("flip")).select(
        "fp", F.col("fp").bitwiseXOR(F.col("flip")).alias("variant"), (F.bit_count("flip") <= near).alias("close")
    )
    hub = F.min(F.when(F.col("close"), F.col("fp"))).over(Window.partitionBy("variant"))
    return (
        emitted.select("fp", hub.alias("hub"))
        .filter((F.col("fp") != F.col("hub")) & (F.bit_count(F.col("fp").bitwiseXOR(F.col("hub"))) <= radius))
        .distinct()
    )


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_distance: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Return (id, fingerprint, component_id) for every row of ``docs``.

    ``fingerprint`` is 16 lower-case hex digits.  ``component_id`` is the smallest
    id that can be reached over links of at most ``max_distance`` differing bits,
    the row's own id included.  Texts without words (null, empty, blank) have
    fingerprint 0 and are linked like any other.  Repeated rows come back as often
    as they went in; a row with a null id gets the component of its fingerprint, which
    is null if no row of the group has an id.
    Other columns of ``docs`` are not read, so their names don't matter.
    """
    marked = fingerprints(docs, shingle_words, id_col, text_col).toDF("id", "fp").checkpoint()
    prints = marked.groupBy("fp").agg(F.min("id").alias("first_id")).checkpoint()
    groups = connected_components(links_within(prints.select("fp"), max_distance), "fp", "hub")
    # Fingerprints make up the groups, so rows without an id link others all the same.
    placed = prints.join(groups, F.col("fp") == F.col("node"), "left").select("fp", "first_id", F.coalesce("component", "fp").alias("component"))
    smallest = placed.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = placed.join(smallest, "component").select("fp", "component_id")
    return marked.join(named, "fp", "left").select(F.col("id").alias(id_col), F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")
