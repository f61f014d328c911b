"""Byte-level BPE encoding and decoding of whole texts.

Texts are cut into pieces (words with their leading space, numbers, punctuation,
white space, English contractions) as the usual split pattern of byte-level
vocabularies does, but over arrays of code points, a batch of texts at a time:

1. every code point becomes a class (letter, number, space, ...);
2. every class is a transition function of a small automaton.  Composing the
   functions is associative, so the state before each character comes from
   composing neighbours in doubling steps instead of a loop over characters;
3. state and class say whether a piece starts at the character.

Pieces are then merged by rank, each distinct piece once per worker as long as
it stays in the cache.
"""

from __future__ import annotations

import base64
import os
import unicodedata
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import product
from typing import TypeVar

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, StructField, StructType

T = TypeVar("T", str, bytes | None)

# Classes of characters.
LETTER, NUMBER, OTHER, QUOTE, SPACE, BLANK, ENDING, PAIR, BREAK = range(9)
# States: what the characters so far mean for the next one.
FRESH, AFTER_SPACE, IN_LETTERS, IN_NUMBERS, IN_OTHER, AFTER_QUOTE, IN_PAIR, CONTRACTED, AT_BREAK = range(9)

# Unicode White_Space.
WHITE_SPACE = "\t\n\v\f\r \x85\xa0                　"

#: Code points of text, or decoded bytes, handled at once.
BLOCK = 1 << 18
#: Frequent pieces soon come back after the cache is emptied; more of the rare ones cost memory and save little.
CACHED_PIECES = 1 << 15


def _next_state(state: int, kind: int) -> int:
    if kind == BREAK:
        return AT_BREAK
    if kind == SPACE:
        return AFTER_SPACE
    if kind == BLANK:
        return FRESH
    if kind == NUMBER:
        return IN_NUMBERS
    if kind in (LETTER, ENDING, PAIR):
        if state == AFTER_QUOTE and kind != LETTER:
            return CONTRACTED if kind == ENDING else IN_PAIR
        return CONTRACTED if state == IN_PAIR else IN_LETTERS
    opens = kind == QUOTE and state not in (AFTER_SPACE, IN_OTHER, AFTER_QUOTE)
    return AFTER_QUOTE if opens else IN_OTHER


def _starts_piece(state: int, kind: int) -> bool:
    """Whether a piece starts at a character that is not white space."""
    if state == AFTER_SPACE:
        return False
    if kind == NUMBER:
        return state != IN_NUMBERS
    if kind in (OTHER, QUOTE):
        return state not in (IN_OTHER, AFTER_QUOTE)
    return not (state in (IN_LETTERS, IN_PAIR) or state == AFTER_QUOTE and kind != LETTER)


@lru_cache(maxsize=1)
def _automaton() -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The transition functions closed under composition.

    Returns the composition table (at first * 256 + second), each function's result
    from the break state, whether a function's result depends on where it starts,
    and whether a piece starts (at state * 16 + class).
    """
    states = range(9)
    functions = [tuple(_next_state(s, kind) for s in states) for kind in range(9)]
    # Two classes may act alike; each keeps its own index, so a class is its function.
    index = {f: i for i, f in reversed(list(enumerate(functions)))}
    done = 0
    while done < len(functions):
        size = len(functions)
        for first, second in product(range(size), range(size)):
            if max(first, second) >= done:
                made = tuple(functions[second][s] for s in functions[first])
                if made not in index:
                    index[made] = len(functions)
                    functions.append(made)
        done = size
    compose = np.zeros((len(functions), 256), dtype=np.uint8)
    compose[:, : len(functions)] = [[index[tuple(g[s] for s in f)] for g in functions] for f in functions]
    result = np.array([f[AT_BREAK] for f in functions], dtype=np.uint8)
    open_ended = np.array([len(set(f)) > 1 for f in functions])
    starts = np.array([[kind < 9 and _starts_piece(s, kind) for kind in range(16)] for s in states])
    return compose.ravel(), result, open_ended, starts


@lru_cache(maxsize=1)
def _classes() -> np.ndarray:
    """The class of every code point."""
    major = {"L": LETTER, "N": NUMBER}
    table = np.array([major.get(unicodedata.category(chr(c))[0], OTHER) for c in range(0x110000)], dtype=np.uint8)
    table[[ord(c) for c in WHITE_SPACE]] = BLANK
    table[ord(" ")] = SPACE
    table[ord("'")] = QUOTE
    table[[ord(c) for c in "stmd"]] = ENDING
    return table


def piece_starts(points: np.ndarray, breaks: np.ndarray) -> np.ndarray:
    """Mark where pieces start in code points of several texts.

    ``breaks`` marks the one extra character that ends each text.
    """
    compose, result, open_ended, starts = _automaton()
    kinds = _classes().take(points)
    kinds[breaks] = BREAK
    following = np.append(points[1:], 0)
    pairs = ((points == ord("r")) | (points == ord("v"))) & (following == ord("e")) | (points == ord("l")) & (following == ord("l"))
    kinds[pairs] = PAIR
    scan, width = kinds.copy(), 1
    while width < len(scan) and open_ended.take(scan[width:]).any():
        scan[width:] = compose.take((scan[:-width].astype(np.int32) << 8) | scan[width:])
        width *= 2
    before = np.append(np.uint8(AT_BREAK), result.take(scan[:-1]))
    begins = starts.take((before << 4) | kinds)
    white = (kinds == SPACE) | (kinds == BLANK)
    # White space stays together, but for the last of it before other text.
    follows_white = np.concatenate([[False], white[:-1]])
    text_next = np.append(~(white | breaks)[1:], False)
    begins[white] = (~follows_white | text_next)[white]
    begins[breaks] = True
    return begins


def split_pieces(texts: list[str]) -> list[list[str]]:
    """Each text's pieces, in order; they join to the text."""
    joined = "\0".join(texts) + "\0"
    points = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    breaks = np.zeros(len(points), dtype=bool)
    breaks[np.cumsum([len(t) + 1 for t in texts]) - 1] = True
    begins = np.flatnonzero(piece_starts(points, breaks))
    cuts = begins.tolist()
    pieces = [joined[s:e] for s, e in zip(cuts, cuts[1:])]
    ends = np.flatnonzero(breaks[begins]).tolist()
    return [pieces[s:e] for s, e in zip([0, *(e + 1 for e in ends)], ends)]


def load_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks from a ``.tiktoken`` file."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


class BytePairs:
    """Encodes pieces of text by merge ranks and decodes ids back to bytes."""

    def __init__(self, ranks: dict[bytes, int]):
        # The pattern takes a piece as it is: splitting is done here, not there.
        self.merges = tiktoken.Encoding("pieces", pat_str="(?s:.+)", mergeable_ranks=ranks, special_tokens={})
        self.cache: dict[str, bytes] = {}
        tokens = {rank: token for token, rank in ranks.items()}
        spelled = [tokens.get(rank, b"") for rank in range(max(tokens) + 1)]
        self.sizes = np.array([len(t) for t in spelled])
        self.spelled = np.frombuffer(b"".join(spelled), dtype=np.uint8)
        self.spelled_at = np.cumsum(self.sizes) - self.sizes

    def encode(self, pieces: list[str]) -> bytes:
        """The pieces' ids as little-endian unsigned 32-bit integers."""
        cache = self.cache
        try:
            return b"".join([cache[p] for p in pieces])
        except KeyError:
            pass
        out = []
        for piece in pieces:
            ids = cache.get(piece)
            if ids is None:
                ids = array("I", self.merges.encode_ordinary(piece)).tobytes()
                if len(piece) <= 64:
                    if len(cache) >= CACHED_PIECES:
                        cache.clear()
                    cache[piece] = ids
            out.append(ids)
        return b"".join(out)

    def offsets(self, ids: bytes) -> np.ndarray:
        """Where each token starts in the text's UTF-8 bytes."""
        sizes = self.sizes[np.frombuffer(ids, dtype="<u4")]
        return np.cumsum(sizes) - sizes

    def decode(self, ids: bytes, offsets: bytes) -> bytes:
        """The bytes that the ids stand for, each token copied to its own offset."""
        tokens, at = np.frombuffer(ids, dtype="<u4"), np.frombuffer(offsets, dtype="<u4")
        sizes = self.sizes[tokens]
        source = np.repeat(self.spelled_at[tokens] - at, sizes)
        return self.spelled[source + np.arange(len(source))].tobytes()

    def decode_batches(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Add ``decoded`` to batches with ``ids`` and ``offsets``, handing rows on in runs of about ``BLOCK`` decoded bytes."""
        for batch in batches:
            at = 0
            # One row at a time: a batch's ids as Python objects take several times its memory.
            rows = ((i.as_py(), o.as_py()) for i, o in zip(batch.column("ids"), batch.column("offsets")))
            for decoded in _blocks(None if i is None or o is None else self.decode(i, o) for i, o in rows):
                columns = batch.slice(at, len(decoded)).columns
                yield pa.RecordBatch.from_arrays([*columns, pa.array(decoded, pa.binary())], names=[*batch.schema.names, "decoded"])
                at += len(decoded)


@lru_cache(maxsize=2)
def _coder(path: str) -> BytePairs:
    return BytePairs(load_ranks(path))


def _blocks(texts: Iterable[T]) -> Iterator[list[T]]:
    """Texts or bytes in runs of about ``BLOCK`` in length; a longer one is a run of its own, a null has no length."""
    run, size = [], 0
    for text in texts:
        length = len(text or "")
        if run and size + length > BLOCK:
            yield run
            run, size = [], 0
        run.append(text)
        size += length
    if run:
        yield run


def vocabulary_path(name: str = "byte_bpe_50k.tiktoken", folder: str | None = None) -> str:
    """Path of a rank file in ``folder``, by default the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def encode_texts(docs: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Return (id, ids, offsets) per row: the token ids of the whole text.

    ``ids`` is binary, little-endian unsigned 32-bit integers.  ``offsets`` is
    binary too: the byte position in the text's UTF-8 where each token starts.
    ``ranks_path`` must be readable on every executor.  A null or empty text has
    no tokens.  Rows are independent: repeated rows repeat, null ids stay null.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _coder(ranks_path)
        for batch in batches:
            at = 0
            for texts in _blocks(t.as_py() or "" for t in batch.column(1)):
                ids = [coder.encode(pieces) for pieces in split_pieces(texts)]
                offsets = [coder.offsets(i).astype("<u4").tobytes() for i in ids]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, len(texts)), pa.array(ids, pa.binary()), pa.array(offsets, pa.binary())], names=[id_col, "ids", "offsets"]
                )
                at += len(texts)

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(run, f"`{id_col}` {kind}, ids binary, offsets binary")


def decode_tokens(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """Add ``decoded``, the bytes behind each row's ``ids`` and ``offsets`` (null if either is).

    Whole rows pass through Python. With a function of two columns, Spark would keep
    a batch of rows, ids and all, in memory until their decoded bytes are back.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _coder(ranks_path).decode_batches(batches)

    encoded = encoded.drop("decoded")
    return encoded.mapInArrow(run, StructType([*encoded.schema.fields, StructField("decoded", BinaryType())]))
