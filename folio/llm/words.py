"""Words of many texts as hash arrays, worked out a batch at a time."""

from __future__ import annotations

import re

import numpy as np

#: Odd, so that it has an inverse modulo 2**64.
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)

# Punctuation beyond ASCII, and letters of scripts that write words without spaces.
_PUNCTUATION = re.compile("[\u00a0-\u00a9\u00ab-\u00b1\u00b4\u00b6-\u00b8\u00bb\u00bf\u2000-\u206f\u3000-\u3004\u3008-\u3020\u3030\ufe30-\ufe4f\uff01-\uff0f\uff1a-\uff20\uff3b-\uff40\uff5b-\uff65]+")
_UNSPACED = re.compile("([\u3041-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff])")

# Letters (lower-cased), digits and all bytes of longer characters are parts of words.
_NORMAL = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))


def _powers(base: int, size: int) -> np.ndarray:
    out = np.full(size, base, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers, one to one."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _spaced(text: str) -> str:
    """A text whose words are apart by ASCII characters."""
    return text if text.isascii() else _UNSPACED.sub(r" \1 ", _PUNCTUATION.sub(" ", text))


def word_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all words of all texts, and where each text's words start.

    The second array has one entry more than there are texts.  A word is a run of
    letters and digits, or a single character where words are written without spaces;
    case and punctuation, also typographic, don't count.  A word's hash is a
    polynomial over its bytes, taken from running sums over the whole batch.
    """
    encoded = [_spaced(t).lower().encode("utf-8", "replace") for t in texts]
    raw = np.frombuffer((b" " + b" ".join(encoded) + b" ").translate(_NORMAL), dtype=np.uint8)
    inside = raw != 32
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    starts, ends = edges[::2], edges[1::2]
    sums = np.cumsum((raw.astype(np.uint64) + np.uint64(1)) * _powers(_BASE, len(raw)), dtype=np.uint64)
    hashes = mix((sums[ends - 1] - sums[starts - 1]) * _powers(_INVERSE, len(raw))[starts])
    text_at = np.cumsum([1] + [len(e) + 1 for e in encoded])
    return hashes, np.searchsorted(starts, text_at)
