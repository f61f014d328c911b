"""Fill-in-the-middle training texts: a text is cut in three and its middle moved to the end.

Cuts are counted in units (a run of letters, or any other character).  To find the
one that a cut falls on without listing them all, a text is seen as blocks of fixed
size, whose numbers of units and code points stand in a Fenwick tree.  A descent
through the tree finds the block, and only that block is then searched.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

#: Code points in a block of text.
BLOCK = 4096
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Of a hundred texts, so many are cut; of a hundred cut ones, so many put the suffix first.
CUT_PERCENT, SUFFIX_FIRST_PERCENT = 90, 20


def _unit_starts(text: str, block: int) -> np.ndarray:
    """Where units start in a block of the text, relative to the block."""
    start = block * BLOCK
    before = max(0, start - 1)
    codes = np.frombuffer(text[before : start + BLOCK].encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    letter = (codes | 32) - np.uint32(97) < 26
    inner = letter.copy()
    inner[1:] &= letter[:-1]
    inner[0] = False
    return np.flatnonzero(~inner[start - before :])


class UnitTree:
    """Finds the position in a text at which a unit starts, given its number."""

    def __init__(self, text: str):
        self.text = text
        self.blocks = -(-len(text) // BLOCK)
        self.units, self.points = [0] * (self.blocks + 1), [0] * (self.blocks + 1)
        self.n_units = 0
        for at in range(1, self.blocks + 1):
            count = len(_unit_starts(text, at - 1))
            self.n_units += count
            self.units[at] += count
            self.points[at] += min(BLOCK, len(text) - (at - 1) * BLOCK)
            parent = at + (at & -at)
            if parent <= self.blocks:
                self.units[parent] += self.units[at]
                self.points[parent] += self.points[at]

    def cut_after(self, units: int) -> int:
        """Code points in the first ``units`` units."""
        block = points = 0
        for step in (1 << bit for bit in reversed(range(self.blocks.bit_length()))):
            if block + step <= self.blocks and self.units[block + step] <= units:
                block += step
                units -= self.units[block]
                points += self.points[block]
        return points if block == self.blocks else points + int(_unit_starts(self.text, block)[units])


def draws(seed: int, number: Column) -> Column:
    """Four numbers below 2**32 that depend on a seed and a row's number only."""
    digest = F.sha2(F.concat_ws(":", F.lit(str(seed)), number.cast("string")), 256)
    return F.array(*[F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("long") for i in range(4)])


def _rearrange(text: str, drawn: np.ndarray) -> tuple[int, str, int | None, int | None, str]:
    tree = UnitTree(text)
    n = tree.n_units
    first, second, cut, order = map(int, drawn)
    if not text or cut % 100 >= CUT_PERCENT or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)):
        return n, "plain", None, None, text
    start, end = (tree.cut_after(units) for units in sorted((first % (n + 1), second % (n + 1))))
    prefix, middle, suffix = text[:start], text[start:end], text[end:]
    if order % 100 < SUFFIX_FIRST_PERCENT:
        return n, "spm", start, end - start, f"{SUFFIX}{suffix}{PREFIX}{prefix}{MIDDLE}{middle}"
    return n, "psm", start, end - start, f"{PREFIX}{prefix}{SUFFIX}{suffix}{MIDDLE}{middle}"


def fill_in_middle(docs: DataFrame, seed: int = 1, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Return (id, n, form, prefix_chars, middle_chars, output), one row per document.

    ``form`` is "psm" (prefix, suffix, middle), "spm" (suffix first) or "plain", for
    texts left as they are: a share of all, empty or null ones, and those that hold a
    mark themselves.  The same id is always cut alike, and rows without an id like
    each other; repeated rows repeat.  ``n`` counts units.  Other columns aren't read.
    """

    @pandas_udf("n long, form string, prefix_chars long, middle_chars long, output string")
    def run(texts: pd.Series, drawn: pd.Series) -> pd.DataFrame:
        rows = [_rearrange(text or "", numbers) for text, numbers in zip(texts, drawn)]
        out = pd.DataFrame(rows, columns=["n", "form", "prefix_chars", "middle_chars", "output"])
        return out.astype({"prefix_chars": "Int64", "middle_chars": "Int64"})

    return docs.select(F.col(id_col), run(F.col(text_col), draws(seed, F.col(id_col))).alias("cut")).select(id_col, "cut.*")


def restored(form: Column, output: Column) -> Column:
    """The text that a rearranged output was made of."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}")
    prefix, suffix = F.get(parts, F.when(form == "psm", 1).otherwise(2)), F.get(parts, F.when(form == "psm", 2).otherwise(1))
    return F.when(form == "plain", output).otherwise(F.concat(prefix, F.get(parts, F.lit(3)), suffix))
