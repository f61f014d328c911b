"""Cut places against a plain scan of all units, and exact round trips."""

import hashlib
import random
import re

from pyspark.sql import functions as F

from folio.llm import fill_in_middle as fim


def plain_cut(number, text):
    """(n, form, prefix_chars, middle_chars, output) worked out from the list of all units."""
    units = re.findall("[A-Za-z]+|[^A-Za-z]", text or "", re.S)
    digest = hashlib.sha256(f"1:{number}".encode()).hexdigest()
    first, second, cut, order = (int(digest[8 * i : 8 * i + 8], 16) for i in range(4))
    if not text or re.search("<[PSM]>", text) or cut % 100 >= 90:
        return len(units), "plain", None, None, text or ""
    low, high = sorted((first % (len(units) + 1), second % (len(units) + 1)))
    prefix, middle, suffix = ("".join(part) for part in (units[:low], units[low:high], units[high:]))
    if order % 100 < 20:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def texts():
    chance = random.Random(7)
    made = [None, "", "a", "<P>", "x <M> y", "<", "S>", "é\n\n𝄞 Z" * 30, "a" * 3 * fim.BLOCK, "ab " * fim.BLOCK, "😀" * (fim.BLOCK + 1), "x" * fim.BLOCK + "1"]
    return made + ["".join(chance.choices("aZ <>\n1ß𝄞", k=chance.choice([3, 50, fim.BLOCK, 20_000]))) for _ in range(60)]


def test_cuts_equal_those_of_a_plain_scan(spark):
    rows = [(i, t) for i, t in enumerate(texts())]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumns({"n": F.lit("clash"), "form": F.lit(None).cast("string")})
    cut = fim.fill_in_middle(docs)
    assert {r.doc_id: tuple(r)[1:] for r in cut.collect()} == {i: plain_cut(i, t) for i, t in rows}
    back = cut.select("doc_id", fim.restored(F.col("form"), F.col("output")).alias("text")).collect()
    assert {r.doc_id: r.text for r in back} == {i: t or "" for i, t in rows}


def test_every_place_in_the_tree():
    text = "ab1 " * 3000 + "c" * 10_000 + "é" * 5000
    units = re.findall("[A-Za-z]+|[^A-Za-z]", text)
    tree, at = fim.UnitTree(text), 0
    assert tree.n_units == len(units)
    for number, unit in enumerate(units):
        assert tree.cut_after(number) == at
        at += len(unit)
    assert tree.cut_after(len(units)) == len(text)


def test_repeated_rows_null_ids_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c")] * 2 + [(None, "a b c")], "doc_id long, text string")
    rows = fim.fill_in_middle(docs).collect()
    assert len(rows) == 3 and len({tuple(r) for r in rows}) == 2
    assert fim.fill_in_middle(docs.limit(0)).count() == 0
