"""Missing pages and prefix matching against plain versions that try everything."""

import random

import pytest

from folio.operators import audits, intake, results
from folio.sources import files as src
from test_plans import plan_of


def hidden(path, result):
    """The legacy rule, word by word."""
    folder, _, name = path.rpartition("/")
    at, _, result_name = result.rpartition("/")
    inside = at == folder or folder and at.startswith(folder + "/")
    return bool(inside) and result_name.endswith(".completed.json") and result_name.startswith(name.rpartition(".")[0])


@pytest.mark.parametrize("partitions", ["1", "7"])
def test_prefix_matching_equals_trying_all_pairs(spark, partitions):
    chance = random.Random(11)
    folders = ["/a", "/a/b", "/a/b/c", "/ab", "a", "a/b", "/a/b c"]
    stem = lambda: "".join(chance.choices("ab1é%_", k=chance.randint(1, 4)))
    docs = sorted({f"{chance.choice(folders)}/{stem()}.pdf" for _ in range(300)} | {"scans/scan1.pdf", "scans/scan2.pdf"})
    found = sorted({f"{chance.choice(folders)}/{stem()}_{stem()}.{chance.choice(['completed', 'completed', 'error'])}.json" for _ in range(60)} | {"scans/sub/scan1_7.completed.json"})
    listing = spark.createDataFrame([(p, 1) for p in docs], "path string, length long")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        kept = intake.skip_completed_prefix(src.scan_documents(listing), spark.createDataFrame([(r,) for r in found], "result_path string"))
        kept = {r.path for r in kept.collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    names = {r.path for r in src.scan_documents(listing).collect()}
    expected = {p for p in names if not any(hidden(p, r) for r in found)}
    assert kept == expected and 0 < len(kept) < len(names)


def body(pages, named):
    records = ",".join(f'{{"OriginDocumentPage": {page}}}' for page in named)
    return f'{{"response": {{"result": {{"METADATA": {{"pagesProcessed": {pages}}}, "RESULT": [{records}]}}}}}}'


def test_gaps_equal_trying_all_pages(spark, monkeypatch):
    monkeypatch.setattr(audits, "PIECE", 3)
    chance = random.Random(5)
    made = [(chance.randint(-1, 15), chance.choices([-1, 0, *range(1, 18)], k=chance.randint(0, 12))) for _ in range(80)]
    parsed = results.parse_results(spark.createDataFrame([(str(i), body(*m)) for i, m in enumerate(made)], "result_path string, body string"))
    for last_too in (False, True):
        expected = sorted((str(i), page) for i, (pages, named) in enumerate(made) for page in range(1, pages + last_too) if page not in named)
        assert sorted((r.result_path, r.page) for r in audits.missing_pages(parsed, last_too).collect()) == expected
    covered = {int(r.result_path): (r.pages_with_records, r.missing_pages) for r in audits.page_coverage(parsed).collect()}
    assert covered == {i: (len(set(named)), sum(page not in named for page in range(1, pages + 1))) for i, (pages, named) in enumerate(made)}


def test_an_absurd_page_count_stops_nothing(spark):
    files = spark.createDataFrame([("a", body(2147483647, [2, 5])), ("b", body(3, [1]))], "result_path string, body string")
    parsed = results.parse_results(files)
    assert {r.result_path: r.missing_pages for r in audits.page_coverage(parsed).collect()} == {"a": 2147483645, "b": 2}
    pages = audits.missing_pages(parsed)
    assert pages.filter("result_path = 'b'").collect() == [("b", 2)]
    assert [r.page for r in pages.limit(4).collect()] == [1, 3, 4, 6]
    assert "array_except" not in plan_of(pages)
