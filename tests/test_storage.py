"""Readers on real files: awkward names, whole-file reads, ledgers and a file stream."""

import json
import os

from pathlib import Path

from folio.sinks.keyed_files import write_keyed_files
from folio.plans import runs
from folio.sources import files as src
from folio.streaming import streams


def make(root, rel, data: bytes):
    path = os.path.join(root, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as f:
        f.write(data)


def test_documents_and_results_from_storage(spark, scratch):
    root = f"{scratch}/in"
    make(root, "a b%1+x.pdf", b"%PDF-1")
    make(root, "k=v/c.png", b"png")
    make(root, "_hid.pdf", b"x")
    make(root, "z.pdf", b"")
    make(root, "B.PDF", b"up")
    # A made-up result envelope written over several lines, as the service stores it.
    make(root, "a b%1+x_7.completed.json", json.dumps({"id": 7, "response": {"result": {"METADATA": {"pagesProcessed": 3}, "RESULT": [{"OriginDocumentPage": 2}]}}}, indent=2).encode())
    make(root, "k=v/c_8.error.json", b"{}")
    docs = {r.path: r for r in src.scan_documents(src.list_document_files(spark, root)).collect()}
    assert set(docs) == {f"file:{root}/a b%1+x.pdf", f"file:{root}/k=v/c.png"}
    stored = src.read_result_files(spark, root, recursive=True)
    paths = sorted(r.result_path for r in stored.collect())
    assert paths == [f"file:{root}/a b%1+x_7.completed.json", f"file:{root}/k=v/c_8.error.json"]
    assert stored.count() == 2
    index = src.index_results(stored)
    kept = {r.path for r in src.scan_documents(src.list_document_files(spark, root)).join(index.filter("state = 'completed'").select("dir", "stem"), ["dir", "stem"], "left_anti").collect()}
    assert kept == {f"file:{root}/k=v/c.png"}
    top_only = src.read_result_files(spark, root)
    assert [r.result_path for r in top_only.collect()] == [f"file:{root}/a b%1+x_7.completed.json"]


def test_ledger_text_line_numbers(spark, scratch):
    make(scratch, "ledger/host1.txt", b"1 /x/a b.pdf\n\n2\n3 /x/c.pdf \r\n")
    lines = src.read_ledger_text(spark, f"{scratch}/ledger").orderBy("line_no").collect()
    assert [(r.line_no, r.value) for r in lines] == [(1, "1 /x/a b.pdf"), (2, ""), (3, "2"), (4, "3 /x/c.pdf \r"), (5, "")]
    assert [(r.job_id, r.path) for r in src.read_ledger(src.read_ledger_text(spark, f"{scratch}/ledger")).orderBy("line_no").collect()] == [("1", "/x/a b.pdf"), ("3", "/x/c.pdf")]


def test_file_stream_of_documents(spark, scratch):
    root = f"{scratch}/in"
    make(root, "a.pdf", b"1")
    index = src.index_results(spark.createDataFrame([], "result_path string"))
    ledger = src.read_ledger(spark.createDataFrame([], "ledger_file string, line_no long, value string"))
    out, ck = f"{scratch}/out", f"{scratch}/ck"
    streams.stream_new_documents(src.stream_document_files(spark, root), index, ledger, out, ck)
    make(root, "b.png", b"2")
    got = streams.stream_new_documents(src.stream_document_files(spark, root), index, ledger, out, ck)
    assert sorted(r.path for r in got.collect()) == [f"file:{root}/a.pdf", f"file:{root}/b.png"]


def test_collection_from_ledger_files(spark, scratch):
    make(scratch, "ledger/host1.txt", b"7 /in/box/a.pdf\n")
    polls = spark.createDataFrame(
        [(1, "7", 200, '{"state": "completed"}')], "poll_id long, job_id string, http_status int, body string"
    ).selectExpr("*", "timestamp'2026-03-01 00:00:00' AS polled_at")
    collected = runs.get_run(src.read_ledger_text(spark, f"{scratch}/ledger"), polls, f"{scratch}/results", f"{scratch}/ledger2")
    assert [(r.job_id, r.result_path) for r in collected.jobs.collect()] == [("7", "/in/box/a_7.completed.json")]
    assert src.read_ledger_text(spark, f"{scratch}/ledger2").count() == 0


def test_result_catalog_stays_under_one_root(spark, scratch):
    def merge(*names):
        files = spark.createDataFrame([(f"/in/{name}", "{}") for name in names], "result_path string, body string")
        return runs.merge_into_catalog(src.index_results(files), scratch)

    def held():
        return {(r.stem, r.results, r.job_id, r.state) for r in runs.read_catalog(spark, scratch).collect()}

    merge("a_10000001.error.json", "b_10000002.completed.json")
    assert held() == {("a", 1, "10000001", "error"), ("b", 1, "10000002", "completed")}
    for _ in range(2):
        merge("a_10000003.completed.json", "c_10000004.completed.json", "no result.json")
        assert held() == {("a", 2, "10000003", "completed"), ("b", 1, "10000002", "completed"), ("c", 1, "10000004", "completed")}


def test_keyed_files_are_replaced_by_a_repeated_run(spark, scratch):
    rows = [(f"k={i % 7}/part.txt", i, f"é{i}") for i in range(100)]
    lines = spark.createDataFrame(rows, "file string, at int, line string").repartition(5)
    for partitions in (3, 2):
        write_keyed_files(lines, f"{scratch}/out", "at", partitions)
        files = {str(p.relative_to(f"{scratch}/out")): p.read_text(encoding="utf-8") for p in Path(scratch, "out").rglob("*") if p.is_file()}
        assert files.pop("_SUCCESS") == ""
        assert files == {f"k={k}/part.txt": "".join(f"é{i}\n" for i in range(k, 100, 7)) for k in range(7)}
    write_keyed_files(lines.limit(0), f"{scratch}/none", "at", 2)
    assert [p.name for p in Path(scratch, "none").iterdir()] == ["_SUCCESS"]
