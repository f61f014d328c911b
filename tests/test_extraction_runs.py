"""Model runs that go on after a stop, and contents read late from storage."""

import contextlib
import datetime
import io
import os
import pathlib
import re

import pytest

from folio import queries as Q
from folio.operators import bundles, extraction, intake
from folio.plans import runs
from folio.sources import files as src
from folio.sources.contents import with_contents
from test_plans import plan_of

LEDGER = "ledger_file string, line_no bigint, value string"


def counting_model(log, fails_on=b"\0", dies_on=b"\0"):
    """A model that notes each call in a folder, and may fail on a document or take its worker down."""

    def answer(content, request):
        name = request["request"]["document"]["name"]
        with open(f"{log}/calls", "a") as calls:
            calls.write(f"{name}\n")
        if dies_on in content:
            os._exit(1)
        if fails_on in content:
            raise ValueError("unreadable")
        return {"processedDocument": {"name": name}, "result": {"METADATA": {"pagesProcessed": len(content)}, "RESULT": []}}

    return answer


def calls(log):
    return sorted(pathlib.Path(log, "calls").read_text().split())


def tables(spark, count=12):
    at = datetime.datetime(2026, 5, 1)
    # Made-up contents: the digit tells the documents apart.
    rows = [(f"/in/d{i:02}.pdf", at, 3 + i, f"%PDF {i}".encode()) for i in range(count)]
    files = spark.createDataFrame(rows, "path string, modification_time timestamp, length bigint, content binary")
    no_results = spark.createDataFrame([], "result_path string, body string")
    no_lines = spark.createDataFrame([], LEDGER)
    no_locations = spark.createDataFrame([], "location_id bigint, path string, url string, fields map<string,string>, issued_at timestamp")
    return files, no_results, no_lines, no_locations


def test_restart_asks_only_for_the_rest(spark, scratch):
    files, *others = tables(spark)
    out = f"{scratch}/run"
    half = runs.extraction_outcomes(files.filter("path < '/in/d06.pdf'"), *others, counting_model(scratch, fails_on=b" 3"), out)
    assert half.count() == 6 and len(calls(scratch)) == 6
    every = runs.extraction_outcomes(files, *others, counting_model(scratch), out).collect()
    assert calls(scratch) == [f"d{i:02}.pdf" for i in range(12)]
    assert {r.path[-6:-4]: (r.run, r.state) for r in every} == {f"{i:02}": (1 if i < 6 else 2, "error" if i == 3 else "completed") for i in range(12)}
    again = runs.extraction_outcomes(files, *others, counting_model(scratch), out).collect()
    assert sorted(again) == sorted(every) and len(calls(scratch)) == 12


def test_answers_of_finished_tasks_outlive_a_crash(spark, scratch):
    files, index, ledger, locations = tables(spark)
    documents = src.scan_documents(files.repartitionByRange(6, "path"))
    plan = intake.submission_plan(documents, src.index_results(index), src.read_ledger(ledger), locations)
    with pytest.raises(Exception):
        extraction.answer_all(plan, documents, counting_model(scratch, dies_on=b" 11"), f"{scratch}/run")
    kept = extraction.stored_answers(spark, f"{scratch}/run")
    kept = {r.path[-7:] for r in kept.collect()} if kept is not None else set()
    before = len(calls(scratch))
    answers = extraction.answer_all(plan, documents, counting_model(scratch), f"{scratch}/run")
    assert answers.count() == answers.select("path").distinct().count() == 12
    assert kept and calls(scratch)[0] and len(calls(scratch)) - before == 12 - len(kept)


def test_contents_from_storage(spark, scratch):
    made = {"a b.pdf": b"%PDF one", "100%+é.pdf": b"%PDF two", "sub/c.png": b"png", "done.pdf": b"%PDF done"}
    for name, content in made.items():
        path = pathlib.Path(scratch, "in", name)
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content)
    listed = src.list_document_files(spark, f"{scratch}/in").drop("content")
    documents = src.scan_documents(listed)
    chosen = documents.filter("name != 'done.pdf'").select("path", "name", "ext", "size_bytes")
    fetched = with_contents(chosen, documents)
    assert {r.name: bytes(r.content) for r in fetched.collect()} == {pathlib.Path(n).name: c for n, c in made.items() if n != "done.pdf"}
    gone = spark.createDataFrame([(f"{scratch}/in/gone.pdf",), (f"{scratch}/in/a b.pdf",)], "path string")
    assert {r.path[-8:]: r.content and bytes(r.content) for r in with_contents(gone, documents).collect()} == {"gone.pdf": None, "/a b.pdf": b"%PDF one"}


def test_files_in_storage_never_shuffle_their_bytes(spark, scratch):
    pathlib.Path(scratch, "in").mkdir()
    pathlib.Path(scratch, "in", "a.pdf").write_bytes(b"%PDF")
    _, index, ledger, locations = tables(spark, 1)
    documents = src.scan_documents(src.list_document_files(spark, f"{scratch}/in").drop("content"))
    plan = intake.submission_plan(documents, src.index_results(index), src.read_ledger(ledger), locations)
    shown = plan_of(intake.build_requests(with_contents(plan, documents)))
    # Plans are printed from the last step to the first: nothing is shuffled once files are open.
    opened = shown.index("MapInArrow")
    assert "Exchange" not in shown[:opened] and "Exchange" in shown[opened:]


def test_unplanned_documents_are_not_hashed(spark, sf_small, scratch):
    from folio.sources.tables import Tables

    t = Tables(spark, sf_small)
    documents = src.scan_documents(t.scan_files)
    intake.submission_plan(documents, src.index_results(t.result_files), src.read_ledger(t.ledger_lines), t.upload_locations).write.parquet(f"{scratch}/plan")
    shown = plan_of(intake.build_requests(with_contents(spark.read.parquet(f"{scratch}/plan"), documents)))
    lines = shown.splitlines()
    hashed = next(i for i, line in enumerate(lines) if "md5(" in line)
    joined = next(i for i, line in enumerate(lines) if "Join" in line)
    # Plans are printed from the last step to the first.
    assert hashed < joined
    assert "Exchange hashpartitioning" not in shown
    assert Q.post_run(spark, sf_small).count() == spark.read.parquet(f"{scratch}/plan").count()


def test_bundles_open_only_chosen_files(spark, scratch):
    # Made-up PDFs and results.  Of two results the completed one counts; b.pdf has none.
    made = {"a.pdf": "%PDF a", "b.pdf": "%PDF b", "c.pdf": "%PDF c", "a_1.error.json": "{}", "a_2.completed.json": '{"a": "é"}', "c_3.completed.json": "[", "gone_4.completed.json": "{}"}
    pathlib.Path(scratch, "in").mkdir()
    for name, content in made.items():
        pathlib.Path(scratch, "in", name).write_text(content, encoding="utf-8")
    files, named = src.list_document_files(spark, f"{scratch}/in", "pdf"), src.list_result_files(spark, f"{scratch}/in")
    late = bundles.bundle_results(named, files.drop("content"))
    expected = {("a.pdf", b"%PDF a", '{"a": "é"}'), ("c.pdf", b"%PDF c", "[")}
    assert {(r.path.rsplit("/")[-1], bytes(r.content), r.result_json) for r in late.collect()} == expected
    shown = plan_of(bundles.bundle_results(named, files.drop("content")))
    assert "Exchange" not in shown[: shown.rindex("MapInArrow")]
    written = runs.embed_results_in_pdfs(files.drop("content"), named, f"file:{scratch}/in", f"{scratch}/out")
    assert written.bundles.count() == 2 and written.orphans.count() == 1


def test_bundles_from_tables_shuffle_the_pdfs_once(spark, sf_small):
    conf = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(conf)
    spark.conf.set(conf, "-1")
    try:
        shown = io.StringIO()
        with contextlib.redirect_stdout(shown):
            Q.bundle_results(spark, sf_small).explain("formatted")
    finally:
        spark.conf.set(conf, before)
    lines = shown.getvalue().splitlines()
    shuffled = [lines[i + 1] for i, line in enumerate(lines[:-1]) if re.match(r"\(\d+\) Exchange", line)]
    assert sum("content#" in line for line in shuffled) == 1
