"""Current values per document, encounters, changes, full-field exports and chained runs.

All bodies, names and keys are made up for these tests.
"""

import datetime
import json
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from folio import queries as Q
from folio.operators import extracted
from folio.plans import runs
from folio.sinks import versions, writers
from folio.sources.files import read_ledger


def body(*records, name="in/a.pdf", pages=3):
    return json.dumps({"response": {"processedDocument": {"name": name}, "result": {"METADATA": {"pagesProcessed": pages}, "RESULT": list(records)}}})


def record(label, value, page=1, confidence=0.9, pid="1"):
    return {"OriginDocumentPage": page, "label": label, "confidence": confidence, "pid": pid, "value": value}


def result_files(spark, rows):
    return spark.createDataFrame(rows, "result_path string, body string")


OLD = ("/in/a_11111111.completed.json", body(record("Name", "Ann"), record("Date", "May", page=2), record("Date", "May", page=2)))
NEW = ("/in/a_22222222.completed.json", body(record("Name", "Anne"), record("Date", "May", page=2, confidence=0.1)))
BROKEN = ("/in/a_33333333.completed.json", '{"response"')
FAILED = ("/in/a_44444444.error.json", body(record("Name", "none")))
EMPTY = ("/in/b_22222222.completed.json", body())
BEFORE_EMPTY = ("/in/b_11111111.completed.json", body(record("Name", "Bob")))
ALL = [OLD, NEW, BROKEN, FAILED, EMPTY, BEFORE_EMPTY]


@pytest.mark.parametrize("batches", [[ALL], [[OLD, BEFORE_EMPTY], [NEW, BROKEN, FAILED, EMPTY]], [[NEW, EMPTY], [OLD, BEFORE_EMPTY], ALL], [[BROKEN], ALL, ALL]])
def test_a_new_result_replaces_all_rows_of_its_document(spark, scratch, batches):
    for batch in batches:
        table = runs.refresh_extractions(result_files(spark, batch), scratch)
    found = sorted((r.stem, r.result_path, r.ordinal, r.label, r.value) for r in table.collect())
    assert found == [("a", NEW[0], 0, "Name", "Anne"), ("a", NEW[0], 1, "Date", "May")]


def test_changes_between_the_latest_two_results(spark):
    older = ("/in/a_9999999.completed.json", body(record("Name", "Zoe")))
    found = extracted.reprocess_changes(extracted.usable_results(result_files(spark, [*ALL, older]))).collect()
    got = {(r.stem, r.page, r.label): (r.old_result_path, r.new_result_path, r.old_values, r.new_values) for r in found}
    assert got == {
        ("a", 1, "Name"): (OLD[0], NEW[0], ["Ann"], ["Anne"]),
        ("b", 1, "Name"): (BEFORE_EMPTY[0], EMPTY[0], ["Bob"], []),
    }


def test_encounters_keep_all_values_by_confidence(spark):
    records = [
        record("Name", "low", confidence=0.2), record("Name", "unsure", confidence=None), record("Name", "top", page=3, confidence=0.8),
        record("Name", "low", page=2, confidence=0.9), record("Name", "also", confidence=0.8), record("name", "x"), record("Name", None), record(None, "x"),
        record("Name", "y", pid=""), record(None, None, page=None, pid="9"), record("Name", "z", pid=None),
    ]
    values = extracted.document_values(extracted.usable_results(result_files(spark, [("/in/a_1.completed.json", body(*records))])))
    found = {r.pid: (r.pages, r.fields) for r in extracted.encounter_records(values).collect()}
    assert found == {"1": ([1, 2, 3], {"Name": ["low", "also", "top", "unsure"], "name": ["x"]}), "": ([1], {"Name": ["y"]}), "9": ([], {})}


def test_each_csv_has_the_fields_of_its_own_result(spark, scratch):
    first = [{"label": "b", "OriginDocumentPage": 2, "note": 'say "hi", twice\nor more'}, {"label": "a", "OriginDocumentPage": "1", "confidence": 0.50, "box": [1, 2]}]
    files = [("r1", body(*first)), ("r2", body({"OriginDocumentName": "other", "Label": " x "})), ("r3", body()), ("r4", "{")]
    rows = {(r.result_path, r.position): r.fields for r in runs.convert_all_fields(result_files(spark, files), scratch).collect()}
    assert rows == {
        ("r1", 0): {"label": "a", "OriginDocumentPage": "1", "note": None, "confidence": "0.5", "box": "[1,2]", "OriginDocumentName": "a.pdf"},
        ("r1", 1): {"label": "b", "OriginDocumentPage": "2", "note": 'say "hi", twice\nor more', "confidence": None, "box": None, "OriginDocumentName": "a.pdf"},
        ("r2", 0): {"OriginDocumentName": "a.pdf", "Label": " x "},
    }
    texts = sorted(p.read_text() for p in Path(scratch, "documents/csv").rglob("part-*"))
    assert texts == sorted([
        'label,OriginDocumentPage,note,confidence,box,OriginDocumentName\na,1,,0.5,"[1,2]",a.pdf\nb,2,"say ""hi"", twice\nor more",,,a.pdf\n',
        "OriginDocumentName,Label\na.pdf, x \n",
    ])
    assert [r.result_path for r in spark.read.parquet(f"{scratch}/malformed").collect()] == ["r4"]


def test_all_field_rows_are_in_export_order(spark, sf_small):
    every = Q.convert_results_all_fields(spark, sf_small).select("result_path", "position", F.col("fields")["label"].alias("label"), F.col("fields")["pid"].alias("pid"))
    ordered = Q.sort_extractions(spark, sf_small).select("result_path", "position", "label", "pid")
    assert every.count() == ordered.count() and every.exceptAll(ordered).isEmpty()


def day(number):
    return datetime.datetime(2026, 5, number)


def test_runs_go_on_from_the_ledger_left_before(spark, scratch):
    done, failed = '{"state": "completed", "apiKey": "abcdefgh"}', '{"state": "error"}'
    lines = spark.createDataFrame([("l", i + 1, f"{i + 1} /in/{i + 1}.pdf") for i in range(3)], "ledger_file string, line_no long, value string")
    replies = spark.createDataFrame([(1, "/in/1.pdf", 200, '{"id": 1}'), (2, "/in/7.pdf", 200, '{"id": 7}'), (3, "/in/8.pdf", 200, '{"id": 8}')], "reply_id long, path string, http_status int, body string")
    polls = [(1, "1", 200, done, day(1)), (2, "1", 200, failed, day(9)), (3, "2", 200, failed, day(9)), (4, "7", 200, done, day(1)), (5, "3", 404, "", day(2))]
    polls = spark.createDataFrame(polls, "poll_id long, job_id string, http_status int, body string, polled_at timestamp")
    for cutoff, run_of_first in ((5, 1), (1, 2)):
        state = f"{scratch}/{cutoff}"
        rows = runs.full_run(lines, replies, polls, state, F.lit(day(cutoff))).collect()
        assert {r.job_id: (r.path, r.run, r.state, r.result_path) for r in rows} == {
            "1": ("/in/1.pdf", run_of_first, "completed", "/in/1_1.completed.json"),
            "2": ("/in/2.pdf", 2, "error", "/in/2_2.error.json"),
            "3": ("/in/3.pdf", None, None, None),
            "7": ("/in/7.pdf", 2, "completed", "/in/7_7.completed.json"),
            "8": ("/in/8.pdf", None, None, None),
        }
        assert sorted(r.job_id for r in read_ledger(runs.current_ledger(spark, state)).collect()) == ["3", "8"]
        stored = writers.read_result_store(spark, f"{state}/results").collect()
        assert len(stored) == 3 and not any("abcdefgh" in r.body for r in stored)
        pending = spark.read.parquet(f"{versions.current(spark, f'{state}/ledgers')}.pending").first()
        assert (pending.pending_jobs, pending.job_ids) == (2, ["3", "8"])
