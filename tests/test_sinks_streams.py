"""Round trips through the writers, restartable runs and streams, on small rows."""

import datetime as dt
import glob
import json
import os

import pytest
from pyspark.sql import functions as F

from folio.operators import bundles, jobs, results
from folio.plans import runs
from folio.sinks import writers
from folio.sources import files as src
from folio.streaming import streams


def test_document_csv_round_trip(spark, scratch):
    # Values chosen to exercise quoting; they are made up for the test.
    values = ['a, "b"', "line\nbreak", "  edge  ", "", None, "Ünïcode"]
    records = [{"OriginDocumentPage": i + 1, "label": "x", "confidence": 0.5, "pid": "p1" if i % 2 else None, "value": v} for i, v in enumerate(values)]
    body = json.dumps({"response": {"processedDocument": {"name": "d.pdf"}, "result": {"METADATA": {"pagesProcessed": 9}, "RESULT": records}}})
    df = spark.createDataFrame([("/in/d_1.completed.json", body)], "result_path string, body string")
    rows = writers.csv_rows(results.sort_extractions(results.flatten_extractions(results.parse_results(df))))
    writers.write_document_csv(rows, scratch)
    files = glob.glob(f"{scratch}/csv/result=*/*.csv")
    assert len(files) == 1
    text = open(files[0], encoding="utf-8").read()
    assert text.splitlines()[0] == "OriginDocumentPage,label,confidence,pid,value,OriginDocumentName"
    assert '1,x,0.5,,"a, ""b""",d.pdf\n' in text
    assert '2,x,0.5,p1,"line\nbreak",d.pdf\n' in text
    assert "3,x,0.5,,  edge  ,d.pdf\n" in text
    assert "4,x,0.5,p1,,d.pdf\n" in text and "5,x,0.5,,,d.pdf\n" in text
    back = writers.read_csv_export(spark, scratch).collect()
    assert len(back) == len(values)


def test_pid_csv_keeps_odd_pids_apart(spark, scratch):
    rows = spark.createDataFrame(
        [("/r.json", i, 1, "x", 0.5, pid, "v", "d.pdf") for i, pid in enumerate(["", "7", "a/b", None, "7"])],
        "result_path string, position int, OriginDocumentPage int, label string, confidence double, pid string, value string, OriginDocumentName string",
    )
    split = writers.pid_rows(rows)
    writers.write_pid_csv(split, scratch)
    folders = sorted(os.path.basename(p) for p in glob.glob(f"{scratch}/csv/result=*/encounter=*"))
    assert folders == ["encounter=p", "encounter=p37", "encounter=p612F62"]
    assert sorted((r.pid, r.position) for r in split.collect()) == [("", 0), ("7", 0), ("7", 1), ("a/b", 0)]


def test_ledger_snapshot_round_trip_even_when_empty(spark, scratch):
    pending = spark.createDataFrame([("1", "/in/a b.pdf"), ("2", "/in/c.pdf")], "job_id string, path string")
    writers.write_ledger(pending, f"{scratch}/one")
    back = src.read_ledger(src.read_ledger_text(spark, f"{scratch}/one")).select("job_id", "path")
    assert sorted(back.collect()) == sorted(pending.collect())
    writers.write_ledger(pending.limit(0), f"{scratch}/empty")
    assert src.read_ledger(src.read_ledger_text(spark, f"{scratch}/empty")).count() == 0
    assert src.read_ledger_text(spark, f"{scratch}/missing").count() == 0


def polls(spark):
    t = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    # Made-up service responses and key for the test.
    rows = [
        (1, "7", 200, '{"state": "InProgress"}', t),
        (2, "7", 200, '{"state": "Completed", "metadata": {"apiKey": "abcdefghijklmnopqrst"}}', t + dt.timedelta(minutes=1)),
        (3, "8", 404, "", t),
        (4, "9", 200, '{"state": "ERROR"}', t),
        (5, "7", 200, '{"state": "error"}', t + dt.timedelta(minutes=2)),
    ]
    return spark.createDataFrame(rows, "poll_id long, job_id string, http_status int, body string, polled_at timestamp")


def ledger(spark):
    lines = ["7 /in/box/a.pdf", "8 /in/box/b.png", "9 /in/box/c.pdf"]
    return spark.createDataFrame([("l", i + 1, v) for i, v in enumerate(lines)], "ledger_file string, line_no long, value string")


def test_get_run_twice_changes_nothing(spark, scratch):
    store = f"{scratch}/results"
    first = runs.get_run(ledger(spark), polls(spark), store, f"{scratch}/ledger1")
    assert {(r.job_id, r.result_path) for r in first.jobs.collect()} == {
        ("7", "/in/box/a_7.completed.json"),
        ("8", None),
        ("9", "/in/box/c_9.error.json"),
    }
    stored = writers.read_result_store(spark, store)
    assert stored.count() == 2
    assert all("abcdefghij" not in r.body for r in stored.collect())
    runs.get_run(ledger(spark), polls(spark), store, f"{scratch}/ledger2")
    assert writers.read_result_store(spark, store).count() == 2
    pending = src.read_ledger(src.read_ledger_text(spark, f"{scratch}/ledger2")).collect()
    assert [(r.job_id, r.path) for r in pending] == [("8", "/in/box/b.png")]
    index = {r.result_path: r.state for r in src.index_results(stored).collect()}
    assert index == {"/in/box/a_7.completed.json": "completed", "/in/box/c_9.error.json": "error"}


def test_resume_after_partial_store(spark, scratch):
    store, ledger_out = f"{scratch}/results", f"{scratch}/ledger"
    reconciled = jobs.reconcile_jobs(src.read_ledger(ledger(spark)), jobs.classify_responses(polls(spark)))
    writers.write_results(writers.finished_results(reconciled, polls(spark)).filter(F.col("job_id") == "7"), store)
    spark.createDataFrame([("9 partial",)], "value string").write.text(ledger_out)
    for _ in range(2):
        runs.resume_collection(ledger(spark), polls(spark), store, ledger_out)
    assert sorted(r.result_path for r in writers.read_result_store(spark, store).collect()) == ["/in/box/a_7.completed.json", "/in/box/c_9.error.json"]
    assert [r.job_id for r in src.read_ledger(src.read_ledger_text(spark, ledger_out)).collect()] == ["8"]


def test_bundles_choose_and_respect_overwrite(spark, scratch):
    files = spark.createDataFrame([("/in/x.pdf", bytearray(b"%PDF")), ("/in/y_z.pdf", bytearray(b"%PDF2"))], "path string, content binary")
    res = spark.createDataFrame(
        [("/in/x_9.error.json", "e"), ("/in/x_10.completed.json", "c10"), ("/in/x_8.completed.json", "c8"), ("/in/y_z_1.completed.json", "y"), ("/in/nounderscore.json", "n"), ("/in/q_1.completed.json", "q")],
        "result_path string, body string",
    )
    chosen = {r.path: (r.result_path, r.result_json) for r in bundles.bundle_results(res, files).collect()}
    assert chosen == {"/in/x.pdf": ("/in/x_10.completed.json", "c10"), "/in/y_z.pdf": ("/in/y_z_1.completed.json", "y")}
    orphans = {r.result_path: r.reason for r in bundles.orphan_results(bundles.match_documents(res, files)).collect()}
    assert orphans == {"/in/nounderscore.json": "no_underscore", "/in/q_1.completed.json": "no_pdf"}
    out = f"{scratch}/bundles"
    writers.write_bundles(bundles.bundle_results(res, files), out, intake_root="/in")
    with pytest.raises(Exception):
        writers.write_bundles(bundles.bundle_results(res, files), out, intake_root="/in")
    assert writers.write_bundles(bundles.bundle_results(res, files), out, overwrite=True, intake_root="/in").count() == 2
    with pytest.raises(ValueError):
        writers.write_bundles(bundles.bundle_results(res, files), "/in/out", intake_root="/in")


def test_catalog_merge_is_idempotent(spark):
    names = ["/in/a_1.error.json", "/in/a_22.completed.json", "/in/a_3.completed.json", "/in/b_5.error.json"]
    index = src.index_results(spark.createDataFrame([(n,) for n in names], "result_path string"))
    old = index.filter(F.col("result_path").isin(names[:1]))
    new = index.filter(~F.col("result_path").isin(names[:1]))
    catalog, added = bundles.merge_result_catalog(bundles.current_results(old), old, new)
    members = old.unionByName(added)
    again, _ = bundles.merge_result_catalog(catalog, members, new)
    expect = sorted(bundles.current_results(index).collect())
    assert sorted(catalog.collect()) == expect
    assert sorted(again.collect()) == expect


def test_stream_job_outcomes_restart_emits_nothing_twice(spark, scratch):
    source = f"{scratch}/polls"
    first = polls(spark).filter("poll_id <= 3")
    first.write.parquet(f"{source}/part1")
    schema = first.schema
    out, ck = f"{scratch}/out", f"{scratch}/ck"
    stream = spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(source)
    streams.stream_job_outcomes(stream, out, ck)
    polls(spark).filter("poll_id > 3").write.parquet(f"{source}/part2")
    polls(spark).write.parquet(f"{source}/part3")
    stream = spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(source)
    emitted = streams.stream_job_outcomes(stream, out, ck).collect()
    assert sorted((r.job_id, r.state, r.poll_id) for r in emitted) == [("7", "completed", 2), ("9", "error", 4)]
    counts = streams.stream_state_counts(spark, out, f"{scratch}/counts", f"{scratch}/ck2").collect()
    assert sorted((r.state, r.jobs) for r in counts) == [("completed", 1), ("error", 1)]


def test_stream_new_documents_matches_batch_plan(spark, scratch):
    listing = spark.createDataFrame(
        [(p, 5, bytearray(b"x")) for p in ["/in/a.pdf", "/in/b.pdf", "/in/c.png", "/in/d.txt"]], "path string, length long, content binary"
    )
    res = spark.createDataFrame([("/in/a_1.completed.json", "{}")], "result_path string, body string")
    led = src.read_ledger(spark.createDataFrame([("l", 1, "5 /in/b.pdf")], "ledger_file string, line_no long, value string"))
    source = f"{scratch}/listing"
    listing.filter("path < '/in/c'").write.parquet(f"{source}/1")
    out, ck = f"{scratch}/out", f"{scratch}/ck"
    read = lambda: spark.readStream.schema(listing.schema).option("recursiveFileLookup", "true").parquet(source)
    streams.stream_new_documents(read(), src.index_results(res), led, out, ck)
    listing.filter("path >= '/in/c'").write.parquet(f"{source}/2")
    got = streams.stream_new_documents(read(), src.index_results(res), led, out, ck)
    assert sorted(r.path for r in got.collect()) == ["/in/c.png"]


def test_all_extra_fields_become_columns(spark):
    records = [{"label": "a", "value": "x"}, {"label": "b", "bbox": [1, 2]}]
    body = json.dumps({"response": {"result": {"METADATA": {"pagesProcessed": 1}, "RESULT": records}}})
    df = spark.createDataFrame([("/in/e_1.completed.json", body)], "result_path string, body string")
    ranked = results.sort_extractions(results.flatten_extractions(results.parse_results(df)))
    rows = writers.csv_rows(ranked, "all")
    assert rows.columns == ["result_path", "position", "OriginDocumentPage", "label", "confidence", "pid", "bbox", "value", "OriginDocumentName"]
    assert sorted((r.label, r.bbox, r.value) for r in rows.collect()) == [("a", None, "x"), ("b", "[1,2]", None)]


def test_stream_job_outcomes_with_state_timeout(spark, scratch):
    source = f"{scratch}/polls"
    polls(spark).write.parquet(f"{source}/part1")
    stream = spark.readStream.schema(polls(spark).schema).option("recursiveFileLookup", "true").parquet(source)
    with pytest.raises(ValueError):
        streams.stream_job_outcomes(stream, f"{scratch}/out", f"{scratch}/ck", state_timeout_ms=3_600_000)
    emitted = streams.stream_job_outcomes(
        stream, f"{scratch}/out", f"{scratch}/ck", trigger={"processingTime": "1 second"}, timeout_s=40, state_timeout_ms=3_600_000
    ).collect()
    assert sorted((r.job_id, r.state, r.poll_id) for r in emitted) == [("7", "completed", 2), ("9", "error", 4)]


@pytest.mark.parametrize("stops_at", ["write_document_csv", "publish"])
def test_csv_stream_goes_on_after_a_stop_within_a_batch(spark, scratch, monkeypatch, stops_at):
    # Made-up results: one with two fields beside the usual ones, one that is broken.
    record = json.dumps({"response": {"result": {"RESULT": [{"label": "a", "value": "x", "unit": "mg"}]}}})
    files = spark.createDataFrame([("/in/a_1.completed.json", record), ("/in/b_2.completed.json", "{")], "result_path string, body string")
    files.write.parquet(f"{scratch}/files/1")
    read = lambda: spark.readStream.schema(files.schema).option("recursiveFileLookup", "true").parquet(f"{scratch}/files")
    convert = lambda: streams.stream_results_to_csv(read(), f"{scratch}/out", f"{scratch}/ck", extra_cols=["unit", "bbox"])
    module = streams.writers if stops_at == "write_document_csv" else streams.versions
    real = getattr(module, stops_at)

    def stop_after(*args):
        real(*args)
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch, pytest.raises(Exception):
        patch.setattr(module, stops_at, stop_after)
        convert()
    for _ in range(2):
        rows = convert()
        assert rows.columns == ["result_path", "position", "OriginDocumentPage", "label", "confidence", "pid", "unit", "bbox", "OriginDocumentName"]
        assert [(r.result_path, r.label, r.unit, r.bbox) for r in rows.collect()] == [("/in/a_1.completed.json", "a", "mg", None)]
        assert [r.result_path for r in streams.converted(spark, f"{scratch}/out", "malformed").collect()] == ["/in/b_2.completed.json"]
    files.limit(1).withColumn("result_path", F.lit("/in/c_3.completed.json")).write.parquet(f"{scratch}/files/2")
    assert sorted(r.result_path[4] for r in convert().collect()) == ["a", "c"]
