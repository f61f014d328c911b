"""Mended result stores, documents sent again, shared results and the word index.

All names, bodies and keys are made up for these tests.
"""

import json

from folio.operators import repairs, search
from folio.operators.results import flatten_extractions, parse_results
from folio.plans import runs
from folio.sinks import versions

NOW = "timestamp'2026-04-01'"


def body(*records, key="k"):
    return json.dumps({"metadata": {"apiKey": key}, "response": {"result": {"RESULT": list(records)}}}, ensure_ascii=False)


def scans(spark, files):
    rows = [(path, content.encode()) for path, content in files.items()]
    return spark.createDataFrame(rows, "path string, content binary").selectExpr("path", f"{NOW} modification_time", "length(content) length", "content")


def results(spark, files):
    return spark.createDataFrame(list(files.items()), "result_path string, body string")


def ledger(spark, *paths):
    return spark.createDataFrame([("l", i, f"9000000{i} {path}") for i, path in enumerate(paths)], "ledger_file string, line_no long, value string")


def test_only_documents_without_any_readable_result_are_sent_again(spark, scratch):
    files = scans(spark, {f"/in/{name}": name for name in ("a.pdf", "a.png", "b.pdf", "c.pdf", "d.pdf", "e.pdf", "f.pdf")})
    found = results(
        spark,
        {
            "/in/a_1.completed.json": "",
            "/in/a_2.completed.json": '{"id": 2}',
            "/in/a_3.error.json": body(),
            "/in/b_1.completed.json": '{"respon',
            "/in/b_2.completed.json": body(),
            "/in/c_1.error.json": "",
            "/in/d_1.completed.json": "",
            "/in/f_1.Completed.json": "",
        },
    )
    locations = spark.createDataFrame([(1, "/in/a.pdf", "u", {"key": "data/a"})], "location_id long, path string, url string, fields map<string,string>").selectExpr("*", f"{NOW} issued_at")
    sent = runs.repair_run(files, found, ledger(spark, "/in/d.pdf"), locations, scratch + "/out").collect()
    assert {(r.path, r.data_key, r.size_bytes) for r in sent} == {("/in/a.pdf", "data/a", 5), ("/in/a.png", None, 5)}


def test_copies_take_over_the_current_result(spark, scratch):
    files = scans(spark, {"/in/z.pdf": "same", "/in/b.pdf": "same", "/x/new.pdf": "same", "/x/new.png": "same", "/x/failed.pdf": "same", "/x/sent.pdf": "same", "/x/other.pdf": "other", "/x/broken.pdf": "same"})
    found = results(
        spark,
        {
            "/in/b_7.completed.json": body(key="secret"),
            "/in/b_6.completed.json": "{}",
            "/in/z_9.completed.json": body({"label": "z"}),
            "/x/failed_1.error.json": body(),
            "/x/broken_1.completed.json": "",
        },
    )
    shared = runs.share_results(files, found, ledger(spark, "/x/sent.pdf"), scratch + "/out").collect()
    assert {(r.path, r.source_path, r.result_path, r.body) for r in shared} == {
        (f"/x/{name}", "/in/b.pdf", f"/x/{name[:-4]}_7.completed.json", body(key="hidden")) for name in ("new.pdf", "new.png", "failed.pdf")
    }
    stored = spark.read.parquet(scratch + "/out/results")
    assert sorted(r.result_path for r in stored.collect()) == ["/x/failed_7.completed.json", "/x/new_7.completed.json"]


def test_a_mended_store_keeps_every_readable_result(spark, scratch):
    stored = results(spark, {"kept": '{"a": 1 }', "cut": '{"a"', "empty": "", "no response": "{}"})
    finished = results(spark, {"kept": '{"b": 2}', "cut": '{"c": 3}', "missing": '{"d": 4}', "no response": '{"e": 5}'})
    mended = runs.repair_result_store(stored, finished, scratch + "/store")
    expected = {("kept", "kept", '{"a": 1 }'), ("cut", "replaced", '{"c": 3}'), ("missing", "added", '{"d": 4}'), ("empty", "broken", ""), ("no response", "kept", "{}")}
    assert {tuple(r) for r in mended.collect()} == expected
    again = runs.repair_result_store(mended, finished, scratch + "/store")
    assert {(r.result_path, r.body) for r in again.collect()} == {(path, text) for path, _, text in expected}
    assert {r.action for r in again.collect()} == {"kept", "broken"}
    # A copy that was never finished is not what readers find.
    repairs.mended_results(stored, finished).limit(1).write.parquet(scratch + "/store/stopped")
    assert spark.read.parquet(versions.current(spark, scratch + "/store")).count() == 5


def test_the_index_counts_terms_on_each_page(spark, scratch):
    records = [
        {"OriginDocumentPage": 1, "value": "O'Brien, 00840", "words": ["o'brien", 12, None, {"text": "no"}, ["no"]]},
        {"OriginDocumentPage": 1, "value": "BRIEN"},
        {"value": "Éa é १", "words": "no array"},
        {"OriginDocumentPage": 2, "value": None, "words": []},
    ]
    found = results(spark, {"/in/a_2.completed.json": body(*records), "/in/a_1.completed.json": body({"value": "superseded"})})
    index = runs.build_search_index(found, scratch + "/out")
    path = "/in/a_2.completed.json"
    expected = {("o", path, 1, 2), ("brien", path, 1, 3), ("00840", path, 1, 1), ("éa", path, None, 1), ("é", path, None, 1), ("१", path, None, 1)}
    assert {tuple(r) for r in index.collect()} == expected
    hit = search.find_term(spark, scratch + "/out/index", "Brien")
    assert [r.hits for r in hit.collect()] == [3]
    assert "EqualTo(term,brien)" in hit._jdf.queryExecution().executedPlan().toString()
    assert search.index_terms(flatten_extractions(parse_results(found.limit(0)))).count() == 0
