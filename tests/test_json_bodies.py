"""What counts as a JSON body, and what parsing and masking make of unusual ones.

All bodies and keys are made up for these tests.
"""

import json

from folio.functions.redact import redact
from folio.operators import jobs, results
from folio.plans import runs
from pyspark.sql import functions as F


def parse(spark, bodies):
    files = spark.createDataFrame([(str(i), b) for i, b in enumerate(bodies)], "result_path string, body string")
    return {int(r.result_path): r for r in results.parse_results(files).collect()}


def test_only_one_whole_object_is_a_result(spark):
    bad = ["", " ", '{"response": {}} text', '{"response": {}}{}', '{"response": {}},{}', '{"response": {}}]', '[{"response": {}}]', '"x"', "null", '{"response": ', "{'response': {}}"]
    assert {r.parse_error for r in parse(spark, bad).values()} == {"invalid_json"}
    none = ["{}", '{"response": null}', '{"response": "{x"}', '{"response": [1]}', '{"response": 5}']
    assert {r.parse_error for r in parse(spark, none).values()} == {"no_response"}
    assert parse(spark, [' {"response": {}}\n', '{"response": {}, "x": NaN}'])[1].parse_error is None


def test_records_keep_numbers_as_written_and_their_place(spark):
    result = '[{"a": 0.0005, "b": 12345678.9, "c": 0.9500, "d": 1e5, "e": NaN, "f": true, "g": [0.10, "1.50", {"x": -2.0}], "h": "7, 8.0"}, "{no record", 5, null, [1], {"a": "x", "pid": 7}]'
    body = f'{{"response": {{"processedDocument": {{"name": "in/doc 1.50.pdf"}}, "result": {{"METADATA": {{"pagesProcessed": 3}}, "RESULT": {result}}}}}}}'
    row = parse(spark, [body])[0]
    assert (row.origin_document_name, row.pages_processed, row.ordinals) == ("doc 1.50.pdf", 3, [0, 5])
    assert row.records[0] == {"a": "0.0005", "b": "12345678.9", "c": "0.9500", "d": "1e5", "e": "NaN", "f": "true", "g": '[0.10,"1.50",{"x":-2.0}]', "h": "7, 8.0"}
    flat = results.flatten_extractions(results.parse_results(spark.createDataFrame([("r", body)], "result_path string, body string"))).collect()
    assert sorted((r.ordinal, r.pid) for r in flat) == [(0, None), (5, "7")]
    for pages in ('"3"', "3.0", "null", "[3]"):
        assert parse(spark, [body.replace('"pagesProcessed": 3', f'"pagesProcessed": {pages}')])[0].pages_processed is None


def test_replies_and_polls_with_text_after_the_object(spark):
    replies = spark.createDataFrame([(1, "a", 200, '{"id": 5} oops'), (2, "b", 200, '{"id": 6}')], "reply_id long, path string, http_status int, body string")
    assert [r.job_id for r in jobs.accept_submissions(replies).collect()] == ["6"]
    polls = spark.createDataFrame([(1, "5", 200, '{"state":"completed"} text', None), (2, "5", 200, '{"state":"Completed","x":NaN}', None)], "poll_id long, job_id string, http_status int, body string, polled_at timestamp")
    assert {r.poll_id: r.state for r in jobs.classify_responses(polls).collect()} == {1: "inprogress", 2: "completed"}


def test_keys_are_masked_whatever_surrounds_them(spark):
    keys = ["k" * 200_000, "short", "é" * 20, 'q"\\' * 9, "😀" * 16]
    bodies = [json.dumps({"metadata": {"apiKey": k}, "x": 1}) for k in keys] + ['{"apiKey": "abc", "x": NaN}', '[{"apiKey": "abc"}]', '{"apiKey": "abc"} no json']
    rows = spark.createDataFrame(list(enumerate(bodies)), "i int, body string")
    found = {r.i: r for r in rows.select("i", redact(F.col("body")).alias("hidden"), redact(F.col("body"), "prefix").alias("prefix")).collect()}
    for i, key in enumerate(keys):
        assert json.loads(found[i].hidden)["metadata"]["apiKey"] == "hidden"
        assert json.loads(found[i].prefix)["metadata"]["apiKey"] == ("hidden" if len(key) <= 15 else key[:15] + "...")
    assert found[5].hidden == '{"apiKey": "hidden", "x": NaN}' and found[6].hidden == '[{"apiKey": "hidden"}]'
    assert found[7].hidden == bodies[7]


def test_only_a_string_is_a_state(spark):
    bodies = ['{"id": 12345678, "state": "Completed", "x": NaN}', '{"id": "12345678", "state": 5}', '{"id": 12345678, "state": true}', '{"id": 12345678, "state": {"a": 1}}', '{"id": 12345678}', '{"state": null}', "[1]"]
    files = spark.createDataFrame([(f"in/doc{i}_12345678.completed.json", b) for i, b in enumerate(bodies)], "result_path string, body string")
    found = {r.result_path[6]: (r.body_state, r.body_job_id) for r in results.result_name_body_mismatch(files).collect()}
    named = (None, "12345678")
    assert found == {"1": named, "2": named, "3": named, "4": named, "5": (None, None), "6": (None, None)}


def test_numbers_must_be_json(spark):
    bad = ["01", "1.2.3", "1-2", ".5", "5.", "+1", "1e", "--1", "1 2"]
    rows = parse(spark, [f'{{"response": {{}}, "a": {n}}}' for n in bad] + ['{5: 1, "response": {}}', '{"a": [1, 5 : 2], "response": {}}'])
    assert {r.parse_error for r in rows.values()} == {"invalid_json"}
    good = ["0", "-0", "10.50", "-1e+5", "1E5", "0.0", "NaN", '"01"', '"1": 5, "b"']
    rows = parse(spark, [f'{{"response": {{}}, "a": {n}}}' for n in good[:-1]] + ['{"1": 5, "response": {}}'])
    assert {r.parse_error for r in rows.values()} == {None}


def test_strings_are_no_records(spark):
    elements = [{"a": "{x", "{b": "{\"c\": 1}", "d": ["{e"]}, '{"a": "text"}', "{", {"a": 1}]
    body = json.dumps({"response": {"processedDocument": {"name": "{doc}.pdf"}, "result": {"RESULT": elements}}}).replace('"{\\"a', '"\\u007b\\"a', 1)
    row = parse(spark, [body])[0]
    assert row.ordinals == [0, 3] and row.origin_document_name == "{doc}.pdf"
    assert row.records == [{"a": "{x", "{b": '{"c": 1}', "d": '["{e"]'}, {"a": "1"}]


def test_keys_with_escaped_names_and_in_unusual_bodies(spark):
    def masked(mode, bodies):
        return [r.b for r in spark.createDataFrame([(b,) for b in bodies], "body string").select(redact(F.col("body"), mode).alias("b")).collect()]

    key = "abcdefghijklmnopqrstuvwxyz"
    bodies = [f'{{"\\u0061piKey": "{key}"}}', f'{{"api\\u004Bey": "{key}"}}', f'{{"apiKey": "{key}", "n": {"1" * 1100}}}', f'{{"apiKey": "{key}", "n": {"[" * 1100}{"]" * 1100}}}']
    for mode in ("hidden", "prefix"):
        assert not any(key in b for b in masked(mode, bodies))
    untouched = [f'{{"xapiKey": "{key}"}}', f'{{"x\\"apiKey": "{key}"}}', f'{{"apiKey": "{key}"}}, {{}}', f'{{"apiKey": "{key}"}}, "b": 1', json.dumps({"note": f'"apiKey": "{key}"'})]
    assert masked("hidden", untouched) == untouched


def test_rejected_replies_are_masked_wherever_they_break_off(spark, scratch):
    whole = '{"metadata": {"apiKey": "abcdefghijklmnop\\u00e9qrst"}, "id": null}'
    replies = [(i, "/in/a.pdf", 500, whole[:end], None) for i, end in enumerate(range(30, len(whole) + 1))]
    table = spark.createDataFrame(replies, "reply_id long, path string, http_status int, body string, replied_at timestamp")
    lines = spark.createDataFrame([], "ledger_file string, line_no bigint, value string")
    runs.submit_and_enqueue(lines, table, scratch)
    kept = [r.body for r in spark.read.parquet(f"{scratch}/rejected").collect()]
    assert len(kept) == len(replies) and not any("abc" in b or "qrs" in b for b in kept)
