"""Result parsing, flattening, ordering and page audits on small hand-built rows."""

import json

import pytest

from folio.operators import audits, results
from folio.sources import files as src

# A made-up result envelope; the key is invented for the test.
GOLDEN = {
    "id": 41,
    "state": "Completed",
    "metadata": {"apiKey": "example-key-0123456789"},
    "response": {
        "processedDocument": {"name": "in/box/chart_a.pdf"},
        "result": {
            "METADATA": {"pagesProcessed": 5},
            "RESULT": [
                {"OriginDocumentPage": 3, "label": "provider", "confidence": 0.91, "pid": "p2", "value": "Ng, A"},
                {"OriginDocumentPage": 1, "label": "provider", "confidence": 0.9, "pid": "p1", "value": "Roe"},
                {"OriginDocumentPage": 1, "label": "diagnosis", "confidence": 0.92, "pid": None, "value": "K35"},
                {"OriginDocumentPage": 1, "label": "diagnosis", "confidence": 0.99, "pid": "p1", "value": "K37"},
            ],
        },
    },
}
GOLDEN_PATH = "scans/chart_a_41.completed.json"


def frame(spark, rows):
    return spark.createDataFrame(rows, "result_path string, body string")


@pytest.fixture()
def golden(spark):
    return frame(spark, [(GOLDEN_PATH, json.dumps(GOLDEN, indent=2))])


def test_golden_flatten_and_sort(golden):
    flat = results.flatten_extractions(results.parse_results(golden))
    rows = flat.collect()
    assert len(rows) == 4
    assert {r.OriginDocumentName for r in rows} == {"chart_a.pdf"}
    ranked = results.sort_extractions(flat).orderBy("position").collect()
    assert [r.extra["value"] for r in ranked] == ["K37", "K35", "Roe", "Ng, A"]
    assert [r.position for r in ranked] == [0, 1, 2, 3]


def test_golden_audits(golden):
    parsed = results.parse_results(golden)
    flat = results.flatten_extractions(parsed)
    assert sorted(r.page for r in audits.missing_pages(parsed).collect()) == [2, 4]
    assert sorted(r.page for r in audits.missing_pages(parsed, include_last_page=True).collect()) == [2, 4, 5]
    by_pid = {r.pid: r.pages for r in audits.pages_by_pid(flat).collect()}
    assert by_pid == {"p1": [1], "p2": [3]}
    assert [r.page for r in audits.pages_without_pid(flat).collect()] == [1]
    assert results.filter_confidence(flat, 0.9).count() == 4


def test_golden_index(spark):
    idx = src.index_results(spark.createDataFrame([(GOLDEN_PATH,)], "result_path string")).collect()[0]
    assert (idx.dir, idx.stem, idx.job_id, idx.state) == ("scans", "chart_a", "41", "completed")


def test_parse_errors_and_odd_envelopes(spark):
    bodies = [
        ("a_1.completed.json", ""),
        ("b_1.completed.json", '{"id": 1, "response": {"result": '),
        ("c_1.error.json", '{"id": 1, "state": "error"}'),
        ("d_1.error.json", '{"id": 1, "response": null}'),
        ("e_1.completed.json", '{"response": {"result": {"METADATA": {"pagesProcessed": "4"}, "RESULT": []}}}'),
        ("f_1.completed.json", '{"response": {"result": {"METADATA": {"pagesProcessed": 3}, "RESULT": [7, "x", {"label": "a"}]}}}'),
        ("g_1.completed.json", '[{"response": {}}]'),
    ]
    parsed = {r.result_path: r for r in results.parse_results(frame(spark, bodies)).collect()}
    assert parsed["a_1.completed.json"].parse_error == "invalid_json"
    assert parsed["b_1.completed.json"].parse_error == "invalid_json"
    assert parsed["g_1.completed.json"].parse_error == "invalid_json"
    assert parsed["c_1.error.json"].parse_error == "no_response"
    assert parsed["d_1.error.json"].parse_error == "no_response"
    assert parsed["e_1.completed.json"].parse_error is None
    assert parsed["e_1.completed.json"].pages_processed is None
    assert parsed["f_1.completed.json"].records == [{"label": "a"}]
    malformed = {r.result_path: (r.parse_error, r.chars) for r in results.malformed_results(frame(spark, bodies)).collect()}
    assert malformed["a_1.completed.json"] == ("invalid_json", 0)


def test_typed_fields(spark):
    records = [
        {"OriginDocumentPage": "2", "confidence": "0.91", "pid": 7, "label": "x"},
        {"OriginDocumentPage": 2.0, "confidence": float("nan"), "pid": "", "label": None},
        {"OriginDocumentPage": None, "confidence": "high", "bbox": [1, 2]},
    ]
    body = json.dumps({"response": {"result": {"METADATA": {"pagesProcessed": 2}, "RESULT": records}}})
    flat = results.flatten_extractions(results.parse_results(frame(spark, [("r_1.completed.json", body)]))).orderBy("ordinal").collect()
    assert [r.OriginDocumentPage for r in flat] == [2, None, None]
    assert flat[0].confidence == pytest.approx(0.91)
    assert flat[1].confidence is None and flat[2].confidence is None
    assert [r.pid for r in flat] == ["7", "", None]
    assert flat[2].extra == {"bbox": "[1,2]"}


def test_page_ranges(spark):
    def body(p, pages):
        return json.dumps({"response": {"result": {"METADATA": {"pagesProcessed": p}, "RESULT": [{"OriginDocumentPage": x} for x in pages]}}})

    rows = [("p0_1.completed.json", body(0, [])), ("p1_1.completed.json", body(1, [])), ("pn_1.completed.json", body(None, [])), ("last_1.completed.json", body(3, [1, 2, 9]))]
    parsed = results.parse_results(frame(spark, rows))
    plain = {(r.result_path, r.page) for r in audits.missing_pages(parsed).collect()}
    with_last = {(r.result_path, r.page) for r in audits.missing_pages(parsed, True).collect()}
    assert plain == set()
    assert with_last == {("p1_1.completed.json", 1), ("last_1.completed.json", 3)}
    coverage = {r.result_path: r for r in audits.page_coverage(parsed).collect()}
    assert coverage["last_1.completed.json"].missing_pages == 1
    assert coverage["p0_1.completed.json"].records == 0


def test_sort_ties_and_nulls(spark):
    records = [
        {"OriginDocumentPage": None, "label": "a", "confidence": 0.5},
        {"OriginDocumentPage": 1, "label": "b", "confidence": None},
        {"OriginDocumentPage": 1, "label": "b", "confidence": 0.7},
        {"OriginDocumentPage": 1, "label": "Provider", "confidence": 0.1},
        {"OriginDocumentPage": 1, "label": "b", "confidence": 0.7},
    ]
    body = json.dumps({"response": {"result": {"METADATA": {"pagesProcessed": 2}, "RESULT": records}}})
    flat = results.flatten_extractions(results.parse_results(frame(spark, [("s_1.completed.json", body)])))
    order = [r.ordinal for r in results.sort_extractions(flat).orderBy("position").collect()]
    assert order == [3, 2, 4, 1, 0]


def test_secret_leak_audit(spark):
    # Made-up keys for the test.
    rows = [
        ("a.json", '{"metadata": {"apiKey": "ixk_live_abcdef1234567890"}}'),
        ("b.json", '{"metadata": {"apiKey": "ixk_live_ab12cd..."}, "x": {"apiKey" : "hidden"}}'),
        ("c.json", '{"apiKey":"k1", "nested": {"apiKey": "k2"}}'),
        ("d.json", 'not json "apiKey": "zz"'),
    ]
    found = {r.result_path: r.occurrences for r in results.secret_leak_audit(frame(spark, rows)).collect()}
    assert found == {"a.json": 1, "c.json": 2, "d.json": 1}
