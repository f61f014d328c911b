"""Result-file jobs checked against a plain-Python reading of the same files.

The reference below parses every body with ``json.loads`` and applies the
rules of each job row by row, so it shares no code with the Spark version.
"""

import json
import math
import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

import folio.queries as Q

INT_TEXT = re.compile(r"^\s*[+-]?[0-9]+\s*$")


def as_text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else repr(v)
    if isinstance(v, (dict, list)):
        return json.dumps(v, separators=(",", ":"), ensure_ascii=False)
    return str(v)


def as_page(v):
    if isinstance(v, bool):
        return None
    if isinstance(v, int):
        return v if -(2**31) <= v < 2**31 else None
    if isinstance(v, str) and INT_TEXT.match(v):
        n = int(v)
        return n if -(2**31) <= n < 2**31 else None
    return None


def as_confidence(v):
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, (int, float)):
        f = float(v)
    elif isinstance(v, str):
        try:
            f = float(v.strip())
        except ValueError:
            return None
    else:
        return None
    return None if math.isnan(f) else f


def parse(body):
    try:
        d = json.loads(body)
    except ValueError:
        return "invalid_json", None, None, None
    if not isinstance(d, dict):
        return "invalid_json", None, None, None
    resp = d.get("response")
    if not isinstance(resp, dict):
        return "no_response", None, None, None
    doc = resp.get("processedDocument")
    name = doc.get("name") if isinstance(doc, dict) else None
    origin = name.rsplit("/", 1)[-1] if isinstance(name, str) else None
    result = resp.get("result") if isinstance(resp.get("result"), dict) else {}
    meta = result.get("METADATA") if isinstance(result.get("METADATA"), dict) else {}
    pages = meta.get("pagesProcessed")
    pages = pages if isinstance(pages, int) and not isinstance(pages, bool) and -(2**31) <= pages < 2**31 else None
    raw = result.get("RESULT")
    records = [{k: as_text(v) for k, v in e.items()} | {} for e in raw if isinstance(e, dict)] if isinstance(raw, list) else None
    typed = [e for e in raw if isinstance(e, dict)] if isinstance(raw, list) else []
    return None, origin, pages, (records, typed)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def reference(folder):
    files = pq.read_table(f"{folder}/result_files.parquet").to_pylist()
    parsed, flat = {}, []
    for f in files:
        err, origin, pages, rec = parse(f["body"])
        parsed[f["result_path"]] = (err, origin, pages, rec[0] if rec else None)
        if err is None and rec:
            for i, e in enumerate(rec[1]):
                flat.append(
                    {
                        "result_path": f["result_path"],
                        "ordinal": i,
                        "OriginDocumentName": origin,
                        "OriginDocumentPage": as_page(e.get("OriginDocumentPage")),
                        "label": as_text(e.get("label")),
                        "confidence": as_confidence(e.get("confidence")),
                        "pid": as_text(e.get("pid")),
                        "value": as_text(e.get("value")),
                    }
                )
    return {"files": files, "parsed": parsed, "flat": flat}


def rows(df, cols):
    out = Counter()
    for r in df.collect():
        out[tuple(round(r[c], 9) if isinstance(r[c], float) else (tuple(r[c]) if isinstance(r[c], list) else r[c]) for c in cols)] += 1
    return out


def check(df, expected, cols):
    got = rows(df, cols)
    want = Counter(tuple(round(v, 9) if isinstance(v, float) else v for v in e) for e in expected)
    assert got == want, f"only spark {list((got - want).elements())[:3]}; only reference {list((want - got).elements())[:3]}"


def test_parse_results(spark, folder, reference):
    expected = [(p, v[0], v[1], v[2]) for p, v in reference["parsed"].items()]
    check(Q.parse_results(spark, folder), expected, ["result_path", "parse_error", "origin_document_name", "pages_processed"])
    records = {p: v[3] for p, v in reference["parsed"].items()}
    for r in Q.parse_results(spark, folder).collect():
        want = records[r.result_path]
        got = None if r.records is None else [dict(m) for m in r.records]
        assert got == want, r.result_path


def test_flatten_extractions(spark, folder, reference):
    cols = ["result_path", "ordinal", "OriginDocumentName", "OriginDocumentPage", "label", "confidence", "pid"]
    check(Q.flatten_extractions(spark, folder), [tuple(e[c] for c in cols) for e in reference["flat"]], cols)


def test_sort_extractions(spark, folder, reference):
    by_result = defaultdict(list)
    for e in reference["flat"]:
        by_result[e["result_path"]].append(e)
    expected = []
    big = float("inf")
    for path, items in by_result.items():
        items.sort(
            key=lambda e: (
                e["OriginDocumentPage"] is None,
                e["OriginDocumentPage"] or 0,
                e["label"] is None,
                [ord(c) for c in (e["label"] or "")],
                e["confidence"] is None,
                -(e["confidence"] if e["confidence"] is not None else -big),
                e["ordinal"],
            )
        )
        expected += [(path, i, e["ordinal"]) for i, e in enumerate(items)]
    check(Q.sort_extractions(spark, folder), expected, ["result_path", "position", "ordinal"])


@pytest.mark.parametrize("include_last", [False, True])
def test_pages_without_predictions(spark, folder, reference, include_last):
    pages_of = defaultdict(set)
    for e in reference["flat"]:
        pages_of[e["result_path"]].add(e["OriginDocumentPage"])
    expected = []
    for path, (err, _, p, _) in reference["parsed"].items():
        if err is None and p is not None:
            last = p if include_last else p - 1
            expected += [(path, n) for n in range(1, last + 1) if n not in pages_of[path]]
    job = Q.pages_without_predictions_last if include_last else Q.pages_without_predictions
    check(job(spark, folder), expected, ["result_path", "page"])


def test_page_coverage(spark, folder, reference):
    recs, pages_of = Counter(), defaultdict(set)
    for e in reference["flat"]:
        recs[e["result_path"]] += 1
        if e["OriginDocumentPage"] is not None:
            pages_of[e["result_path"]].add(e["OriginDocumentPage"])
    expected = []
    for path, (err, _, p, _) in reference["parsed"].items():
        if err is None:
            missing = len([n for n in range(1, p + 1) if n not in pages_of[path]]) if p else 0
            expected.append((path, p, recs[path], len(pages_of[path]), missing))
    check(Q.page_coverage(spark, folder), expected, ["result_path", "pages_processed", "records", "pages_with_records", "missing_pages"])


def test_encounter_jobs(spark, folder, reference):
    groups = defaultdict(list)
    no_pid = set()
    for e in reference["flat"]:
        if e["pid"] is None:
            no_pid.add((e["result_path"], e["OriginDocumentPage"]))
        else:
            groups[(e["result_path"], e["pid"])].append(e)
    by_pid = [(k[0], k[1], len(v), tuple(sorted({e["OriginDocumentPage"] for e in v} - {None}))) for k, v in groups.items()]
    check(Q.pages_by_pid(spark, folder), by_pid, ["result_path", "pid", "records", "pages"])
    check(Q.pages_without_pid(spark, folder), list(no_pid), ["result_path", "page"])
    summary = []
    for (path, pid), v in groups.items():
        pages = {e["OriginDocumentPage"] for e in v} - {None}
        summary.append((path, pid, len(v), len(pages), min(pages) if pages else None, max(pages) if pages else None, len({e["label"] for e in v} - {None})))
    check(Q.encounter_summary(spark, folder), summary, ["result_path", "pid", "records", "pages", "first_page", "last_page", "labels"])


def test_label_jobs(spark, folder, reference):
    records, results = Counter(), defaultdict(set)
    conf = defaultdict(list)
    for e in reference["flat"]:
        records[e["label"]] += 1
        results[e["label"]].add(e["result_path"])
        if e["confidence"] is not None:
            conf[e["label"]].append(e["confidence"])
    check(Q.label_counts(spark, folder), [(k, n, len(results[k])) for k, n in records.items()], ["label", "records", "results"])
    stats = [(k, len(v), min(v), max(v), sum(v) / len(v)) for k, v in conf.items()]
    check(Q.confidence_by_label(spark, folder), stats, ["label", "records", "min_confidence", "max_confidence", "mean_confidence"])


def test_malformed_and_fields(spark, folder, reference):
    sizes = {f["result_path"]: len(f["body"]) for f in reference["files"]}
    bad = [(p, v[0], sizes[p]) for p, v in reference["parsed"].items() if v[0] is not None]
    check(Q.malformed_results(spark, folder), bad, ["result_path", "parse_error", "chars"])
    fields, results = Counter(), defaultdict(set)
    for p, v in reference["parsed"].items():
        if v[0] is None and v[3]:
            for rec in v[3]:
                for k in rec:
                    fields[k] += 1
                    results[k].add(p)
    check(Q.record_fields(spark, folder), [(k, n, len(results[k])) for k, n in fields.items()], ["field", "records", "results"])


def test_added_audits(spark, folder, reference):
    counts = Counter()
    per_result, below = Counter(), Counter()
    for e in reference["flat"]:
        if e["pid"] is not None:
            counts[(e["result_path"], e["pid"], e["label"])] += 1
        per_result[e["result_path"]] += 1
        if e["confidence"] is None or e["confidence"] < 0.9:
            below[e["result_path"]] += 1
    check(Q.encounter_label_counts(spark, folder), [(*k, n) for k, n in counts.items()], ["result_path", "pid", "label", "records"])
    queue = [(p, per_result[p], n, n / per_result[p]) for p, n in below.items()]
    check(Q.review_queue(spark, folder), queue, ["result_path", "records", "below_threshold", "share_below"])


LEAK = re.compile(r'"apiKey"[ \t\r\n]*:[ \t\r\n]*"((?:[^"\\]|\\.)*)"')


def test_more_result_jobs(spark, folder, reference):
    cols = ["result_path", "ordinal", "OriginDocumentName", "OriginDocumentPage", "label", "confidence", "pid"]
    kept = [tuple(e[c] for c in cols) for e in reference["flat"] if e["confidence"] is not None and e["confidence"] >= 0.9]
    check(Q.filter_confidence(spark, folder), kept, cols)

    pids = defaultdict(set)
    for e in reference["flat"]:
        if e["pid"] is not None and e["OriginDocumentPage"] is not None:
            pids[(e["result_path"], e["OriginDocumentPage"])].add(e["pid"])
    shared = [(p, page, tuple(sorted(s))) for (p, page), s in pids.items() if len(s) >= 2]
    check(Q.shared_pages(spark, folder), shared, ["result_path", "page", "pids"])

    leaks = []
    for f in reference["files"]:
        n = sum(1 for m in LEAK.finditer(f["body"]) if m.group(1) != "hidden" and not m.group(1).endswith("..."))
        if n:
            leaks.append((f["result_path"], n))
    check(Q.secret_leak_audit(spark, folder), leaks, ["result_path", "occurrences"])

    name_re = re.compile(r"^(.*)_([^_]+)\.([A-Za-z0-9_]+)\.json$")
    mismatches = []
    for f in reference["files"]:
        m = name_re.match(f["result_path"].rsplit("/", 1)[-1])
        if not m:
            continue
        try:
            d = json.loads(f["body"])
        except ValueError:
            d = None
        d = d if isinstance(d, dict) else {}
        body_state = as_text(d.get("state"))
        body_id = as_text(d.get("id"))
        state, job = m.group(3), m.group(2)
        if (body_state is None or state.lower() != body_state.lower()) or job != body_id:
            mismatches.append((f["result_path"], state, body_state, job, body_id))
    check(Q.result_name_body_mismatch(spark, folder), mismatches, ["result_path", "state", "body_state", "job_id", "body_job_id"])
