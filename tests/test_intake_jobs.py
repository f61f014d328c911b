"""Intake planning, job classification, reconciliation and key masking on small rows."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from folio.functions.redact import redact
from folio.operators import intake, jobs
from folio.sources import files as src


def listing(spark, paths):
    return spark.createDataFrame([(p, 10 if not p.endswith("empty.pdf") else 0, bytearray(p.encode())) for p in paths], "path string, length long, content binary")


def results_of(spark, names):
    return spark.createDataFrame([(n, "{}") for n in names], "result_path string, body string")


def test_scan_documents_rules(spark):
    paths = ["/in/a.pdf", "/in/B.PDF", "/in/_u.pdf", "/in/.h.pdf", "/in/_x/c.pdf", "/in/empty.pdf", "/in/k=v/d.png", "/in/e.jpg", "/in/f.txt", "/in/sp ace%.pdf"]
    docs = {r.path: r for r in src.scan_documents(listing(spark, paths), " pdf, pdf,png ,,jpg").collect()}
    assert set(docs) == {"/in/a.pdf", "/in/k=v/d.png", "/in/e.jpg", "/in/sp ace%.pdf"}
    assert (docs["/in/k=v/d.png"].dir, docs["/in/k=v/d.png"].stem, docs["/in/k=v/d.png"].ext) == ("/in/k=v", "d", "png")
    counts = {r.type: r.files for r in intake.count_by_type(src.scan_documents(listing(spark, paths)), "pdf,png,jpg,tif").collect()}
    assert counts == {"pdf": 2, "png": 1, "jpg": 1, "tif": 0}


def test_exact_and_prefix_completion(spark):
    docs = src.scan_documents(listing(spark, ["/in/scan1.pdf", "/in/scan10.pdf", "/in/a.pdf", "/in/a.png", "/in/only_err.pdf", "/in/up.pdf"]))
    res = results_of(spark, ["/in/scan10_7.completed.json", "/in/a_3.completed.json", "/in/only_err_4.error.json", "/in/sub/up_9.completed.json", "/in/x_1.Completed.json"])
    exact = {r.path for r in intake.skip_completed(docs, src.index_results(res)).collect()}
    assert exact == {"/in/scan1.pdf", "/in/only_err.pdf", "/in/up.pdf"}
    prefix = {r.path for r in intake.skip_completed_prefix(docs, res).collect()}
    assert prefix == {"/in/only_err.pdf"}
    diff = {r.path: r.kept_by for r in intake.prefix_exact_difference(intake.skip_completed(docs, src.index_results(res)), intake.skip_completed_prefix(docs, res)).collect()}
    assert diff == {"/in/scan1.pdf": "exact", "/in/up.pdf": "exact"}


def ledger_of(spark, lines):
    return spark.createDataFrame([("l.txt", i + 1, v) for i, v in enumerate(lines)], "ledger_file string, line_no long, value string")


def test_read_ledger(spark):
    lines = ["", "   ", "11 /in/a b.pdf \r", "12", "13 /in/a b.pdf", "13 /in/a b.pdf", "\t14 x"]
    parsed = [(r.job_id, r.path) for r in src.read_ledger(ledger_of(spark, lines)).orderBy("line_no").collect()]
    assert parsed == [("11", "/in/a b.pdf"), ("13", "/in/a b.pdf"), ("13", "/in/a b.pdf"), ("\t14", "x")]
    bad = [r.value for r in src.malformed_ledger_lines(ledger_of(spark, lines)).collect()]
    assert bad == ["12"]


def polls_of(spark, rows):
    base = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    data = [(pid, job, status, body, base + dt.timedelta(minutes=m)) for pid, job, status, body, m in rows]
    return spark.createDataFrame(data, "poll_id long, job_id string, http_status int, body string, polled_at timestamp")


def test_classify_responses(spark):
    rows = [
        (1, "a", 404, '{"state": "completed"}', 0),
        (2, "a", 500, '{"state": "Completed"}', 1),
        (3, "a", 200, '{"state": "ERROR"}', 2),
        (4, "a", 200, '{"state": ""}', 3),
        (5, "a", 503, "Service Unavailable", 4),
        (6, "a", 200, '{"state": " completed"}', 5),
        (7, "a", 200, '{"state": 5}', 6),
        (7, "a", 200, '{"state": 5}', 6),
    ]
    got = {r.poll_id: r.state for r in jobs.classify_responses(polls_of(spark, rows)).collect()}
    assert got == {1: "404error", 2: "completed", 3: "error", 4: "inprogress", 5: "inprogress", 6: "inprogress", 7: "inprogress"}


def test_reconcile_first_terminal_wins(spark):
    ledger = src.read_ledger(ledger_of(spark, ["a /in/a.pdf", "b /in/b.pdf", "c /in/c.pdf", "d /in/d.pdf", "a /in/a.pdf"]))
    rows = [
        (10, "a", 200, '{"state": "InProgress"}', 0),
        (12, "a", 200, '{"state": "error"}', 5),
        (11, "a", 200, '{"state": "completed"}', 9),
        (13, "b", 404, "", 1),
        (14, "b", 200, '{"state": "queued"}', 0),
        (15, "x", 200, '{"state": "completed"}', 0),
        (16, "d", 200, '{"state": "completed"}', 3),
        (17, "d", 200, '{"state": "error"}', 3),
    ]
    rec = {r.job_id: r for r in jobs.reconcile_jobs(ledger, jobs.classify_responses(polls_of(spark, rows))).collect()}
    assert set(rec) == {"a", "b", "c", "d"}
    assert (rec["a"].state, rec["a"].finished, rec["a"].decided_poll_id) == ("error", True, 12)
    assert (rec["b"].state, rec["b"].finished) == ("404error", False)
    assert (rec["c"].state, rec["c"].finished) == (None, False)
    assert (rec["d"].state, rec["d"].decided_poll_id) == ("completed", 16)
    summary = jobs.pending_summary(jobs.reconcile_jobs(ledger, jobs.classify_responses(polls_of(spark, rows)))).collect()
    assert [(r.pending_jobs, r.job_ids) for r in summary] == [(2, ["b", "c"])]


def test_pending_summary_when_nothing_is_pending(spark):
    empty = spark.createDataFrame([], "job_id string, path string, state string, finished boolean")
    assert [(r.pending_jobs, r.job_ids) for r in jobs.pending_summary(empty).collect()] == [(0, [])]


def test_enqueue_is_idempotent(spark):
    ledger = src.read_ledger(ledger_of(spark, ["1 /in/a.pdf", "2 /in/b.pdf"]))
    replies = spark.createDataFrame(
        [(5, "/in/c.pdf", 200, '{"id": 3}'), (6, "/in/d.pdf", 201, '{"id": 4}'), (7, "/in/a.pdf", 200, '{"id": "1"}'), (8, "/in/e.pdf", 200, "<html>")],
        "reply_id long, path string, http_status int, body string",
    )
    accepted = jobs.accept_submissions(replies)
    once = jobs.enqueue_jobs(ledger, accepted)
    twice = jobs.enqueue_jobs(ledger, accepted.unionByName(accepted))
    assert sorted(once.collect()) == sorted(twice.collect())
    assert {r.job_id: r.path for r in once.collect()} == {"1": "/in/a.pdf", "2": "/in/b.pdf", "3": "/in/c.pdf"}
    reasons = {r.reply_id: r.reason for r in jobs.rejected_submissions(replies).collect()}
    assert reasons == {6: "status", 8: "invalid_json"}


def test_redaction_modes(spark):
    # Made-up keys for the test.
    body = '{"metadata": {"apiKey": "abcdefghijklmnopqrstu", "inner": {"apiKey":"short"}}, "v": "\\"apiKey\\": \\"x\\""}'
    df = spark.createDataFrame([(body,), ("<p>apiKey</p>",)], "body string")
    hidden = [r.b for r in df.select(redact(F.col("body")).alias("b")).collect()]
    prefix = [r.b for r in df.select(redact(F.col("body"), "prefix").alias("b")).collect()]
    assert hidden[0] == '{"metadata": {"apiKey": "hidden", "inner": {"apiKey":"hidden"}}, "v": "\\"apiKey\\": \\"x\\""}'
    assert prefix[0] == '{"metadata": {"apiKey": "abcdefghijklmno...", "inner": {"apiKey":"hidden"}}, "v": "\\"apiKey\\": \\"x\\""}'
    assert hidden[1] == prefix[1] == "<p>apiKey</p>"


@settings(max_examples=5, deadline=None)
@given(st.lists(st.text(alphabet=st.characters(blacklist_categories=("Cs",), blacklist_characters='"\\'), max_size=30), min_size=1, max_size=5))
def test_no_key_survives_redaction(spark, keys):
    bodies = [(f'{{"metadata": {{"apiKey": "{k}"}}, "n": 1}}',) for k in keys]
    df = spark.createDataFrame(bodies, "body string")
    for mode in ("hidden", "prefix"):
        out = [r.b for r in df.select(redact(F.col("body"), mode).alias("b")).collect()]
        for k, masked in zip(keys, out):
            value = masked.split('"apiKey": "', 1)[1].split('"', 1)[0]
            assert value != k or k in ("hidden",) or (mode == "prefix" and value.endswith("...") and k.endswith("..."))


@settings(max_examples=4, deadline=None)
@given(st.lists(st.tuples(st.sampled_from("abcde"), st.integers(0, 30), st.sampled_from(["InProgress", "completed", "ERROR", ""]), st.sampled_from([200, 404, 500])), max_size=25))
def test_finished_and_pending_partition_the_ledger(spark, polls):
    ledger = src.read_ledger(ledger_of(spark, [f"{j} /in/{j}.pdf" for j in "abcdef"]))
    rows = [(i, job, status, f'{{"state": "{state}"}}', minute) for i, (job, minute, state, status) in enumerate(polls)]
    rec = jobs.reconcile_jobs(ledger, jobs.classify_responses(polls_of(spark, rows) if rows else polls_of(spark, [(0, "zz", 200, "{}", 0)]))).collect()
    assert sorted(r.job_id for r in rec) == list("abcdef")
    assert all(r.finished == (r.state in ("completed", "error")) for r in rec)
