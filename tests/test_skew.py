"""Hot keys: one job or one folder holding a large share of the rows gives whole, exact results."""

import datetime as dt
import random

import pytest

from folio.operators import intake, jobs
from folio.sources import files as src


def brute_late(rows):
    """For each response, the greatest polled_at among earlier-arrived responses of its job."""
    out = {}
    for pid, job, at in rows:
        earlier = [a for p, j, a in rows if j == job and p < pid]
        behind = max(earlier) if earlier else None
        if behind is not None and behind > at:
            out[pid] = behind
    return out


@pytest.mark.parametrize("parts", [2, 3, 7, 64])
@pytest.mark.parametrize("gap", [1, 5_000_000])
def test_late_responses_across_parts(spark, parts, gap):
    rnd = random.Random(7)
    base = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    rows = []
    for pid in range(1, 121):
        # Job "hot" gets about 40% of all responses.
        job = "hot" if rnd.random() < 0.4 else rnd.choice(["a", "b", "c", "d"])
        rows.append((pid * gap, job, base + dt.timedelta(minutes=rnd.randint(0, 90))))
    df = spark.createDataFrame(
        [(p, j, 200, '{"state": "InProgress"}', a) for p, j, a in rows],
        "poll_id long, job_id string, http_status int, body string, polled_at timestamp",
    )
    got = {r.poll_id: r.behind for r in jobs.late_responses(df, jobs.classify_responses(df), parts=parts).collect()}
    # Spark returns naive datetimes in the session time zone, which is UTC.
    want = {p: a.replace(tzinfo=None) for p, a in brute_late(rows).items()}
    assert want and got == want


def test_hot_job_reconciles_exactly(spark):
    base = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    polls = [(i, "hot", 404, "", base + dt.timedelta(seconds=i)) for i in range(1, 400)]
    polls += [(1000 + i, f"j{i}", 200, '{"state": "completed"}', base) for i in range(200)]
    polls += [(2000, "hot", 200, '{"state": "completed"}', base + dt.timedelta(seconds=500))]
    df = spark.createDataFrame(polls, "poll_id long, job_id string, http_status int, body string, polled_at timestamp")
    lines = [("l", 1, "hot /in/hot.pdf")] + [("l", i + 2, f"j{i} /in/{i}.pdf") for i in range(200)]
    ledger = src.read_ledger(spark.createDataFrame(lines, "ledger_file string, line_no long, value string"))
    rec = {r.job_id: r for r in jobs.reconcile_jobs(ledger, jobs.classify_responses(df)).collect()}
    assert len(rec) == 201
    assert (rec["hot"].state, rec["hot"].decided_poll_id) == ("completed", 2000)
    stuck = jobs.stuck_jobs(jobs.reconcile_jobs(ledger, jobs.classify_responses(df.filter("poll_id < 2000"))), jobs.classify_responses(df))
    assert [(r.job_id, r.polls) for r in stuck.collect()] == [("hot", 400)]


def test_hot_folder_progress(spark):
    paths = [f"/in/hot/d{i}.pdf" for i in range(300)] + [f"/in/f{i % 7}/d{i}.pdf" for i in range(200)]
    files = spark.createDataFrame([(p, 1, bytearray(b"x")) for p in paths], "path string, length long, content binary")
    docs = src.scan_documents(files)
    index = src.index_results(spark.createDataFrame([(f"/in/hot/d{i}_1.completed.json",) for i in range(0, 300, 3)], "result_path string"))
    ledger = src.read_ledger(spark.createDataFrame([("l", 1, "5 /in/hot/d1.pdf")], "ledger_file string, line_no long, value string"))
    progress = {r.dir: r for r in intake.folder_progress(intake.document_status(docs, index, ledger)).collect()}
    hot = progress["/in/hot"]
    assert (hot.documents, hot.completed, hot.pending, hot.new) == (300, 100, 1, 199)
    assert sum(r.documents for r in progress.values()) == 500
