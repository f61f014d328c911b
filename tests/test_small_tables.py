"""Jobs over a small set of made-up tables, against rows worked out by hand."""

import datetime as dt
import hashlib
import tempfile

import pytest

import folio.queries as Q

IN = "/data/intake"


def at(day, hour, minute=0):
    return dt.datetime(2026, 3, day, hour, minute, tzinfo=dt.timezone.utc)


def seen(day, hour, minute=0):
    """The same instant as a session in UTC returns it."""
    return at(day, hour, minute).replace(tzinfo=None)


SCANS = [("a.pdf", b"one!"), ("a.png", b"one!"), ("b.pdf", b"twotwo"), ("sub/c.pdf", b"three"), ("d.pdf", b"done")]
RESULTS = [("b_10000002.error.json", at(1, 1)), ("b_10000003.error.json", at(1, 5)), ("sub/d_10000004.error.json", at(1, 9)), ("d_10000004.completed.json", at(1, 2)), ("note.txt", at(1, 2))]
LEDGER = ["1 a.pdf", "2 gone.pdf", "3 sub/c.pdf", "3 sub/c.pdf", "4 sub/c.pdf"]
REPLIES = [(1, "b.pdf", 200, '{"id": 7}'), (2, "b.pdf", 500, '{"id": 8}'), (3, "b.pdf", 200, "{}"), (4, "a.pdf", 200, '{"id": "1"}')]
POLLS = [
    (1, "1", 200, '{"state": "Completed"}', at(1, 10)),
    (2, "1", 200, '{"state": "ERROR"}', at(1, 9)),  # made before the one that arrived first
    (3, "3", 200, '{"state": "InProgress"}', at(1, 12)),
    (4, "4", 404, "", at(2, 1)),
    (5, "3", 200, '{"state": "completed"}', at(3, 8)),
    (5, "3", 200, '{"state": "completed"}', at(3, 8)),
]
LOCATIONS = [
    (1, "a.pdf", {"key": "k1"}, at(1, 1)),
    (2, "a.pdf", {"key": "k2"}, at(1, 1)),
    (3, "a.pdf", None, at(1, 9)),
    (4, "b.pdf", {"policy": "p"}, at(1, 1)),
]


@pytest.fixture(scope="module")
def folder(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    tables = {
        "scan_files": ([(f"{IN}/{p}", at(1, 0), len(c), bytearray(c)) for p, c in SCANS], "path string, modification_time timestamp, length long, content binary"),
        "result_files": ([(f"{IN}/{p}", t, "{}") for p, t in RESULTS], "result_path string, modified_at timestamp, body string"),
        "ledger_lines": ([("l.txt", i, line.replace(" ", f" {IN}/")) for i, line in enumerate(LEDGER, 1)], "ledger_file string, line_no long, value string"),
        "submission_replies": ([(i, f"{IN}/{p}", s, b, at(1, 8)) for i, p, s, b in REPLIES], "reply_id long, path string, http_status int, body string, replied_at timestamp"),
        "status_polls": (POLLS, "poll_id long, job_id string, http_status int, body string, polled_at timestamp"),
        "upload_locations": ([(i, f"{IN}/{p}", None, f, t) for i, p, f, t in LOCATIONS], "location_id long, path string, url string, fields map<string,string>, issued_at timestamp"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{root}/{name}.parquet")
    return root


JOBS = [("1", f"{IN}/a.pdf"), ("2", f"{IN}/gone.pdf"), ("3", f"{IN}/sub/c.pdf"), ("4", f"{IN}/sub/c.pdf")]
EXPECTED = {
    "read_results": [(f"{IN}/{p}", f"{IN}/{p}".rsplit("/", 1)[0], "{}") for p, _ in RESULTS[:-1]],
    "latest_upload_key": [(f"{IN}/a.pdf", "k2", 2, seen(1, 1))],
    "duplicate_content": [(hashlib.md5(b"one!").hexdigest(), 2, 4, [f"{IN}/a.pdf", f"{IN}/a.png"])],
    "shared_stems": [(IN, "a", 2, ["pdf", "png"])],
    "upload_volume": [("pdf", 1, 6, 8), ("png", 1, 4, 8)],
    "retry_candidates": [(f"{IN}/b.pdf", 2, seen(1, 5))],
    "orphan_ledger_jobs": [JOBS[1]],
    "paths_with_several_jobs": [(f"{IN}/sub/c.pdf", 2, ["3", "4"])],
    "conflicting_outcomes": [("1", "error", ["completed", "error"], 2)],
    "late_responses": [(2, "1", seen(1, 9), seen(1, 10), True)],
    "poll_volume_by_day": [(dt.date(2026, 3, 1), 200, 3, 2), (dt.date(2026, 3, 2), 404, 1, 1), (dt.date(2026, 3, 3), 200, 1, 1)],
    "pending_by_pass": [(dt.date(2026, 3, 1), 1, 3), (dt.date(2026, 3, 2), 1, 3), (dt.date(2026, 3, 3), 2, 2)],
    "job_state_counts": [("error", 1), ("none", 1), ("completed", 1), ("404error", 1)],
    "stuck_jobs": [(*JOBS[3], 1, seen(2, 1), seen(2, 1))],
    "submission_outcome_summary": [(200, True, 2, 2), (200, False, 1, 1), (500, False, 1, 1)],
    "submit_and_enqueue": [*JOBS, ("7", f"{IN}/b.pdf")],
    "next_ledger": [(*JOBS[1], None), (*JOBS[3], "404error"), ("7", f"{IN}/b.pdf", None)],
    "job_turnaround": [(4, "1", f"{IN}/a.pdf", "error", seen(1, 8), seen(1, 9), 3600.0)],
}


@pytest.mark.parametrize("name", EXPECTED)
def test_rows_worked_out_by_hand(spark, folder, name):
    found = [tuple(row) for row in getattr(Q, name)(spark, folder).collect()]
    assert sorted(found, key=str) == sorted(EXPECTED[name], key=str)
