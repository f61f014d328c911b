"""Sending identical scans once, and results that may not replace stored ones."""

import datetime

from folio import queries as Q
from folio.operators import intake
from folio.sinks import writers


def test_identical_scans_are_sent_once(spark):
    rows = [("b", "new", "x"), ("a", "failed", "x"), ("d", "completed", "y"), ("c", "new", "y"), ("z", "pending", "y"), ("f", "pending", "w"), ("e", "new", "w"), ("g", "new", "v")]
    table = spark.createDataFrame(rows, "path string, status string, md5 string")
    found = {r.path: (r.send, r.source_path) for r in intake.plan_unique_submissions(table, table).collect()}
    assert found == {"a": (True, "a"), "b": (False, "a"), "c": (False, "d"), "e": (False, "f"), "g": (True, "g")}


def test_conflicts_ignore_how_keys_were_masked(spark):
    at = datetime.datetime(2026, 5, 1)
    # Made-up bodies and keys.
    mine = [(p, "1", "completed", '{"apiKey":"hidden","v":1}') for p in ("same", "other", "cut", "fresh")]
    stored = [("same", at, '{"apiKey":"abcdefghijklmno...","v":1}'), ("other", at, '{"apiKey":"hidden","v":2}'), ("cut", at, '{"apiKey"'), ("gone", at, "{}")]
    results = spark.createDataFrame(mine, "result_path string, job_id string, state string, body string")
    earlier = spark.createDataFrame(stored, "result_path string, stored_at timestamp, body string")
    assert {r.result_path for r in writers.result_conflicts(results, earlier).collect()} == {"other", "cut"}


def test_jobs_over_the_tables(spark, sf_mid):
    plan = Q.plan_unique_submissions(spark, sf_mid)
    assert plan.count() == Q.plan_submissions(spark, sf_mid).count()
    assert plan.filter("send").groupBy("md5").count().filter("count > 1").isEmpty()
    assert Q.result_store_conflicts(spark, sf_mid).filter("body is null").isEmpty()
