"""Jobs that have no exact SQL, checked against exact computations or their batch twins."""

import json
import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

import folio.queries as Q


def bag(df):
    return Counter(tuple(r) for r in df.collect())


def within_rank_error(values, estimate, q, slack=0.01):
    n = len(values)
    below = sum(v <= estimate for v in values)
    above = sum(v >= estimate for v in values)
    return below >= (q - slack) * n and above >= (1 - q - slack) * n


def test_confidence_quantiles_rank_error(spark, sf_mid):
    exact = defaultdict(list)
    for r in Q.flatten_extractions(spark, sf_mid).filter("label IS NOT NULL AND confidence IS NOT NULL").collect():
        exact[r.label].append(r.confidence)
    got = {r.label: r for r in Q.approx_confidence_quantiles(spark, sf_mid).collect()}
    assert set(got) == set(exact)
    for label, values in exact.items():
        row = got[label]
        assert row.rows == len(values)
        for q, est in ((0.1, row.p10), (0.5, row.p50), (0.9, row.p90)):
            assert within_rank_error(values, est, q), (label, q)


def test_turnaround_quantiles_rank_error(spark, sf_mid):
    exact = defaultdict(list)
    for r in Q.job_turnaround(spark, sf_mid).collect():
        exact[r.state].append(r.seconds)
    got = {r.state: r for r in Q.turnaround_quantiles_approx(spark, sf_mid).collect()}
    assert set(got) == set(exact)
    for state, values in exact.items():
        for q, est in ((0.5, got[state].p50), (0.9, got[state].p90), (0.99, got[state].p99)):
            assert within_rank_error(values, est, q), (state, q)


def test_distinct_encounters_estimate(spark, sf_mid):
    exact, results = defaultdict(set), defaultdict(set)
    for r in Q.flatten_extractions(spark, sf_mid).filter("pid IS NOT NULL").collect():
        d = r.result_path.rsplit("/", 1)[0]
        exact[d].add((r.result_path, r.pid))
        results[d].add(r.result_path)
    got = {r.dir: r for r in Q.approx_distinct_encounters(spark, sf_mid).collect()}
    assert set(got) == set(exact)
    for d, pairs in exact.items():
        assert got[d].results == len(results[d])
        assert abs(got[d].encounters_estimate - len(pairs)) <= 0.05 * len(pairs)


def test_stream_new_documents_equals_plan(spark, sf_mid):
    assert bag(Q.stream_new_documents(spark, sf_mid)) == bag(Q.plan_submissions(spark, sf_mid))


def test_stream_job_outcomes_equals_first_terminal_by_arrival(spark, sf_mid):
    classified = Q.classify_responses(spark, sf_mid).filter(F.col("state").isin("completed", "error"))
    first = classified.groupBy("job_id").agg(F.min(F.struct("poll_id", "state", "polled_at")).alias("f"))
    expected = sorted((r.job_id, r.f.state, r.f.poll_id, r.f.polled_at) for r in first.collect())
    got = sorted((r.job_id, r.state, r.poll_id, r.polled_at) for r in Q.stream_job_outcomes(spark, sf_mid).collect())
    assert got == expected
    counts = defaultdict(int)
    for _, state, _, _ in expected:
        counts[state] += 1
    assert {r.state: r.jobs for r in Q.stream_state_counts(spark, sf_mid).collect()} == counts


def test_stream_results_to_csv_equals_batch(spark, sf_mid):
    assert bag(Q.stream_results_to_csv(spark, sf_mid)) == bag(Q.write_document_csv(spark, sf_mid))


def test_convert_jobs_equal_writers(spark, sf_mid):
    assert bag(Q.convert_results_to_csv(spark, sf_mid)) == bag(Q.write_document_csv(spark, sf_mid))
    assert bag(Q.convert_results_split_pid(spark, sf_mid)) == bag(Q.write_pid_csv(spark, sf_mid))


def test_catalog_merge_equals_full_catalog(spark, sf_mid):
    assert bag(Q.upsert_result_catalog(spark, sf_mid)) == bag(Q.current_results(spark, sf_mid))
    assert bag(Q.upsert_result_catalog(spark, sf_mid, cutoff="2026-04-01 00:00:00")) == bag(Q.current_results(spark, sf_mid))


def test_request_json(spark, sf_mid):
    rows = Q.build_requests(spark, sf_mid).collect()
    assert rows
    for r in rows:
        req = json.loads(r.request_json)
        assert req["name"] == "customername_job_x"
        assert req["request"]["service"] == "intake-east"
        doc = req["request"]["document"]
        assert doc == {
            "name": r.name,
            "dataType": "blob",
            "encodingType": "base64/utf-8",
            "mimeType": r.mime_type,
            "model": "base-medrec-anesthesia",
            "confidenceInterval": 0.9,
            "isPerformOCR": True,
            "sizeBytes": r.size_bytes,
            "md5Sum": r.md5,
            "dataKey": r.data_key,
        }
    assert sorted(r.path for r in Q.post_run(spark, sf_mid).collect()) == sorted(r.path for r in Q.plan_submissions(spark, sf_mid).collect())
    assert bag(Q.reprocess_run(spark, sf_mid)) == Counter(tuple(r) for r in rows)


def test_payload_is_unwrapped_base64(spark, sf_mid):
    for r in Q.fingerprint_documents(spark, sf_mid).collect():
        assert len(r.payload) == 4 * math.ceil(r.size_bytes / 3)
        assert "\n" not in r.payload and "\r" not in r.payload


def test_both_run_rules(spark, sf_mid):
    sent = {r.path for r in Q.both_run(spark, sf_mid).collect()}
    jobs = Q.get_run(spark, sf_mid).collect()
    docs = {r.path for r in Q.scan_documents(spark, sf_mid).collect()}
    assert sent <= docs
    pending = {r.path for r in jobs if not r.finished}
    assert not sent & pending
    just_completed = {r.path for r in jobs if r.finished and r.state == "completed"}
    assert not sent & just_completed


@pytest.mark.parametrize("name", ["run_extraction"])
def test_extraction_gives_one_response_per_planned_document(spark, sf_mid, name):
    responses = Q.run_extraction(spark, sf_mid).collect()
    planned = {r.path for r in Q.plan_submissions(spark, sf_mid).collect()}
    assert sorted(r.path for r in responses) == sorted(planned)
    assert all(r.http_status in (200, 500) and json.loads(r.body)["state"] in ("completed", "error") for r in responses)
