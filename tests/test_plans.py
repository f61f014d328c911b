"""Physical plans keep the properties the jobs rely on at scale."""

import contextlib
import io
import re

import pytest

import folio.queries as Q

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")
PAIRWISE_NODES = ("BroadcastNestedLoopJoin", "CartesianProduct")


def plan_of(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain()
    return buf.getvalue()


def scan_columns(plan: str, table: str) -> list[str]:
    """Columns read by each scan of ``table`` in a plan."""
    out = []
    for line in plan.splitlines():
        if "FileScan" in line and f"/{table}.parquet" in line:
            out.append(line.split("FileScan parquet [", 1)[1].split("]", 1)[0])
    return out


def test_planning_never_reads_document_bytes(spark, sf_mid):
    for job in (Q.plan_submissions, Q.skip_completed, Q.skip_completed_prefix, Q.skip_pending, Q.document_status, Q.count_by_type):
        plan = plan_of(job(spark, sf_mid))
        scans = scan_columns(plan, "scan_files")
        assert scans and all("content" not in cols for cols in scans), (job.__name__, scans)
        assert not any(node in plan for node in PAIRWISE_NODES), job.__name__


def test_page_audits_need_no_keyed_shuffle(spark, sf_mid):
    # A round-robin spread of a single-partition input is allowed; a shuffle by key is not.
    for job in (Q.pages_without_predictions, Q.pages_without_predictions_last, Q.page_coverage, Q.parse_results):
        assert "Exchange hashpartitioning" not in plan_of(job(spark, sf_mid)), job.__name__


def test_each_body_is_parsed_once(spark, sf_mid):
    plan = plan_of(Q.flatten_extractions(spark, sf_mid))
    assert len(re.findall(r"from_json\(\S*StructField\(response,", plan)) == 1
    plan = plan_of(Q.classify_responses(spark, sf_mid))
    assert len(re.findall(r"from_json\(\S*StructField\(id,", plan)) == 1


def test_job_decisions_aggregate_partially(spark, sf_mid):
    plan = plan_of(Q.reconcile_jobs(spark, sf_mid))
    assert "partial_min" in plan and "partial_max" in plan
    assert "Window" not in plan


@pytest.mark.parametrize(
    "name",
    ["parse_results", "flatten_extractions", "sort_extractions", "reconcile_jobs", "plan_submissions", "build_requests", "bundle_results", "redact_credentials", "late_responses", "pending_by_pass"],
)
def test_no_python_in_relational_jobs(spark, sf_mid, name):
    plan = plan_of(getattr(Q, name)(spark, sf_mid))
    assert not any(node in plan for node in PYTHON_NODES)


def test_request_building_keeps_bytes_local(spark, sf_mid):
    from folio.operators import intake
    from folio.sources import files as src
    from folio.sources.tables import Tables

    t = Tables(spark, sf_mid)
    documents = src.scan_documents(t.scan_files)
    planned = intake.plan_submissions(documents.drop("content"), src.index_results(t.result_files), src.read_ledger(t.ledger_lines))
    requests = intake.build_requests(documents, t.upload_locations, planned=planned)
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        requests.explain(mode="formatted")
    lines = buf.getvalue().splitlines()
    # Bytes are hashed where they are read: no keyed exchange takes the content
    # column as input.  A round-robin spread of a single-partition scan may.
    keyed = [
        lines[i + 1]
        for i, line in enumerate(lines[:-2])
        if line.startswith("(") and " Exchange" in line and "hashpartitioning" in lines[i + 2]
    ]
    assert keyed
    assert all("content" not in inputs for inputs in keyed), keyed
