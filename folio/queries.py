"""Every job of the library as a function of (spark, table folder).

Each function reads the raw tables it needs from ``folder`` (one Parquet
dataset per table), runs the library operators over the whole tables and
returns the result DataFrame.  Jobs that store output write it under a new
folder below the session's checkpoint root (see ``folio.session``).
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.functions.redact import redact
from folio.operators import audits, bundles, extracted, extraction, history, intake, jobs, results
from folio.plans import runs
from folio.session import work_folder
from folio.sinks import writers
from folio.sources import files as src
from folio.sources.tables import Tables, read_table_stream
from folio.streaming import streams

INTAKE_ROOT = "/data/intake"


# --- shared inputs ---------------------------------------------------------------


def _documents(t: Tables, with_content: bool = False) -> DataFrame:
    docs = src.scan_documents(t.scan_files)
    return docs if with_content else docs.drop("content")


def _parsed(t: Tables) -> DataFrame:
    return results.parse_results(t.result_files)


def _extractions(t: Tables) -> DataFrame:
    return results.flatten_extractions(_parsed(t))


def _ledger(t: Tables) -> DataFrame:
    return src.read_ledger(t.ledger_lines)


def _classified(t: Tables) -> DataFrame:
    return jobs.classify_responses(t.status_polls)


def _reconciled(t: Tables) -> DataFrame:
    return jobs.reconcile_jobs(_ledger(t), _classified(t))


# --- results and audits -----------------------------------------------------------


def parse_results(spark: SparkSession, folder: str) -> DataFrame:
    """Each result file parsed into document name, page count, records and parse error."""
    return _parsed(Tables(spark, folder)).drop("ordinals")


def flatten_extractions(spark: SparkSession, folder: str) -> DataFrame:
    """One typed row per predicted field of every parsed result."""
    return _extractions(Tables(spark, folder))


def filter_confidence(spark: SparkSession, folder: str, threshold: float = 0.9) -> DataFrame:
    """Extractions whose confidence reaches the threshold."""
    return results.filter_confidence(_extractions(Tables(spark, folder)), threshold).drop("extra")


def sort_extractions(spark: SparkSession, folder: str) -> DataFrame:
    """Each result's extractions ranked by page, label and descending confidence."""
    ranked = results.sort_extractions(_extractions(Tables(spark, folder)))
    return ranked.select("result_path", "position", "ordinal", "OriginDocumentPage", "label", "confidence", "pid")


def record_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Every record field name in use, for a corpus-wide CSV header."""
    return results.record_fields(_parsed(Tables(spark, folder)))


def malformed_results(spark: SparkSession, folder: str) -> DataFrame:
    """Result files that cannot be converted, with the reason."""
    return results.malformed_results(Tables(spark, folder).result_files)


def secret_leak_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Stored result files that still hold an unmasked API key."""
    return results.secret_leak_audit(Tables(spark, folder).result_files)


def result_name_body_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Result files whose name and body disagree about state or job id."""
    return results.result_name_body_mismatch(Tables(spark, folder).result_files)


def pages_by_pid(spark: SparkSession, folder: str) -> DataFrame:
    """Pages of each predicted encounter within a result."""
    return audits.pages_by_pid(_extractions(Tables(spark, folder)))


def pages_without_pid(spark: SparkSession, folder: str) -> DataFrame:
    """Pages with at least one extraction that has no encounter id."""
    return audits.pages_without_pid(_extractions(Tables(spark, folder)))


def pages_without_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Pages 1 .. P-1 of each result that produced no extraction."""
    return audits.missing_pages(_parsed(Tables(spark, folder)), include_last_page=False)


def pages_without_predictions_last(spark: SparkSession, folder: str) -> DataFrame:
    """Pages 1 .. P of each result that produced no extraction."""
    return audits.missing_pages(_parsed(Tables(spark, folder)), include_last_page=True)


def page_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per result: pages processed, extractions, pages covered and pages missing."""
    return audits.page_coverage(_parsed(Tables(spark, folder)))


def encounter_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Size, page span and label variety of each predicted encounter."""
    return audits.encounter_summary(_extractions(Tables(spark, folder)))


def shared_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Pages claimed by more than one encounter of a result."""
    return audits.shared_pages(_extractions(Tables(spark, folder)))


def label_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Extractions and results per label."""
    return audits.label_counts(_extractions(Tables(spark, folder)))


def confidence_by_label(spark: SparkSession, folder: str) -> DataFrame:
    """Confidence count, minimum, maximum and mean per label."""
    return audits.confidence_by_label(_extractions(Tables(spark, folder)))


def approx_confidence_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate confidence quantiles per label."""
    return audits.approx_confidence_quantiles(_extractions(Tables(spark, folder)))


def approx_distinct_encounters(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct encounters per folder of results."""
    return audits.approx_distinct_encounters(_parsed(Tables(spark, folder)))


def encounter_label_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Extractions per encounter and label, for completeness review."""
    return audits.encounter_label_counts(_extractions(Tables(spark, folder)))


def review_queue(spark: SparkSession, folder: str, threshold: float = 0.9) -> DataFrame:
    """Results holding extractions below the confidence threshold."""
    return audits.review_queue(_extractions(Tables(spark, folder)), threshold)


# --- sources ----------------------------------------------------------------------


def scan_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents of the default types in the intake listing, with bytes and path parts."""
    return _documents(Tables(spark, folder), with_content=True)


def read_results(spark: SparkSession, folder: str) -> DataFrame:
    """Result files under the intake root, read recursively, with their full text."""
    return src.read_results(Tables(spark, folder).result_files, INTAKE_ROOT, recursive=True)


def index_results(spark: SparkSession, folder: str) -> DataFrame:
    """Result files catalogued by folder, stem, job id and state from their names."""
    return src.index_results(Tables(spark, folder).result_files)


def read_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Ledger lines parsed into job id and path."""
    return _ledger(Tables(spark, folder))


def malformed_ledger_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Ledger lines that name no path."""
    return src.malformed_ledger_lines(Tables(spark, folder).ledger_lines)


# --- intake -----------------------------------------------------------------------


def count_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """Files per requested type, zeros included."""
    return intake.count_by_type(_documents(Tables(spark, folder)))


def fingerprint_documents(spark: SparkSession, folder: str) -> DataFrame:
    """MD5, size and base64 payload of every document."""
    return intake.fingerprint_documents(_documents(Tables(spark, folder), with_content=True))


def skip_completed(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without a completed result beside them (exact folder and stem)."""
    t = Tables(spark, folder)
    return intake.skip_completed(_documents(t), src.index_results(t.result_files)).select(*intake.PLAN_COLUMNS)


def skip_completed_prefix(spark: SparkSession, folder: str) -> DataFrame:
    """Documents kept under prefix matching of completed result names."""
    t = Tables(spark, folder)
    return intake.skip_completed_prefix(_documents(t), t.result_files).select(*intake.PLAN_COLUMNS)


def skip_pending(spark: SparkSession, folder: str) -> DataFrame:
    """Documents whose path has no job in the ledger."""
    t = Tables(spark, folder)
    return intake.skip_pending(_documents(t), _ledger(t)).select(*intake.PLAN_COLUMNS)


def plan_submissions(spark: SparkSession, folder: str, reprocess: bool = False) -> DataFrame:
    """Documents neither completed nor pending: the work set of a run."""
    t = Tables(spark, folder)
    planned = intake.plan_submissions(_documents(t), src.index_results(t.result_files), _ledger(t), reprocess)
    return planned.select(*intake.PLAN_COLUMNS)


def _status(t: Tables) -> DataFrame:
    return intake.document_status(_documents(t), src.index_results(t.result_files), _ledger(t))


def document_status(spark: SparkSession, folder: str) -> DataFrame:
    """Completed, pending, failed or new, with result and job counts, per document."""
    return _status(Tables(spark, folder)).drop("dir", "stem")


def document_history(spark: SparkSession, folder: str) -> DataFrame:
    """Everything that happened to each document, in order of time."""
    t = Tables(spark, folder)
    accepted = jobs.accept_submissions(t.submission_replies)
    return history.document_history(
        src.scan_documents(t.scan_files, keep=("modification_time",)).drop("content"),
        t.upload_locations,
        t.submission_replies,
        accepted,
        jobs.enqueue_jobs(_ledger(t), accepted),
        _classified(t),
        src.index_results(t.result_files, keep=("modified_at",)),
    )


def plan_unique_submissions(spark: SparkSession, folder: str) -> DataFrame:
    """Documents still to be extracted, each distinct scan to be sent only once."""
    t = Tables(spark, folder)
    documents = _documents(t, with_content=True)
    return intake.plan_unique_submissions(_status(t), documents.select("path", F.md5("content").alias("md5")))


def folder_progress(spark: SparkSession, folder: str) -> DataFrame:
    """Documents per folder and status."""
    return intake.folder_progress(_status(Tables(spark, folder)))


def duplicate_content(spark: SparkSession, folder: str) -> DataFrame:
    """Digests stored under two or more paths."""
    return intake.duplicate_content(fingerprint_documents(spark, folder).drop("payload"))


def retry_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Documents whose jobs only failed, with the time of the latest error."""
    t = Tables(spark, folder)
    index = src.index_results(t.result_files, keep=("modified_at",))
    return intake.retry_candidates(_status(t), index)


def upload_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes the next run would upload, per file type."""
    t = Tables(spark, folder)
    planned = intake.plan_submissions(_documents(t), src.index_results(t.result_files), _ledger(t))
    return intake.upload_volume(planned)


def latest_upload_key(spark: SparkSession, folder: str) -> DataFrame:
    """Data key of the latest usable upload location per file."""
    return intake.latest_upload_key(Tables(spark, folder).upload_locations)


def build_requests(spark: SparkSession, folder: str) -> DataFrame:
    """One extraction request per document, with fingerprint and data key."""
    t = Tables(spark, folder)
    return intake.build_requests(_documents(t, with_content=True), t.upload_locations)


def shared_stems(spark: SparkSession, folder: str) -> DataFrame:
    """Documents sharing folder and stem, so one result covers several."""
    return intake.shared_stems(_documents(Tables(spark, folder)))


def prefix_exact_difference(spark: SparkSession, folder: str) -> DataFrame:
    """Documents the two completion-matching modes judge differently."""
    return intake.prefix_exact_difference(skip_completed(spark, folder), skip_completed_prefix(spark, folder))


def orphan_ledger_jobs(spark: SparkSession, folder: str) -> DataFrame:
    """Ledger jobs whose document is no longer in the intake tree."""
    t = Tables(spark, folder)
    return intake.orphan_ledger_jobs(_ledger(t), t.scan_files)


# --- jobs -------------------------------------------------------------------------


def accept_submissions(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted submissions as (job id, path) pairs."""
    return jobs.accept_submissions(Tables(spark, folder).submission_replies).select("reply_id", "job_id", "path")


def rejected_submissions(spark: SparkSession, folder: str) -> DataFrame:
    """Submission replies that were not accepted, with the reason."""
    return jobs.rejected_submissions(Tables(spark, folder).submission_replies)


def submission_outcome_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Submission replies per HTTP status and acceptance."""
    return jobs.submission_outcome_summary(Tables(spark, folder).submission_replies)


def classify_responses(spark: SparkSession, folder: str) -> DataFrame:
    """A job state for every status response."""
    return _classified(Tables(spark, folder))


def redact_credentials(spark: SparkSession, folder: str) -> DataFrame:
    """Status responses with every API key hidden."""
    polls = Tables(spark, folder).status_polls.dropDuplicates(["poll_id"])
    return polls.select("poll_id", "job_id", "http_status", redact(F.col("body")).alias("body"), "polled_at")


def redact_credentials_prefix(spark: SparkSession, folder: str) -> DataFrame:
    """Status responses with API keys cut to a 15-character prefix, short keys hidden."""
    polls = Tables(spark, folder).status_polls.dropDuplicates(["poll_id"])
    return polls.select("poll_id", "job_id", "http_status", redact(F.col("body"), "prefix").alias("body"), "polled_at")


def redact_submission_replies(spark: SparkSession, folder: str) -> DataFrame:
    """Submission replies with every API key hidden."""
    replies = Tables(spark, folder).submission_replies
    return replies.select("reply_id", "path", "http_status", redact(F.col("body")).alias("body"), "replied_at")


def reconcile_jobs(spark: SparkSession, folder: str) -> DataFrame:
    """Each ledger job with its state, finished or pending."""
    return _reconciled(Tables(spark, folder))


def pending_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Number and ids of jobs still pending."""
    return jobs.pending_summary(_reconciled(Tables(spark, folder)))


def job_state_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Ledger jobs per reconciled state."""
    return jobs.job_state_counts(_reconciled(Tables(spark, folder)))


def enqueue_jobs(spark: SparkSession, folder: str) -> DataFrame:
    """The ledger with accepted submissions appended, one row per job."""
    t = Tables(spark, folder)
    return jobs.enqueue_jobs(_ledger(t), jobs.accept_submissions(t.submission_replies))


def next_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Old ledger plus new submissions, minus finished jobs."""
    t = Tables(spark, folder)
    enqueued = jobs.enqueue_jobs(_ledger(t), jobs.accept_submissions(t.submission_replies))
    return jobs.next_ledger(enqueued, _classified(t))


def stuck_jobs(spark: SparkSession, folder: str) -> DataFrame:
    """Jobs the service no longer knows, with their polling cost."""
    t = Tables(spark, folder)
    return jobs.stuck_jobs(_reconciled(t), t.status_polls)


def paths_with_several_jobs(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with more than one job in the ledger."""
    return jobs.paths_with_several_jobs(_ledger(Tables(spark, folder)))


def conflicting_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Jobs whose terminal responses disagree."""
    return jobs.conflicting_outcomes(_classified(Tables(spark, folder)))


def poll_volume_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Status requests per UTC day and HTTP status."""
    return jobs.poll_volume_by_day(Tables(spark, folder).status_polls)


def late_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Responses that arrived after a later-made response of the same job."""
    t = Tables(spark, folder)
    return jobs.late_responses(t.status_polls, _classified(t))


def job_turnaround(spark: SparkSession, folder: str) -> DataFrame:
    """Time from accepted submission to first terminal response."""
    t = Tables(spark, folder)
    return jobs.job_turnaround(jobs.accept_submissions(t.submission_replies), _classified(t))


def turnaround_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate turnaround quantiles per outcome."""
    return jobs.turnaround_quantiles(job_turnaround(spark, folder))


def pending_by_pass(spark: SparkSession, folder: str) -> DataFrame:
    """Ledger jobs finished and pending after each daily collection pass."""
    t = Tables(spark, folder)
    return jobs.pending_by_pass(_ledger(t), _classified(t), t.status_polls)


# --- bundles and catalogs ------------------------------------------------------------


def match_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each result file with the PDF it belongs to and whether it exists."""
    t = Tables(spark, folder)
    return bundles.match_documents(t.result_files, t.scan_files)


def orphan_results(spark: SparkSession, folder: str) -> DataFrame:
    """Result files without a PDF, and why."""
    t = Tables(spark, folder)
    return bundles.orphan_results(bundles.match_documents(t.result_files, t.scan_files))


def current_results(spark: SparkSession, folder: str) -> DataFrame:
    """The result that counts for each document folder and stem."""
    return bundles.current_results(src.index_results(Tables(spark, folder).result_files))


def bundle_results(spark: SparkSession, folder: str) -> DataFrame:
    """Each PDF with its bytes and its chosen result's JSON."""
    t = Tables(spark, folder)
    return bundles.bundle_results(t.result_files, t.scan_files)


CUTOFF = "2026-05-01 00:00:00Z"


def upsert_result_catalog(spark: SparkSession, folder: str, cutoff: str = CUTOFF) -> DataFrame:
    """Build a result catalog from files before ``cutoff``, then merge the later ones in.

    Both steps update the same catalog, which readers find under one root folder.
    """
    index = src.index_results(Tables(spark, folder).result_files, keep=("modified_at",))
    earlier = F.coalesce(F.col("modified_at") < F.to_timestamp(F.lit(cutoff)), F.lit(False))
    root = work_folder(spark, "result_catalog")
    runs.merge_into_catalog(index.filter(earlier), root)
    return runs.merge_into_catalog(index.filter(~earlier), root)


# --- sinks and end-to-end runs -------------------------------------------------------


def write_results(spark: SparkSession, folder: str) -> DataFrame:
    """Store the redacted deciding response of every finished job; return the stored rows."""
    t = Tables(spark, folder)
    store = work_folder(spark, "results")
    writers.write_results(writers.finished_results(_reconciled(t), t.status_polls), store)
    stored = writers.read_result_store(spark, store)
    return src.index_results(stored, keep=("body",)).select("result_path", "job_id", "state", "body")


def _csv_rows(t: Tables) -> DataFrame:
    return writers.csv_rows(results.sort_extractions(_extractions(t)))


def result_store_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Finished results whose path an earlier run filled with other content."""
    t = Tables(spark, folder)
    return writers.result_conflicts(writers.finished_results(_reconciled(t), t.status_polls), t.stored_results)


def write_document_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Write one sorted CSV per result file; return the rows written."""
    out = work_folder(spark, "document_csv")
    return writers.write_document_csv(_csv_rows(Tables(spark, folder)), out)


def write_pid_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Write one sorted CSV per result and encounter; return the rows written."""
    out = work_folder(spark, "pid_csv")
    return writers.write_pid_csv(writers.pid_rows(_csv_rows(Tables(spark, folder))), out)


def write_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Write the pending jobs as a new ledger snapshot and read it back."""
    out = work_folder(spark, "ledger")
    writers.write_ledger(_reconciled(Tables(spark, folder)).filter(~F.col("finished")), out)
    return src.read_ledger(src.read_ledger_text(spark, out)).select("job_id", "path")


def write_bundles(spark: SparkSession, folder: str, overwrite: bool = False) -> DataFrame:
    """Store bundles outside the intake tree and return the stored rows."""
    t = Tables(spark, folder)
    out = work_folder(spark, "bundles")
    return writers.write_bundles(bundles.bundle_results(t.result_files, t.scan_files), out, overwrite, intake_root=INTAKE_ROOT)


def post_run(spark: SparkSession, folder: str) -> DataFrame:
    """Submit mode end to end: one request per document neither completed nor pending."""
    t = Tables(spark, folder)
    return runs.post_run(t.scan_files, t.result_files, t.ledger_lines, t.upload_locations, work_folder(spark, "post_run")).requests


def reprocess_run(spark: SparkSession, folder: str) -> DataFrame:
    """Requests for every document again, ignoring results and the ledger."""
    t = Tables(spark, folder)
    return runs.reprocess_run(t.scan_files, t.upload_locations)


def repair_run(spark: SparkSession, folder: str) -> DataFrame:
    """Requests for documents whose completed results are all unreadable."""
    t = Tables(spark, folder)
    return runs.repair_run(t.scan_files, t.result_files, t.ledger_lines, t.upload_locations, work_folder(spark, "repair_run"))


def share_results(spark: SparkSession, folder: str) -> DataFrame:
    """Results for unprocessed documents, taken over from identical processed ones."""
    t = Tables(spark, folder)
    return runs.share_results(t.scan_files, t.result_files, t.ledger_lines, work_folder(spark, "share_results"))


def repair_result_store(spark: SparkSession, folder: str) -> DataFrame:
    """The result store of an earlier, stopped run, with missing and broken results filled in."""
    t = Tables(spark, folder)
    return runs.repair_result_store(t.stored_results, writers.finished_results(_reconciled(t), t.status_polls), work_folder(spark, "result_store"))


def search_index(spark: SparkSession, folder: str) -> DataFrame:
    """Every word of the current results, with the pages that hold it."""
    return runs.build_search_index(Tables(spark, folder).result_files, work_folder(spark, "search_index"))


def get_run(spark: SparkSession, folder: str) -> DataFrame:
    """Collect mode end to end: store finished results, rewrite the ledger."""
    t = Tables(spark, folder)
    root = work_folder(spark, "get_run")
    return runs.get_run(t.ledger_lines, t.status_polls, f"{root}/results", f"{root}/ledger").jobs


def both_run(spark: SparkSession, folder: str) -> DataFrame:
    """Collect, then submit against the refreshed results and ledger."""
    t = Tables(spark, folder)
    return runs.both_run(t.scan_files, t.result_files, t.ledger_lines, t.status_polls, t.upload_locations, work_folder(spark, "both_run"))


def submit_and_enqueue(spark: SparkSession, folder: str) -> DataFrame:
    """Record accepted submissions in a new ledger; keep rejected replies aside."""
    t = Tables(spark, folder)
    return runs.submit_and_enqueue(t.ledger_lines, t.submission_replies, work_folder(spark, "submit_and_enqueue"))


def full_run(spark: SparkSession, folder: str, cutoff: str = CUTOFF) -> DataFrame:
    """Collect the responses before ``cutoff``, record new submissions, collect again."""
    t = Tables(spark, folder)
    return runs.full_run(t.ledger_lines, t.submission_replies, t.status_polls, work_folder(spark, "full_run"), F.to_timestamp(F.lit(cutoff)))


def daily_runs(spark: SparkSession, folder: str, days: int = 30) -> DataFrame:
    """Replay all submissions and responses as a chain of runs, each given only what is new.

    A run covers so many ``days``; a job is dated by its own submission and response, so
    the rows are those of a run a day.
    """
    t = Tables(spark, folder)
    spans = [t.submission_replies.agg(F.min("replied_at"), F.max("replied_at")).first(), t.status_polls.agg(F.min("polled_at"), F.max("polled_at")).first()]
    times = [time.astimezone(datetime.timezone.utc) for span in spans for time in span if time]
    first = min(times, default=datetime.datetime.now(datetime.timezone.utc)).replace(hour=0, minute=0, second=0, microsecond=0)
    ends = [first + datetime.timedelta(days=days)]
    while ends[-1] <= max(times, default=first):
        ends.append(ends[-1] + datetime.timedelta(days=days))
    return runs.daily_runs(t.submission_replies, t.status_polls, work_folder(spark, "daily_runs"), ends)


def refresh_extractions(spark: SparkSession, folder: str, cutoff: str = CUTOFF) -> DataFrame:
    """Build the table of current extracted values from files before ``cutoff``, then merge the later ones in."""
    files, at = Tables(spark, folder).result_files, F.to_timestamp(F.lit(cutoff))
    root = work_folder(spark, "extractions")
    runs.refresh_extractions(files.filter(F.col("modified_at") < at), root)
    return runs.refresh_extractions(files.filter(F.col("modified_at") >= at), root)


def encounter_records(spark: SparkSession, folder: str) -> DataFrame:
    """One nested record per encounter of each document's current result."""
    return extracted.encounter_records(runs.refresh_extractions(Tables(spark, folder).result_files, work_folder(spark, "extractions")))


def reprocess_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Extracted values that differ between a document's latest two results."""
    parsed = f"{work_folder(spark, 'reprocess_changes')}/parsed"
    extracted.usable_results(Tables(spark, folder).result_files).write.parquet(parsed)
    return extracted.reprocess_changes(spark.read.parquet(parsed))


def convert_results_all_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Convert every result to one sorted CSV with all fields of its records."""
    return runs.convert_all_fields(Tables(spark, folder).result_files, work_folder(spark, "convert_all_fields")).drop("columns")


def convert_results_to_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Convert every result under the intake root to sorted CSV, with page reports."""
    t = Tables(spark, folder)
    return runs.convert_results(t.result_files, INTAKE_ROOT, work_folder(spark, "convert")).rows


def convert_results_split_pid(spark: SparkSession, folder: str) -> DataFrame:
    """Convert results to CSV and split each by predicted encounter."""
    t = Tables(spark, folder)
    return runs.convert_results(t.result_files, INTAKE_ROOT, work_folder(spark, "convert_pid"), split_pid=True).pid_rows


def embed_results_in_pdfs(spark: SparkSession, folder: str) -> DataFrame:
    """Bundle every PDF with its result JSON, reporting results without a PDF."""
    t = Tables(spark, folder)
    return runs.embed_results_in_pdfs(t.scan_files, t.result_files, INTAKE_ROOT, work_folder(spark, "embed")).bundles


def run_extraction(spark: SparkSession, folder: str) -> DataFrame:
    """Run the page-count model over every planned document; return stored responses."""
    t = Tables(spark, folder)
    documents = src.scan_documents(t.scan_files)
    plan = intake.submission_plan(documents, src.index_results(t.result_files), _ledger(t), t.upload_locations)
    return extraction.answer_all(plan, documents, extraction.page_count_extractor, work_folder(spark, "extraction")).drop("run")


# --- streams -------------------------------------------------------------------------


def stream_new_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents emitted once each as the listing arrives, unless completed or pending."""
    t = Tables(spark, folder)
    root = work_folder(spark, "stream_new_documents")
    return streams.stream_new_documents(
        read_table_stream(spark, folder, "scan_files"), src.index_results(t.result_files), _ledger(t), f"{root}/out", f"{root}/checkpoint"
    )


def stream_job_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Each job once, on its first terminal response to arrive."""
    root = work_folder(spark, "stream_job_outcomes")
    return streams.stream_job_outcomes(read_table_stream(spark, folder, "status_polls"), f"{root}/out", f"{root}/checkpoint")


def stream_state_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Running count of finished jobs per outcome over the response stream."""
    root = work_folder(spark, "stream_state_counts")
    streams.stream_job_outcomes(read_table_stream(spark, folder, "status_polls"), f"{root}/outcomes", f"{root}/checkpoint-outcomes")
    return streams.stream_state_counts(spark, f"{root}/outcomes", f"{root}/counts", f"{root}/checkpoint-counts")


def stream_results_to_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Result files converted to sorted CSV rows as they arrive, each once."""
    root = work_folder(spark, "stream_results_to_csv")
    return streams.stream_results_to_csv(read_table_stream(spark, folder, "result_files"), f"{root}/out", f"{root}/checkpoint")
