"""End-to-end runs: submit, collect, both, convert to CSV, embed into bundles.

A run is a short, fixed sequence of Spark actions whose order matters for
restarts:

* collect: store finished results first, then write the new ledger snapshot,
  then report what is pending.  A stop between the first two loses nothing:
  the next run finds the same finished jobs and the result store skips what
  it already holds.
* submit: scan, count per type, plan on path-only columns, attach bytes to
  the survivors only, build requests and store them as a table.

Each run takes its inputs as DataFrames and its output folders as arguments.
"""

from __future__ import annotations

import datetime
import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.functions.redact import hide_keys_in_text
from folio.operators import audits, bundles, extracted, extraction, intake, jobs, repairs, results, search
from folio.operators.partitioning import spread
from folio.sinks import versions, writers
from folio.sources import files as src
from folio.sources.contents import with_contents


@dataclass
class SubmitOutputs:
    requests: DataFrame
    type_counts: DataFrame


def post_run(
    files: DataFrame,
    result_files: DataFrame,
    ledger_lines: DataFrame,
    locations: DataFrame,
    out: str,
    types: str = src.DEFAULT_TYPES,
    **request_options,
) -> SubmitOutputs:
    """Submit mode: requests for every document neither completed nor pending.

    The ledger is always read, so pending documents are never sent twice;
    documents with only error results are sent again.  Writes ``type_counts``
    and ``requests`` under ``out`` and returns them read back.
    """
    spark = files.sparkSession
    documents = src.scan_documents(files, types)
    intake.count_by_type(documents, types).write.mode("errorifexists").parquet(f"{out}/type_counts")
    # The plan is stored before any bytes are touched, so only planned documents are read and hashed.
    intake.submission_plan(documents, src.index_results(result_files), src.read_ledger(ledger_lines), locations).write.parquet(f"{out}/plan")
    requests = intake.build_requests(with_contents(spread(spark.read.parquet(f"{out}/plan")), documents), **request_options)
    requests.write.mode("errorifexists").parquet(f"{out}/requests")
    return SubmitOutputs(spark.read.parquet(f"{out}/requests"), spark.read.parquet(f"{out}/type_counts"))


def repair_run(files: DataFrame, result_files: DataFrame, ledger_lines: DataFrame, locations: DataFrame, out: str, types: str = src.DEFAULT_TYPES, **request_options) -> DataFrame:
    """Requests for documents that count as completed though no completed result can be read.

    A submit run never sends these again.  Result files stay as they are.  The plan is
    stored before any bytes are touched; requests are written under ``out``.
    """
    spark = files.sparkSession
    documents = src.scan_documents(files, types)
    chosen = repairs.unreadable_documents(documents.drop("content"), result_files, src.read_ledger(ledger_lines))
    intake.with_data_keys(chosen, locations).write.parquet(f"{out}/plan")
    intake.build_requests(with_contents(spread(spark.read.parquet(f"{out}/plan")), documents), **request_options).write.parquet(f"{out}/requests")
    return spark.read.parquet(f"{out}/requests")


def share_results(files: DataFrame, result_files: DataFrame, ledger_lines: DataFrame, out: str, types: str = src.DEFAULT_TYPES) -> DataFrame:
    """Give each unprocessed copy of a processed scan a result of its own, so that it need not be sent.

    New results go to a result store under ``out``, each path once; existing files are
    not touched.  Columns: path, source_path, result_path, body.
    """
    spark = files.sparkSession
    documents = src.scan_documents(files, types)
    names = documents.drop("content")
    status = intake.document_status(names, src.index_results(result_files), src.read_ledger(ledger_lines))
    # Without their bytes in the table, documents are opened by the tasks that hash them.
    contents = documents if "content" in documents.columns else with_contents(spread(names.select("path")), documents)
    plan = repairs.plan_shared_results(status.select("path", "status").join(names.select("path", "dir", "stem"), "path"), contents.select("path", F.md5("content").alias("md5")), extracted.usable_results(result_files))
    plan.write.parquet(f"{out}/plan")
    shared = repairs.shared_results(spark.read.parquet(f"{out}/plan"), result_files)
    writers.write_results(shared.dropDuplicates(["result_path"]), f"{out}/results")
    return shared.select("path", "source_path", "result_path", "body")


def repair_result_store(stored: DataFrame, finished: DataFrame, root: str) -> DataFrame:
    """Write a mended copy of a result store and publish it once it is complete.

    A stop while writing loses nothing: ``stored`` is only read, and readers of ``root``
    see the copy published last.
    """
    folder = f"{root}/{uuid.uuid4().hex}"
    repairs.mended_results(stored, finished).write.parquet(folder)
    versions.publish(stored.sparkSession, root, folder)
    return stored.sparkSession.read.parquet(folder)


def build_search_index(result_files: DataFrame, out: str) -> DataFrame:
    """Index the text of every document's current result under ``out``/index (see ``search.find_term``)."""
    spark = result_files.sparkSession
    extracted.usable_results(result_files).write.parquet(f"{out}/parsed")
    parsed = spark.read.parquet(f"{out}/parsed")
    current = parsed.join(extracted.choose_results(parsed, "all").select("result_path"), "result_path", "left_semi")
    return search.write_index(search.index_terms(results.flatten_extractions(current)), f"{out}/index")


def reprocess_run(files: DataFrame, locations: DataFrame, types: str = src.DEFAULT_TYPES, **request_options) -> DataFrame:
    """Requests for every document of the requested types; results and ledger are ignored."""
    return intake.build_requests(src.scan_documents(files, types), locations, **request_options)


@dataclass
class CollectOutputs:
    jobs: DataFrame
    pending: DataFrame
    ledger_path: str
    store: str


def get_run(ledger_lines: DataFrame, polls: DataFrame, store: str, ledger_out: str, replace_ledger: bool = False) -> CollectOutputs:
    """Collect mode: reconcile, store finished results, then write the new ledger.

    ``store`` is the result store (appended to, never overwritten) and
    ``ledger_out`` a new folder for the next ledger snapshot.  The reconciled
    jobs are written once to the result store's side table so both writes
    see the same decisions.  Returns the jobs with their result paths and the
    pending summary.
    """
    spark = polls.sparkSession
    reconciled = jobs.reconcile_jobs(src.read_ledger(ledger_lines), jobs.classify_responses(polls))
    decisions = f"{ledger_out}.decisions"
    reconciled.write.mode("overwrite").parquet(decisions)
    reconciled = spark.read.parquet(decisions)

    finished = writers.finished_results(reconciled, polls)
    writers.write_results(finished, store)
    writers.write_ledger(reconciled.filter(~F.col("finished")), ledger_out, replace=replace_ledger)
    jobs.pending_summary(reconciled).write.mode("overwrite").parquet(f"{ledger_out}.pending")
    return CollectOutputs(get_run_rows(reconciled), spark.read.parquet(f"{ledger_out}.pending"), ledger_out, store)


def resume_collection(ledger_lines: DataFrame, polls: DataFrame, store: str, ledger_out: str) -> CollectOutputs:
    """Restart a collection that stopped part-way, ending as if it had run once.

    Results the stopped run already stored are found in the store and not
    written again; a ledger snapshot it may have started is replaced whole,
    and only after all results are stored.  Restarting any number of times
    gives the same store and ledger.
    """
    return get_run(ledger_lines, polls, store, ledger_out, replace_ledger=True)


def get_run_rows(reconciled: DataFrame) -> DataFrame:
    """Jobs of a collection with their stored result path (null while pending)."""
    path = writers.result_path_for(F.col("path"), F.col("job_id"), F.col("state"))
    return reconciled.select("job_id", "path", "state", "finished", F.when(F.col("finished"), path).alias("result_path"))


def current_ledger(spark: SparkSession, state: str) -> DataFrame:
    """Lines of the ledger that the last run under ``state`` left behind; none before the first."""
    held = versions.current(spark, f"{state}/ledgers")
    return src.read_ledger_text(spark, held) if held else spark.createDataFrame([], src.LEDGER_LINE)


def start_ledger(pending: DataFrame, state: str) -> None:
    """Write (job_id, path) rows as the ledger that the first run under ``state`` starts from."""
    if versions.current(pending.sparkSession, f"{state}/ledgers"):
        raise ValueError(f"runs under {state!r} have a ledger already; give new jobs to collect_next as submitted")
    out = f"{state}/ledgers/{uuid.uuid4().hex}"
    writers.write_ledger(pending, out)
    versions.publish(pending.sparkSession, f"{state}/ledgers", out)


def collected_jobs(spark: SparkSession, state: str) -> DataFrame | None:
    """Jobs that the runs under ``state`` have collected, with their parsed results; None before the first.

    Columns: those of ``parse_results``, then job_id, path, state, decided_at.
    ``flatten_extractions`` makes extractions of them.
    """
    rows, done = versions.read_or_none(spark, f"{state}/collected"), versions.published(spark, f"{state}/ledgers")
    # One row a run; a run that stopped before it published its ledger does not count.
    if rows is None or done is None:
        return None
    return rows.join(F.broadcast(done.select(F.col("folder").alias("run"))), "run", "left_semi").drop("run")


def collect_next(responses: DataFrame, state: str, submitted: DataFrame | None = None) -> CollectOutputs:
    """Collect mode from where the last run under ``state`` stopped, given what is new.

    ``responses`` are those that arrived since then and ``submitted`` the jobs
    accepted since then, as (job_id, path).  Earlier responses are not read again:
    each job's first terminal and last response are kept with the ledger, also for
    jobs that no ledger names yet.  The first run needs no ledger.

    Everything is stored before the new ledger is published.  A run that stopped is
    repeated from the same ledger, and a repeated run changes nothing.
    """
    spark = responses.sparkSession
    held, out = versions.current(spark, f"{state}/ledgers"), f"{state}/ledgers/{uuid.uuid4().hex}"
    before = versions.read_or_none(spark, f"{held}.jobs") if held else None
    open_jobs = None if before is None else before.filter("path is null or first_terminal is null")
    ledger = src.read_ledger(current_ledger(spark, state)) if before is None else open_jobs.filter("path is not null")
    ledger = ledger.select("job_id", "path").distinct()
    known = jobs.merge_responses(responses, open_jobs)
    done = collected_jobs(spark, state)
    if submitted is not None:
        ledger = ledger.unionByName(submitted.select("job_id", "path").dropDuplicates(["job_id"]).join(ledger, "job_id", "left_anti"))
    if done is not None:
        ledger, known = (rows.join(done.select("job_id"), "job_id", "left_anti") for rows in (ledger, known))
    ledger.join(known, "job_id", "full_outer").write.parquet(f"{out}.jobs")

    rows = spark.read.parquet(f"{out}.jobs").filter("path is not null")
    finished = F.col("first_terminal").isNotNull()
    decided = F.when(finished, F.col("first_terminal.state")).otherwise(F.col("last.state"))
    reconciled = rows.select("job_id", "path", decided.alias("state"), finished.alias("finished"), F.col("first_terminal.polled_at").alias("decided_at"), F.col("first_terminal.body").alias("body"))
    stored = reconciled.filter("finished").withColumn("result_path", writers.result_path_for(F.col("path"), F.col("job_id"), F.col("state")))
    writers.write_results(stored, f"{state}/results")
    parsed = results.parse_results(stored, carry=("job_id", "path", "state", "decided_at"))
    parsed.withColumn("run", F.lit(out)).write.mode("append").parquet(f"{state}/collected")
    writers.write_ledger(reconciled.filter("not finished"), out)
    jobs.pending_summary(reconciled).write.parquet(f"{out}.pending")
    versions.publish(spark, f"{state}/ledgers", out)
    return CollectOutputs(get_run_rows(reconciled), spark.read.parquet(f"{out}.pending"), out, f"{state}/results")


def daily_runs(replies: DataFrame, responses: DataFrame, state: str, ends: list[datetime.datetime]) -> DataFrame:
    """Record submissions and collect finished jobs in one run after another, from an empty folder.

    A run ends at each of ``ends`` (ascending, in UTC) and is given what came since the
    one before.  A job's path is that of its first accepted reply.
    Columns: job_id, path, submitted_on, state, finished_on, records; the last three
    are null while pending, and ``records`` also if the result cannot be parsed.
    """
    spark = replies.sparkSession
    first = F.min(F.struct("replied_at", "reply_id", "path")).alias("first")
    accepted_at = f"{state}/accepted"
    jobs.accept_submissions(replies).groupBy("job_id").agg(first).select("job_id", "first.path", "first.replied_at").write.parquet(accepted_at)
    accepted = spark.read.parquet(accepted_at)
    since = None
    for end in ends:
        came = lambda at: (F.col(at) < F.lit(end)) & (F.lit(True) if since is None else F.col(at) >= F.lit(since))
        collect_next(responses.filter(came("polled_at")), state, accepted.filter(came("replied_at")))
        since = end
    collected = collected_jobs(spark, state)
    if collected is None:
        return accepted.limit(0).selectExpr("job_id", "path", "date(null) submitted_on", "string(null) state", "date(null) finished_on", "bigint(null) records")
    records = F.when(F.col("parse_error").isNull(), F.coalesce(F.size("records"), F.lit(0)).cast("bigint"))
    facts = collected.select("job_id", "state", jobs.utc_day(F.col("decided_at")).alias("decided_on"), records.alias("records"))
    submitted = accepted.filter(F.col("replied_at") < F.lit(ends[-1])).select("job_id", "path", jobs.utc_day(F.col("replied_at")).alias("submitted_on"))
    return submitted.join(facts, "job_id", "left").select(
        "job_id", "path", "submitted_on", "state", F.when(F.col("state").isNotNull(), F.greatest("submitted_on", "decided_on")).alias("finished_on"), "records"
    )


def full_run(ledger_lines: DataFrame, replies: DataFrame, polls: DataFrame, state: str, cutoff: Column) -> DataFrame:
    """Collect what was answered before ``cutoff``, record new submissions, collect again.

    Each step goes on from the ledger that the last one left under ``state``.  A job
    finished in the first run does not return to the ledger with the submissions.
    Columns: job_id, path, run, state, result_path; the last three are null while pending.
    """
    accepted = jobs.accept_submissions(replies)
    lines = src.read_ledger(ledger_lines)
    start_ledger(jobs.enqueue_jobs(lines, accepted.filter("false")), state)
    first = collect_next(polls.filter(F.col("polled_at") < cutoff), state).jobs.filter("finished")
    added = jobs.enqueue_jobs(lines.filter("false"), accepted)
    second = collect_next(polls.filter(F.col("polled_at") >= cutoff), state, added).jobs
    both = first.withColumn("run", F.lit(1)).unionByName(second.withColumn("run", F.when(F.col("finished"), 2)))
    return both.select("job_id", "path", "run", F.when(F.col("finished"), F.col("state")).alias("state"), "result_path")


def refresh_extractions(result_files: DataFrame, root: str) -> DataFrame:
    """Bring the table of current extracted values under ``root`` up to date with more results.

    The rows of newly chosen results are appended as a batch of their own.  Which
    result counts for a document is a narrow table; publishing its next version
    replaces all rows of a document at once, without rewriting the others.
    """
    spark = result_files.sparkSession
    batch = f"b{uuid.uuid4().hex}"
    extracted.usable_results(result_files).write.parquet(f"{root}/parsed/{batch}")
    parsed = spark.read.parquet(f"{root}/parsed/{batch}")
    before = versions.current(spark, f"{root}/chosen")
    chosen_at = f"{root}/chosen/{batch}"
    extracted.choose_results(parsed, batch, before and spark.read.parquet(before)).write.parquet(chosen_at)
    chosen = spark.read.parquet(chosen_at)
    fresh = parsed.join(chosen.filter(F.col("batch") == batch).select("result_path"), "result_path", "left_semi")
    extracted.document_values(fresh).write.parquet(f"{root}/values/batch={batch}")
    versions.publish(spark, f"{root}/chosen", chosen_at)
    return current_extractions(spark, root)


def current_extractions(spark: SparkSession, root: str) -> DataFrame:
    """The table that ``refresh_extractions`` keeps: all values of each document's current result."""
    chosen = spark.read.parquet(versions.current(spark, f"{root}/chosen")).select("result_path", "batch")
    return spark.read.parquet(f"{root}/values").join(chosen, ["result_path", "batch"], "left_semi").select(
        "dir", "stem", "result_path", "ordinal", "OriginDocumentPage", "label", "confidence", "pid", "value"
    )


def extraction_outcomes(
    files: DataFrame, result_files: DataFrame, ledger_lines: DataFrame, locations: DataFrame, extractor: extraction.Extractor, out: str
) -> DataFrame:
    """Run a model over every planned document, collect its responses and audit their pages.

    The answers are classified, reconciled and stored as results like those of the
    service.  A document on which the model fails gets state "error".  After a stop,
    run it again with the same ``out``: the model is called only for documents that
    have no stored answer, and results stored before stay.
    Columns: path, run, state, pages_processed, records, missing_pages.
    """
    spark = files.sparkSession
    documents = src.scan_documents(files)
    plan = intake.submission_plan(documents, src.index_results(result_files), src.read_ledger(ledger_lines), locations)
    answers = extraction.answer_all(plan, documents, extractor, out)
    # Each job has one response, so any number that goes with its id will do.
    responses = answers.withColumns({"poll_id": F.xxhash64("job_id"), "polled_at": F.lit(0).cast("timestamp")})
    reconciled_at = f"{out}/jobs/{uuid.uuid4().hex}"
    jobs.reconcile_jobs(responses, jobs.classify_responses(responses)).write.parquet(reconciled_at)
    reconciled = spark.read.parquet(reconciled_at)
    writers.write_results(writers.finished_results(reconciled, responses.drop("path")), f"{out}/results")
    coverage = audits.page_coverage(results.parse_results(writers.read_result_store(spark, f"{out}/results")))
    outcomes = get_run_rows(reconciled).join(coverage, "result_path", "left").join(answers.select("path", "run"), "path")
    return outcomes.select("path", "run", "state", "pages_processed", "records", "missing_pages")


def both_run(
    files: DataFrame,
    result_files: DataFrame,
    ledger_lines: DataFrame,
    polls: DataFrame,
    locations: DataFrame,
    out: str,
    **request_options,
) -> DataFrame:
    """Collect first, then submit against the refreshed results and ledger.

    A document whose job just completed is not sent; one whose job just
    failed is sent again unless it has an older completed result; one still
    pending is not.
    """
    spark = files.sparkSession
    collected = get_run(ledger_lines, polls, f"{out}/results", f"{out}/ledger")
    stored = writers.read_result_store(spark, collected.store)
    all_results = result_files.select("result_path", "body").unionByName(stored.select("result_path", "body"))
    new_ledger = src.read_ledger_text(spark, collected.ledger_path)
    return post_run(files, all_results, new_ledger, locations, f"{out}/submit", **request_options).requests


def submit_and_enqueue(ledger_lines: DataFrame, replies: DataFrame, out: str) -> DataFrame:
    """Record accepted jobs in a new ledger snapshot; keep rejected replies aside, redacted."""
    spark = replies.sparkSession
    accepted = jobs.accept_submissions(replies)
    enqueued = jobs.enqueue_jobs(src.read_ledger(ledger_lines), accepted)
    writers.write_ledger(enqueued, f"{out}/ledger")
    rejected = jobs.rejected_submissions(replies).join(replies.select("reply_id", hide_keys_in_text(F.col("body")).alias("body")), "reply_id")
    rejected.write.mode("errorifexists").parquet(f"{out}/rejected")
    return src.read_ledger(src.read_ledger_text(spark, f"{out}/ledger")).select("job_id", "path")


@dataclass
class ConvertOutputs:
    rows: DataFrame
    pid_rows: DataFrame | None
    missing_pages: DataFrame
    pages_without_pid: DataFrame
    malformed: DataFrame


def convert_results(result_files: DataFrame, root: str, out: str, split_pid: bool = False, extra_cols: list[str] | None = None, recursive: bool = True) -> ConvertOutputs:
    """Convert every result file under ``root`` to one sorted CSV each, with page reports.

    Broken files give no rows and are listed in ``malformed``; results with an
    empty ``RESULT`` give no rows but still get page reports.  With
    ``split_pid`` each result is also split into one CSV per encounter.
    The parsed results are stored once under ``out`` so that the CSV, the
    reports and the quarantine list all read the same parse.
    """
    spark = result_files.sparkSession
    scoped = src.read_results(result_files, root, recursive)
    sized = scoped.select("result_path", "body", F.char_length("body").cast("bigint").alias("chars"))
    results.parse_results(sized, carry=("chars",)).write.mode("errorifexists").parquet(f"{out}/parsed")
    parsed = spark.read.parquet(f"{out}/parsed")

    malformed = parsed.filter(F.col("parse_error").isNotNull()).select("result_path", "parse_error", "chars")
    malformed.write.mode("errorifexists").parquet(f"{out}/malformed")
    extractions = results.flatten_extractions(parsed)
    rows = writers.write_document_csv(writers.csv_rows(results.sort_extractions(extractions), extra_cols), f"{out}/documents")
    missing = audits.missing_pages(parsed)
    missing.write.mode("errorifexists").parquet(f"{out}/pages_without_predictions")
    no_pid = audits.pages_without_pid(extractions)
    no_pid.write.mode("errorifexists").parquet(f"{out}/pages_without_pid")
    split = None
    if split_pid:
        split = writers.write_pid_csv(writers.pid_rows(rows), f"{out}/encounters")
        audits.pages_by_pid(extractions).write.mode("errorifexists").parquet(f"{out}/pages_by_pid")
    return ConvertOutputs(rows, split, spark.read.parquet(f"{out}/pages_without_predictions"), spark.read.parquet(f"{out}/pages_without_pid"), spark.read.parquet(f"{out}/malformed"))


def convert_all_fields(result_files: DataFrame, out: str) -> DataFrame:
    """Convert every result to one sorted CSV with all fields its records have.

    Files that cannot be parsed are listed under ``out``/malformed.
    Columns: result_path, position, columns, fields.
    """
    sized = result_files.select("result_path", "body", F.char_length("body").cast("bigint").alias("chars"))
    results.parse_results(sized, carry=("chars",)).write.parquet(f"{out}/parsed")
    parsed = result_files.sparkSession.read.parquet(f"{out}/parsed")
    parsed.filter("parse_error is not null").select("result_path", "parse_error", "chars").write.parquet(f"{out}/malformed")
    return writers.write_all_fields_csv(writers.all_field_rows(parsed), f"{out}/documents")


@dataclass
class EmbedOutputs:
    bundles: DataFrame
    orphans: DataFrame


def embed_results_in_pdfs(files: DataFrame, result_files: DataFrame, root: str, out: str, overwrite: bool = False) -> EmbedOutputs:
    """Bundle every PDF under ``root`` with its chosen result; report results without a PDF.

    Bundles go to ``out``, which must lie outside the intake tree; sources are
    only read.
    """
    spark = files.sparkSession
    scoped = src.read_results(result_files, root, recursive=True)
    in_tree = files.filter(F.col("path").startswith(root.rstrip("/") + "/"))
    stored = writers.write_bundles(bundles.bundle_results(scoped, in_tree), f"{out}/bundles", overwrite, intake_root=root)
    orphans = bundles.orphan_results(bundles.match_documents(scoped, in_tree))
    orphans.write.mode("overwrite" if overwrite else "errorifexists").parquet(f"{out}/orphans")
    return EmbedOutputs(stored, spark.read.parquet(f"{out}/orphans"))


def merge_into_catalog(index: DataFrame, root: str) -> DataFrame:
    """Merge indexed result files into the result catalog kept under ``root``; return it.

    The catalog and the list of files that it counts are written as a new snapshot
    and then published, so readers find a whole catalog at all times, by
    ``read_catalog``.  Merging the same files again changes nothing, and a run that
    was stopped can be repeated.
    """
    spark = index.sparkSession
    held = versions.current(spark, root)
    if held:
        catalog, members = read_catalog(spark, root), spark.read.parquet(f"{held}/members")
    else:
        members = index.select("result_path", "dir", "stem", "job_id", "state").limit(0)
        catalog = bundles.current_results(members)
    merged, added = bundles.merge_result_catalog(catalog, members, index)
    out = f"{root}/{uuid.uuid4().hex}"
    merged.write.parquet(f"{out}/catalog")
    members.unionByName(added).write.parquet(f"{out}/members")
    versions.publish(spark, root, out)
    return read_catalog(spark, root)


def read_catalog(spark: SparkSession, root: str) -> DataFrame:
    """The current result catalog under ``root``."""
    return spark.read.parquet(f"{versions.current(spark, root)}/catalog")
