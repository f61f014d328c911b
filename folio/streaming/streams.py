"""Structured Streaming versions of intake, collection and conversion.

* ``stream_new_documents``: arriving files, judged against completed results
  and the ledger with stream-static anti joins; the file sink and its
  checkpoint make every path appear once across restarts.
* ``stream_job_outcomes``: status responses in arrival order; a per-job state
  remembers that a job was emitted, so later responses change nothing, also
  after a restart from the checkpoint.
* ``stream_results_to_csv``: arriving result files converted per micro-batch;
  each attempt at a batch writes to a folder of its own, and only the one that
  was completed counts.
* ``stream_state_counts``: a running count of outcomes over the outcome stream.

Every stream runs with the ``availableNow`` trigger by default: it processes
everything present, in bounded micro-batches, and stops; run it again to pick
up new arrivals.
"""

from __future__ import annotations

import functools
import sys
import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from folio.functions.jsonfields import with_top_level
from folio.operators import intake, jobs, results
from folio.sinks import versions, writers
from folio.sources import files as src


# Functions of this module run inside Python workers.  Sending them by value
# means executors need pandas and pyarrow, not an installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _run(writer, trigger: dict | None, timeout_s: float | None):
    query = writer.trigger(**(trigger or {"availableNow": True})).start()
    ended = query.awaitTermination(timeout_s) if timeout_s is not None else query.awaitTermination()
    if query.isActive:
        query.stop()
        if ended is False and "availableNow" in (trigger or {"availableNow": True}):
            raise TimeoutError(f"stream {query.name or query.id} had not read all its input after {timeout_s} s")
    exc = query.exception()
    if exc is not None:
        raise RuntimeError(f"stream {query.name or query.id} failed: {exc}")
    return query


# --- new documents -----------------------------------------------------------------


def new_documents(files_stream: DataFrame, index: DataFrame, ledger: DataFrame, types: str = src.DEFAULT_TYPES) -> DataFrame:
    """Arriving documents that are neither completed nor pending (stream-static anti joins)."""
    docs = src.scan_documents(files_stream, types).drop("content")
    return intake.plan_submissions(docs, index, ledger).select(*intake.PLAN_COLUMNS)


def stream_new_documents(
    files_stream: DataFrame,
    index: DataFrame,
    ledger: DataFrame,
    out: str,
    checkpoint: str,
    types: str = src.DEFAULT_TYPES,
    trigger: dict | None = None,
    timeout_s: float | None = None,
) -> DataFrame:
    """Emit each newly arrived document once, unless completed or pending; returns all emitted."""
    planned = new_documents(files_stream, index, ledger, types)
    writer = planned.writeStream.format("parquet").option("checkpointLocation", checkpoint).option("path", out).outputMode("append")
    _run(writer, trigger, timeout_s)
    return files_stream.sparkSession.read.parquet(out)


# --- job outcomes ------------------------------------------------------------------

OUTCOME_SCHEMA = "job_id string, state string, poll_id long, polled_at timestamp"
EMITTED_SCHEMA = "poll_id long"


def _first_outcome(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState, timeout_ms: int | None = None) -> Iterator[pd.DataFrame]:
    """Emit a job's earliest-arriving terminal response once, then only remember it.

    The batches of one job are read one Arrow chunk at a time, keeping only the
    best row so far, so a job with very many responses needs no more memory
    than one chunk.  With ``timeout_ms`` the memory of an emitted job is
    dropped after that much processing time without new responses.
    """
    if state.hasTimedOut:
        state.remove()
        return
    if state.exists:
        if timeout_ms:
            state.setTimeoutDuration(timeout_ms)
        for _ in batches:
            pass
        return
    best = None
    for chunk in batches:
        if chunk.empty:
            continue
        row = chunk.loc[chunk["poll_id"].idxmin()]
        if best is None or row["poll_id"] < best["poll_id"]:
            best = row
    if best is None:
        return
    state.update((int(best["poll_id"]),))
    if timeout_ms:
        state.setTimeoutDuration(timeout_ms)
    yield pd.DataFrame(
        {
            "job_id": [key[0]],
            "state": [best["state"]],
            "poll_id": [int(best["poll_id"])],
            "polled_at": [best["polled_at"]],
        }
    )


def job_outcomes(polls_stream: DataFrame, state_timeout_ms: int | None = None) -> DataFrame:
    """Terminal responses reduced to one row per job, the first to arrive.

    Without ``state_timeout_ms`` every emitted job is remembered for good, so
    no job is ever emitted twice.  With it, a job's memory is dropped after
    that much processing time without new responses; a response arriving
    later emits the job again.
    """
    classified = with_top_level(polls_stream.select("job_id", "poll_id", "polled_at", "http_status", "body")).select(
        "job_id", "poll_id", "polled_at", jobs.response_state(F.col("http_status"), F.col("_top")).alias("state")
    )
    terminal = classified.filter(F.col("state").isin(*jobs.TERMINAL))
    if state_timeout_ms:
        return terminal.groupBy("job_id").applyInPandasWithState(
            functools.partial(_first_outcome, timeout_ms=state_timeout_ms),
            OUTCOME_SCHEMA,
            EMITTED_SCHEMA,
            "append",
            GroupStateTimeout.ProcessingTimeTimeout,
        )
    return terminal.groupBy("job_id").applyInPandasWithState(
        _first_outcome, OUTCOME_SCHEMA, EMITTED_SCHEMA, "append", GroupStateTimeout.NoTimeout
    )


def stream_job_outcomes(
    polls_stream: DataFrame,
    out: str,
    checkpoint: str,
    trigger: dict | None = None,
    timeout_s: float | None = None,
    state_timeout_ms: int | None = None,
) -> DataFrame:
    """Emit each job once, on its first terminal response to arrive; returns all emitted.

    ``state_timeout_ms`` needs a continuously running stream (a
    ``processingTime`` trigger with ``timeout_s``): the default
    ``availableNow`` trigger would keep running batches for pending timeouts.
    """
    if state_timeout_ms and not (trigger and "processingTime" in trigger):
        raise ValueError("state_timeout_ms needs a processingTime trigger")
    writer = job_outcomes(polls_stream, state_timeout_ms).writeStream.format("parquet").option("checkpointLocation", checkpoint).option("path", out).outputMode("append")
    _run(writer, trigger, timeout_s)
    return polls_stream.sparkSession.read.parquet(out)


def stream_state_counts(
    spark_session, outcomes_folder: str, out: str, checkpoint: str, trigger: dict | None = None, timeout_s: float | None = None
) -> DataFrame:
    """Running count of finished jobs per outcome over an outcome table being appended to.

    The outcome table is the sink of ``stream_job_outcomes``, read as a second
    stream: each job appears in it once, so a plain streaming count per state
    counts each job once, under its first terminal state.
    """
    schema = spark_session.read.parquet(outcomes_folder).schema
    stream = spark_session.readStream.schema(schema).parquet(outcomes_folder)
    counts = stream.groupBy("state").agg(F.count(F.lit(1)).alias("jobs"))

    def replace_counts(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(out)

    writer = counts.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(replace_counts)
    _run(writer, trigger, timeout_s)
    return spark_session.read.parquet(out)


# --- results to CSV ----------------------------------------------------------------


def convert_batch(batch: DataFrame, out: str, batch_id: int, extra_cols: list[str] | str | None = None) -> None:
    """Convert one micro-batch of result files: per-result CSV with its row table, quarantine list.

    A batch that was stopped is run again by the stream.  Each attempt therefore writes
    to a folder of its own, which counts once it is complete and published; see
    ``converted``.
    """
    attempt = f"batch={batch_id}/attempt=a{uuid.uuid4().hex}"
    sized = batch.select("result_path", "body", F.char_length("body").cast("bigint").alias("chars"))
    results.parse_results(sized, carry=("chars",)).write.parquet(f"{out}/parsed/{attempt}")
    parsed = batch.sparkSession.read.parquet(f"{out}/parsed/{attempt}")
    parsed.filter(F.col("parse_error").isNotNull()).select("result_path", "parse_error", "chars").write.parquet(f"{out}/malformed/{attempt}")
    rows = writers.csv_rows(results.sort_extractions(results.flatten_extractions(parsed)), extra_cols)
    writers.write_document_csv(rows, f"{out}/documents/{attempt}")
    versions.publish(batch.sparkSession, out, attempt)


def converted(spark: SparkSession, out: str, part: str = "documents") -> DataFrame | None:
    """Rows that the CSV stream has written under ``out``, or with ``part`` "malformed" what it could not convert.

    None before the first batch.  Column ``attempt`` names the folder with the CSV files.
    """
    done = versions.published(spark, out)
    if done is None:
        return None
    last = done.groupBy(F.substring_index("folder", "/", 1).alias("batch")).agg(F.max_by("folder", "version").alias("folder"))
    attempts = last.select(F.substring_index("folder", "=", -1).alias("attempt"))
    below = "/rows" if part == "documents" else ""
    table = spark.read.option("basePath", f"{out}/{part}").option("mergeSchema", "true").parquet(f"{out}/{part}/batch=*/attempt=*{below}")
    return table.join(attempts, "attempt", "left_semi")


def stream_results_to_csv(
    results_stream: DataFrame,
    out: str,
    checkpoint: str,
    extra_cols: list[str] | str | None = None,
    trigger: dict | None = None,
    timeout_s: float | None = None,
) -> DataFrame:
    """Convert result files to sorted CSV rows as they arrive, each file once; returns all rows.

    ``extra_cols`` as for ``csv_rows``; with "all", a batch has the fields of its own records.
    """
    writer = (
        results_stream.select("result_path", "body")
        .writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(lambda batch, batch_id: convert_batch(batch, out, batch_id, extra_cols))
    )
    _run(writer, trigger, timeout_s)
    spark = results_stream.sparkSession
    rows = converted(spark, out)
    first, last = ["result_path", "position", "OriginDocumentPage", "label", "confidence", "pid"], "OriginDocumentName"
    if rows is None:
        nothing = results.flatten_extractions(results.parse_results(spark.createDataFrame([], "result_path string, body string")))
        return writers.csv_rows(results.sort_extractions(nothing), extra_cols)
    extra = [c for c in rows.columns if c not in (*first, last, "result", "batch", "attempt")]
    return rows.select(*first, *extra, last)
