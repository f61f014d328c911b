"""Jobs: submissions, status responses, reconciliation and the ledger.

Per-job decisions ("the first terminal response wins", "the last response
gives the pending state") are written as min/max aggregates over structs
ordered by (polled_at, poll_id).  These aggregate partially on the map side,
so a job that is polled millions of times costs one row per partition in the
shuffle instead of a window over all its responses in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from folio.functions.jsonfields import is_json_object, with_top_level
from folio.functions.redact import hide_keys
from folio.operators.partitioning import spread

TERMINAL = ("completed", "error")


def _reply_fields(replies: DataFrame) -> DataFrame:
    return with_top_level(replies).withColumn("_ok", is_json_object(F.col("_top")))


def _reply_id_text() -> Column:
    return F.when(F.col("_ok"), F.col("_top.id"))


def accept_submissions(replies: DataFrame) -> DataFrame:
    """Replies the service accepted: status exactly 200 and a non-null ``id``.

    ``job_id`` is the id as text.  Columns: reply_id, job_id, path, then any
    of ``replied_at`` when present.
    """
    staged = _reply_fields(replies)
    job_id = _reply_id_text()
    keep = [c for c in ("replied_at",) if c in replies.columns]
    return staged.filter((F.col("http_status") == 200) & job_id.isNotNull()).select(
        "reply_id", job_id.alias("job_id"), "path", *keep
    )


def rejected_submissions(replies: DataFrame) -> DataFrame:
    """Replies that were not accepted, with the reason: invalid_json, no_id or status."""
    staged = _reply_fields(replies)
    job_id = _reply_id_text()
    reason = F.when(~F.col("_ok"), "invalid_json").when(job_id.isNull(), "no_id").otherwise("status")
    return staged.filter(~((F.col("http_status") == 200) & job_id.isNotNull())).select(
        "reply_id", "path", "http_status", job_id.alias("job_id"), reason.alias("reason")
    )


def submission_outcome_summary(replies: DataFrame) -> DataFrame:
    """Replies and distinct paths per (http_status, accepted)."""
    staged = _reply_fields(replies)
    accepted = (F.col("http_status") == 200) & F.coalesce(_reply_id_text().isNotNull(), F.lit(False))
    return (
        staged.select("http_status", accepted.alias("accepted"), "path")
        .groupBy("http_status", "accepted")
        .agg(F.count(F.lit(1)).alias("replies"), F.countDistinct("path").alias("paths"))
    )


def response_state(http_status: Column, top: Column) -> Column:
    """Job state of one status response from its status and parsed body (``with_top_level``):
    404error, completed, error or inprogress."""
    said = F.when(is_json_object(top), F.lower(top["state"]))
    return (
        F.when(http_status == 404, F.lit("404error"))
        .when(said == "error", F.lit("error"))
        .when(said == "completed", F.lit("completed"))
        .otherwise(F.lit("inprogress"))
    )


def classify_responses(polls: DataFrame, keep_body: bool = False) -> DataFrame:
    """One row per poll_id with its job state.

    Rows delivered twice are the same poll, so duplicates are dropped on
    ``poll_id`` after the narrow projection (the body is not shuffled unless
    ``keep_body``).  Columns: poll_id, job_id, http_status, polled_at, state.
    """
    cols = ["poll_id", "job_id", "http_status", "polled_at"]
    extra = ["body"] if keep_body else []
    parsed = with_top_level(spread(polls.select(*cols, "body")))
    return parsed.select(*cols, response_state(F.col("http_status"), F.col("_top")).alias("state"), *extra).dropDuplicates(["poll_id"])


def _is_terminal(state: Column) -> Column:
    return state.isin(*TERMINAL)


def job_decisions(classified: DataFrame) -> DataFrame:
    """Per job: its first terminal response and its last response, by (polled_at, poll_id).

    Columns: job_id, first_terminal STRUCT<polled_at, poll_id, state>, last STRUCT<...>.
    """
    ordered = F.struct("polled_at", "poll_id", "state")
    return classified.groupBy("job_id").agg(
        F.min(F.when(_is_terminal(F.col("state")), ordered)).alias("first_terminal"),
        F.max(ordered).alias("last"),
    )


def merge_responses(responses: DataFrame, before: DataFrame | None = None) -> DataFrame:
    """Each job's first terminal and its last response, brought up to date with new responses.

    ``before`` is an earlier result of this function: responses that went into it are
    not needed again, and do no harm if they come again.  API keys are hidden.
    Columns: job_id, first_terminal STRUCT<polled_at, poll_id, state, body>, last STRUCT<polled_at, poll_id, state>.
    """
    cols = ["job_id", "polled_at", "poll_id", "body"]
    judged = with_top_level(spread(responses.select(*cols, "http_status"))).select(*cols, response_state(F.col("http_status"), F.col("_top")).alias("state"))
    merged = judged.select(
        "job_id",
        F.when(_is_terminal(F.col("state")), F.struct("polled_at", "poll_id", "state", "body")).alias("first_terminal"),
        F.struct("polled_at", "poll_id", "state").alias("last"),
    )
    if before is not None:
        merged = merged.unionByName(before.select("job_id", "first_terminal", "last"))
    best = merged.groupBy("job_id").agg(F.min("first_terminal").alias("first_terminal"), F.max("last").alias("last"))
    hidden = F.col("first_terminal").withField("body", hide_keys(F.col("first_terminal.body")))
    return best.select("job_id", F.when(F.col("first_terminal").isNotNull(), hidden).alias("first_terminal"), "last")


def reconcile_jobs(ledger: DataFrame, classified: DataFrame) -> DataFrame:
    """Give each distinct ledger (job_id, path) its state.

    The first terminal response decides; without one, the state of the last
    response stays (inprogress or 404error), or null without any response.
    Responses of jobs in no ledger are ignored.
    Columns: job_id, path, state, finished, decided_poll_id, decided_at.
    """
    jobs = ledger.select("job_id", "path").distinct()
    decided = job_decisions(classified)
    joined = jobs.join(decided, "job_id", "left")
    finished = F.col("first_terminal").isNotNull()
    return joined.select(
        "job_id",
        "path",
        F.when(finished, F.col("first_terminal.state")).otherwise(F.col("last.state")).alias("state"),
        finished.alias("finished"),
        F.col("first_terminal.poll_id").alias("decided_poll_id"),
        F.col("first_terminal.polled_at").alias("decided_at"),
    )


def pending_summary(reconciled: DataFrame) -> DataFrame:
    """Exactly one row: the number of pending jobs and their ids sorted as text.

    The id list is the output itself and is not capped.
    """
    pending = reconciled.filter(~F.col("finished"))
    return pending.agg(
        F.countDistinct("job_id").alias("pending_jobs"),
        F.array_sort(F.collect_set("job_id")).alias("job_ids"),
    )


def job_state_counts(reconciled: DataFrame) -> DataFrame:
    """Ledger jobs per reconciled state; a null state is reported as "none"."""
    return reconciled.groupBy(F.coalesce("state", F.lit("none")).alias("state")).agg(F.count(F.lit(1)).alias("jobs"))


def enqueue_jobs(ledger: DataFrame, accepted: DataFrame) -> DataFrame:
    """The ledger with accepted submissions appended, one row per job id.

    A job's path comes from its earliest ledger line, else from its earliest
    accepted reply, so replaying the same replies adds nothing.
    Columns: job_id, path.
    """
    from_ledger = ledger.select(
        "job_id",
        F.struct(F.lit(0).alias("src"), "ledger_file", "line_no", F.lit(None).cast("bigint").alias("reply_id"), "path").alias("o"),
    )
    from_replies = accepted.select(
        "job_id",
        F.struct(
            F.lit(1).alias("src"),
            F.lit(None).cast("string").alias("ledger_file"),
            F.lit(None).cast("bigint").alias("line_no"),
            F.col("reply_id").cast("bigint").alias("reply_id"),
            "path",
        ).alias("o"),
    )
    return from_ledger.unionByName(from_replies).groupBy("job_id").agg(F.min("o").alias("o")).select("job_id", "o.path")


def next_ledger(enqueued: DataFrame, classified: DataFrame) -> DataFrame:
    """The next ledger snapshot: enqueued jobs without any terminal response.

    ``state`` is the state of the job's last response, null without responses.
    Jobs that ended in error leave the ledger, so their documents are sent
    again; 404error jobs stay.  Columns: job_id, path, state.
    """
    decided = job_decisions(classified)
    joined = enqueued.join(decided, "job_id", "left")
    return joined.filter(F.col("first_terminal").isNull()).select("job_id", "path", F.col("last.state").alias("state"))


def stuck_jobs(reconciled: DataFrame, polls: DataFrame) -> DataFrame:
    """Jobs the service no longer knows (404error), with their polling cost."""
    cost = arrivals(polls).groupBy("job_id").agg(
        F.count(F.lit(1)).alias("polls"),
        F.min("polled_at").alias("first_polled_at"),
        F.max("polled_at").alias("last_polled_at"),
    )
    stuck = reconciled.filter(F.col("state") == "404error").select("job_id", "path")
    return stuck.join(cost, "job_id", "left").select("job_id", "path", "polls", "first_polled_at", "last_polled_at")


def paths_with_several_jobs(ledger: DataFrame) -> DataFrame:
    """Paths with two or more distinct ledger jobs, with the ids sorted as text."""
    return (
        ledger.groupBy("path")
        .agg(F.array_sort(F.collect_set("job_id")).alias("job_ids"))
        .select("path", F.size("job_ids").cast("bigint").alias("jobs"), "job_ids")
        .filter(F.col("jobs") >= 2)
    )


def conflicting_outcomes(classified: DataFrame) -> DataFrame:
    """Jobs whose terminal responses disagree, with the first state that counts."""
    terminal = classified.filter(_is_terminal(F.col("state")))
    return (
        terminal.groupBy("job_id")
        .agg(
            F.min(F.struct("polled_at", "poll_id", "state")).alias("first"),
            F.array_sort(F.collect_set("state")).alias("states"),
            F.count(F.lit(1)).alias("terminal_polls"),
        )
        .filter(F.size("states") >= 2)
        .select("job_id", F.col("first.state").alias("first_state"), "states", "terminal_polls")
    )


def utc_day(ts: Column) -> Column:
    """Calendar day of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def poll_volume_by_day(polls: DataFrame) -> DataFrame:
    """Distinct polls and jobs per UTC day and HTTP status."""
    return polls.groupBy(utc_day(F.col("polled_at")).alias("day"), "http_status").agg(
        F.countDistinct("poll_id").alias("polls"), F.countDistinct("job_id").alias("jobs")
    )


def arrivals(polls: DataFrame) -> DataFrame:
    """When and for which job each response came, without reading its body: poll_id, job_id, polled_at."""
    return polls.select("poll_id", "job_id", "polled_at").dropDuplicates(["poll_id"])


# Parts of about equal size into which each job's arrival order is cut.
ARRIVAL_PARTS = 64


def late_responses(polls: DataFrame, classified: DataFrame, parts: int = ARRIVAL_PARTS) -> DataFrame:
    """Responses made before a response of the same job that arrived earlier.

    ``behind`` is the greatest polled_at among the job's earlier-arrived
    responses.  The running maximum is computed in two levels: a maximum per
    part of the job's arrival order, carried across parts, then a window inside
    each part.  The parts end at quantiles of the job's own poll ids, so a job
    polled very often is spread over many window partitions, however far apart
    its ids lie.  ``first_terminal_moved`` tells whether ordering by polled_at
    changes which terminal response comes first.
    Columns: poll_id, job_id, polled_at, behind, first_terminal_moved.
    """
    arrived = arrivals(polls)
    ends = arrived.groupBy("job_id").agg(F.percentile_approx("poll_id", [i / parts for i in range(1, parts)], 10 * parts).alias("_ends"))
    part = F.size(F.filter("_ends", lambda end: end < F.col("poll_id")))
    staged = arrived.join(ends, "job_id").select("poll_id", "job_id", "polled_at", part.alias("_part"))
    per_part = staged.groupBy("job_id", "_part").agg(F.max("polled_at").alias("_part_max"))
    carry_w = Window.partitionBy("job_id").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    carried = per_part.select("job_id", "_part", F.max("_part_max").over(carry_w).alias("_before"))
    inner_w = Window.partitionBy("job_id", "_part").orderBy("poll_id").rowsBetween(Window.unboundedPreceding, -1)
    scanned = staged.join(carried, ["job_id", "_part"]).withColumn("_within", F.max("polled_at").over(inner_w))
    behind = F.greatest(F.col("_before"), F.col("_within"))
    late = scanned.select("poll_id", "job_id", "polled_at", behind.alias("behind")).filter(F.col("behind") > F.col("polled_at"))

    terminal = classified.filter(_is_terminal(F.col("state")))
    firsts = terminal.groupBy("job_id").agg(
        F.min(F.struct("polled_at", "poll_id")).alias("by_made"),
        F.min("poll_id").alias("by_arrival"),
    )
    moved = firsts.select("job_id", (F.col("by_made.poll_id") != F.col("by_arrival")).alias("first_terminal_moved"))
    return late.join(moved, "job_id", "left").select(
        "poll_id", "job_id", "polled_at", "behind", F.coalesce("first_terminal_moved", F.lit(False)).alias("first_terminal_moved")
    )


def first_terminal(classified: DataFrame) -> DataFrame:
    """Per job: state and time of its first terminal response by (polled_at, poll_id)."""
    t = classified.filter(_is_terminal(F.col("state")))
    return (
        t.groupBy("job_id")
        .agg(F.min(F.struct("polled_at", "poll_id", "state")).alias("f"))
        .select("job_id", F.col("f.state").alias("state"), F.col("f.polled_at").alias("finished_at"), F.col("f.poll_id").alias("poll_id"))
    )


def job_turnaround(accepted: DataFrame, classified: DataFrame) -> DataFrame:
    """Seconds from each accepted submission to its job's first terminal response.

    ``accepted`` must carry ``replied_at``.  Negative values mean the two
    clocks disagree.  Columns: reply_id, job_id, path, state, replied_at, finished_at, seconds.
    """
    ends = first_terminal(classified).drop("poll_id")
    micros = F.unix_micros("finished_at") - F.unix_micros("replied_at")
    return accepted.join(ends, "job_id").select(
        "reply_id",
        "job_id",
        "path",
        "state",
        "replied_at",
        "finished_at",
        (micros.cast("double") / F.lit(1_000_000.0)).alias("seconds"),
    )


QUANTILE_ACCURACY = 10_000


def turnaround_quantiles(turnaround: DataFrame) -> DataFrame:
    """Approximate p50, p90 and p99 of turnaround seconds per outcome, exact counts."""
    q = F.percentile_approx("seconds", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (
        turnaround.groupBy("state")
        .agg(F.count(F.lit(1)).alias("rows"), q.alias("q"))
        .select("state", "rows", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))
    )


def pending_by_pass(ledger: DataFrame, classified: DataFrame, polls: DataFrame) -> DataFrame:
    """Replay one collection pass per UTC day: ledger jobs finished and pending after each.

    A pair is finished by a day once its first terminal response was made
    before the next midnight, so the replay reduces to a daily histogram of
    decision days and a running sum over the calendar (one row per day).
    Columns: day, finished, pending.
    """
    pairs = ledger.select("job_id", "path").distinct()
    ends = first_terminal(classified).select("job_id", utc_day(F.col("finished_at")).alias("day"))
    daily = pairs.join(ends, "job_id", "left").groupBy("day").agg(F.count(F.lit(1)).alias("n"))
    span = polls.agg(F.min(utc_day(F.col("polled_at"))).alias("lo"), F.max(utc_day(F.col("polled_at"))).alias("hi"))
    calendar = span.filter(F.col("lo").isNotNull()).select(F.explode(F.sequence("lo", "hi")).alias("day"), F.lit(0).cast("bigint").alias("n"))
    merged = calendar.unionByName(daily).groupBy("day").agg(F.sum("n").alias("n"), F.max(F.lit(1)).alias("_one"))
    whole = Window.partitionBy("_one")
    running = Window.partitionBy("_one").orderBy(F.col("day").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0)
    finished = F.sum(F.when(F.col("day").isNotNull(), F.col("n")).otherwise(F.lit(0))).over(running)
    total = F.sum("n").over(whole)
    out = merged.select("day", finished.cast("bigint").alias("finished"), (total - finished).cast("bigint").alias("pending"))
    # Decision days come from the same responses as the calendar, so every
    # non-null day lies in the span; the null day holds the never-finished pairs.
    return out.filter(F.col("day").isNotNull())
