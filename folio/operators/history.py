"""What happened to each document, in order of time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def state_changes(classified: DataFrame) -> DataFrame:
    """Responses whose state differs from that of the job's previous one, and each job's first.

    Responses are compared within a job's day, and a day's first one with the last of
    the day before it that has any.  So a job polled very often is spread over tasks.
    Columns: poll_id, job_id, polled_at, state.
    """
    order = F.struct("polled_at", "poll_id")
    dated = classified.select("job_id", F.to_date("polled_at").alias("day"), "polled_at", "poll_id", "state")
    last = dated.groupBy("job_id", "day").agg(F.max_by("state", order).alias("last"))
    earlier = last.select("job_id", "day", F.lag("last").over(Window.partitionBy("job_id").orderBy("day")).alias("earlier"))
    within = F.lag("state").over(Window.partitionBy("job_id", "day").orderBy("polled_at", "poll_id"))
    before = dated.withColumn("within", within).join(earlier, ["job_id", "day"])
    return before.filter(~F.col("state").eqNullSafe(F.coalesce("within", "earlier"))).select("poll_id", "job_id", "polled_at", "state")


def document_history(documents: DataFrame, locations: DataFrame, replies: DataFrame, accepted: DataFrame, queue: DataFrame, classified: DataFrame, index: DataFrame) -> DataFrame:
    """One row per event of each document, numbered from 0 in order of time.

    Events are "found", "location" (an upload location; ``detail`` "failed" if it has
    no address), "reply" (``detail`` "accepted" or "rejected"), "state" (a job's state
    changed; ``detail`` is the new one) and "result" (``detail`` is the file's state).
    Those of one moment follow this order.  ``documents`` and ``index`` need the column
    modification_time or modified_at; ``queue`` names each job's path.
    Columns: path, position, at, event, detail, job_id.
    """
    none = F.lit(None).cast("string")

    def events(rows: DataFrame, kind: int, event: str, at: str, detail: Column, job_id: Column, number: Column | None = None, name: Column | None = None) -> DataFrame:
        number = F.lit(None) if number is None else number
        place = F.struct(F.lit(kind).alias("kind"), number.cast("long").alias("number"), (none if name is None else name).alias("name"))
        return rows.select("path", F.col(at).alias("at"), F.lit(event).alias("event"), detail.alias("detail"), job_id.alias("job_id"), place.alias("place"))

    answered = replies.select("reply_id", "path", "replied_at").join(accepted.select("reply_id", "job_id"), "reply_id", "left")
    changes = state_changes(classified).join(queue, "job_id")
    files = index.join(documents.select("path", "dir", "stem"), ["dir", "stem"])
    job = F.col("job_id")
    by_path = [
        events(locations, 1, "location", "issued_at", F.when(F.col("url").isNull(), "failed"), none, F.col("location_id")),
        events(answered, 2, "reply", "replied_at", F.when(job.isNull(), "rejected").otherwise("accepted"), job, F.col("reply_id")),
        events(changes, 3, "state", "polled_at", F.col("state"), job, F.col("poll_id")),
    ]
    known = by_path[0].unionByName(by_path[1]).unionByName(by_path[2]).join(documents.select("path"), "path", "left_semi")
    found = events(documents, 0, "found", "modification_time", none, none)
    every = known.unionByName(found).unionByName(events(files, 4, "result", "modified_at", F.col("state"), job, name=F.col("result_path")))
    position = F.row_number().over(Window.partitionBy("path").orderBy("at", "place")) - 1
    return every.select("path", position.alias("position"), "at", "event", "detail", "job_id")
