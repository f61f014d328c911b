"""Mending what stopped or broken runs left behind, and results shared between equal scans.

Each function plans on names, digests and parse errors; result texts are joined
last, and only for the results that need them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folio.functions.redact import hide_keys
from folio.operators.extracted import choose_results, usable_results
from folio.operators.intake import completed_keys, skip_pending
from folio.operators.results import parse_results
from folio.sinks.writers import result_path_for
from folio.sources.files import index_results


def unreadable_documents(documents: DataFrame, result_files: DataFrame, ledger: DataFrame) -> DataFrame:
    """Documents that count as completed though none of their completed results can be read.

    Those with a job in the ledger are left out: a new result is on its way.  An
    error result neither keeps a document out nor brings it in.
    """
    completed = documents.join(completed_keys(index_results(result_files)), ["dir", "stem"], "left_semi")
    readable = usable_results(result_files).select("dir", "stem")
    return skip_pending(completed.join(readable, ["dir", "stem"], "left_anti"), ledger)


def plan_shared_results(status: DataFrame, fingerprints: DataFrame, usable: DataFrame) -> DataFrame:
    """Unprocessed documents whose bytes equal those of a document with a current result.

    ``status`` has path, dir, stem and status, ``fingerprints`` path and md5, and
    ``usable`` the results that can be read.  Of several equal documents with a result,
    the first path in code point order is the source.
    Columns: path, source_path, source_result, job_id, result_path.
    """
    known = status.join(fingerprints.select("path", "md5"), "path")
    current = choose_results(usable, "all").select("dir", "stem", F.col("result_path").alias("source_result"), "job_id")
    source = F.min(F.struct(F.col("path").alias("source_path"), "source_result", "job_id")).alias("source")
    sources = known.join(current, ["dir", "stem"]).groupBy("md5").agg(source).select("md5", "source.*")
    copies = known.filter(F.col("status").isin("new", "failed")).join(sources, "md5")
    return copies.select("path", "source_path", "source_result", "job_id", result_path_for(F.col("path"), F.col("job_id"), F.lit("completed")).alias("result_path"))


def shared_results(plan: DataFrame, result_files: DataFrame) -> DataFrame:
    """The result that each planned copy takes over, with API keys hidden.

    Each source's text is read and masked once, however many copies take it.
    Columns: path, source_path, result_path, job_id, state, body.
    """
    needed = result_files.join(plan.select(F.col("source_result").alias("result_path")), "result_path", "left_semi")
    bodies = needed.select(F.col("result_path").alias("source_result"), hide_keys(F.col("body")).alias("body"))
    return plan.join(bodies, "source_result").select("path", "source_path", "result_path", "job_id", F.lit("completed").alias("state"), "body")


def mended_results(stored: DataFrame, results: DataFrame) -> DataFrame:
    """A result store with its gaps filled and its broken texts replaced.

    ``action`` is "added" for a result that the store lacked, "replaced" for one whose
    stored text is no JSON object, "broken" where no other text is at hand, and else
    "kept": a readable text stays, whatever ``results`` holds.
    Columns: result_path, action, body.
    """
    broken = F.col("parse_error").eqNullSafe("invalid_json")
    old = parse_results(stored.select("result_path", "body"), carry=("body",)).select("result_path", F.when(broken, 2).otherwise(0).alias("rank"), "body")
    new = results.select("result_path", F.lit(1).alias("rank"), "body")
    best = old.unionByName(new).groupBy("result_path").agg(F.min(F.struct("rank", "body")).alias("best"), F.max("rank").alias("worst"))
    rank = F.col("best.rank")
    action = F.when(rank == 0, "kept").when(rank == 2, "broken").when(F.col("worst") == 2, "replaced").otherwise("added")
    return best.select("result_path", action.alias("action"), "best.body")
