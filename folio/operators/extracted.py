"""Extracted values per document: its current ones, encounters, and changes.

A document, named by folder and stem, may have been processed several times.  Of its
completed results that can be parsed, the one that ``current_results`` would choose
counts; a broken file displaces nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from folio.operators.bundles import choice_key
from folio.operators.results import flatten_extractions, parse_results
from folio.sources.files import index_results


def usable_results(result_files: DataFrame) -> DataFrame:
    """Parsed completed results of documents, with dir, stem, job_id and state."""
    completed = index_results(result_files, keep=("body",)).filter("stem is not null and state = 'completed'")
    return parse_results(completed, carry=("dir", "stem", "job_id", "state")).filter("parse_error is null")


def document_values(usable: DataFrame) -> DataFrame:
    """One row per record of each result, with its document.

    Columns: dir, stem, result_path, ordinal, OriginDocumentPage, label, confidence, pid, value.
    """
    flat = flatten_extractions(usable, carry=("dir", "stem"))
    return flat.select("dir", "stem", "result_path", "ordinal", "OriginDocumentPage", "label", "confidence", "pid", F.col("extra")["value"].alias("value"))


def choose_results(usable: DataFrame, batch: str, chosen: DataFrame | None = None) -> DataFrame:
    """The result that counts for each document, given earlier choices.

    A result chosen before keeps its ``batch``, so choosing again from the same
    files changes nothing.  Columns: dir, stem, state, job_id, result_path, batch.
    """
    fresh = usable.select("dir", "stem", "state", "job_id", "result_path", F.lit(batch).alias("batch"), F.lit(False).alias("known"))
    both = fresh if chosen is None else fresh.unionByName(chosen.withColumn("known", F.lit(True)))
    best = F.max(choice_key("known", "batch", "state")).alias("best")
    return both.groupBy("dir", "stem").agg(best).select("dir", "stem", "best.state", "best.job_id", "best.result_path", "best.batch")


def encounter_records(values: DataFrame) -> DataFrame:
    """One nested record per encounter: its pages, and its values per label.

    Values are ordered by the highest confidence each one has, those without any
    last, ties by text.  All steps group within a result, so the rows are dealt by
    result once.  Columns: result_path, pid, dir, stem, pages, fields.
    """
    encounter = ["result_path", "pid", "dir", "stem"]
    rows = values.filter("pid is not null").repartition("result_path")
    per_value = rows.groupBy(*encounter, "label", "value").agg(F.max("confidence").alias("best"), F.collect_set("OriginDocumentPage").alias("pages"))
    ranked = F.when(F.col("label").isNotNull() & F.col("value").isNotNull(), F.struct(F.col("best").isNull(), -F.col("best"), "value"))
    per_label = per_value.groupBy(*encounter, "label").agg(F.array_sort(F.collect_list(ranked)).alias("ranked"), F.flatten(F.collect_list("pages")).alias("pages"))
    entry = F.when(F.size("ranked") > 0, F.struct("label", F.transform("ranked", lambda r: r["value"])))
    return per_label.groupBy(*encounter).agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("pages")))).alias("pages"), F.map_from_entries(F.collect_list(entry)).alias("fields")
    )


def reprocess_changes(usable: DataFrame) -> DataFrame:
    """Values that differ between the latest two results of a document, per page and label.

    Repeats, order, confidence and encounter make no difference.
    Columns: dir, stem, page, label, old_result_path, new_result_path, old_values, new_values.
    """
    latest = Window.partitionBy("dir", "stem").orderBy(choice_key().desc())
    ranked = usable.select("dir", "stem", "state", "job_id", "result_path").withColumn("rank", F.row_number().over(latest)).filter("rank <= 2")
    path_of = lambda rank: F.max(F.when(F.col("rank") == rank, F.col("result_path")))
    pairs = ranked.groupBy("dir", "stem").agg(path_of(2).alias("old_result_path"), path_of(1).alias("new_result_path")).filter("old_result_path is not null")
    either = F.col("result_path").isin(F.col("old_result_path"), F.col("new_result_path"))
    values_of = lambda path: F.array_sort(F.collect_set(F.when(F.col("result_path") == F.col(path), F.col("value"))))
    return (
        document_values(usable)
        .join(pairs, ["dir", "stem"])
        .filter(either)
        .groupBy("dir", "stem", F.col("OriginDocumentPage").alias("page"), "label", "old_result_path", "new_result_path")
        .agg(values_of("old_result_path").alias("old_values"), values_of("new_result_path").alias("new_values"))
        .filter("old_values != new_values")
    )
