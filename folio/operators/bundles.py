"""Pairing results with their documents, choosing one result per document, bundling.

The choice among several results of one document ("completed first, then the
longest job id, then the greatest job id, then the greatest path") is a max
over a struct, which Spark aggregates partially before the shuffle.  The
chosen body rides along in the struct, so bodies are moved at most once per
document and partition and never joined back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from folio.functions.paths import dir_of, name_of
from folio.operators.partitioning import spread
from folio.sources.contents import with_contents
from folio.sources.files import index_results


def pdf_path_of(result_path: Column) -> Column:
    """The PDF a result belongs to: ``<dir>/<base up to its last '_'>.pdf``, null without '_'."""
    base = F.regexp_extract(name_of(result_path), r"^(.*)\.json$", 1)
    head = F.regexp_extract(base, r"^(.*)_[^_]*$", 1)
    return F.when(base.contains("_"), F.concat(dir_of(result_path), F.lit("/"), head, F.lit(".pdf")))


def match_documents(result_files: DataFrame, files: DataFrame) -> DataFrame:
    """Each ``*.json`` result with its PDF path and whether that file exists.

    Columns: result_path, pdf_path, matched.
    """
    results = result_files.filter(name_of("result_path").endswith(".json")).select(
        "result_path", pdf_path_of(F.col("result_path")).alias("pdf_path")
    )
    present = files.select(F.col("path").alias("pdf_path"), F.lit(True).alias("_hit"))
    joined = results.join(present, "pdf_path", "left")
    return joined.select("result_path", "pdf_path", F.coalesce("_hit", F.lit(False)).alias("matched"))


def orphan_results(matches: DataFrame) -> DataFrame:
    """Results without a PDF: reason "no_underscore" when no PDF name can be derived, else "no_pdf"."""
    return matches.filter(~F.col("matched")).select(
        "result_path", "pdf_path", F.when(F.col("pdf_path").isNull(), "no_underscore").otherwise("no_pdf").alias("reason")
    )


def choice_key(*payload: str) -> Column:
    """Ordering struct of the result choice, followed by payload columns."""
    return F.struct(
        (F.col("state") == F.lit("completed")).alias("is_completed"),
        F.length("job_id").alias("id_length"),
        F.col("job_id"),
        F.col("result_path"),
        *[F.col(c) for c in payload],
    )


def current_results(index: DataFrame) -> DataFrame:
    """The one result that counts for each (dir, stem), and how many results it has.

    Columns: dir, stem, results, result_path, job_id, state.
    """
    return (
        index.filter(F.col("stem").isNotNull())
        .groupBy("dir", "stem")
        .agg(F.count(F.lit(1)).alias("results"), F.max(choice_key("state")).alias("c"))
        .select("dir", "stem", "results", "c.result_path", "c.job_id", "c.state")
    )


def bundle_results(result_files: DataFrame, files: DataFrame) -> DataFrame:
    """One row per PDF with a result: its bytes and the chosen result's full JSON.

    The choice is made on names alone.  Listings without ``content`` or ``body`` name
    files in storage: only the chosen ones are then opened, each by the task that
    stores it.  From tables, the chosen results' bodies are joined first, so that the
    larger PDFs are shuffled once at most.
    Columns: path, result_path, content, result_json.
    """
    indexed = index_results(result_files).withColumn("path", pdf_path_of(F.col("result_path")))
    pdfs = files.filter(F.col("path").endswith(".pdf"))
    chosen = (
        indexed.filter(F.col("path").isNotNull())
        .groupBy("path")
        .agg(F.max(choice_key()).alias("c"))
        .select("path", F.col("c.result_path").alias("result_path"))
    )
    if "content" not in files.columns:
        chosen = spread(chosen.join(pdfs.select("path"), "path", "left_semi"))
    if "body" in result_files.columns:
        answered = chosen.join(result_files.select("result_path", F.col("body").alias("result_json")), "result_path")
    else:
        named = chosen.select(F.col("result_path").alias("path"), F.col("path").alias("pdf_path"))
        bodies = with_contents(named, result_files)
        answered = bodies.select(F.col("pdf_path").alias("path"), F.col("path").alias("result_path"), F.col("content").cast("string").alias("result_json"))
    return with_contents(answered, pdfs).select("path", "result_path", "content", "result_json")


def merge_result_catalog(catalog: DataFrame, members: DataFrame, new_index: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Merge newly indexed result files into a catalog, idempotently.

    ``members`` lists the result files the catalog already counts.  Files
    already among them are ignored, so merging the same files twice changes
    nothing.  Each touched (dir, stem) adds its new files to ``results`` and
    keeps the better of its old choice and its best new file.

    Returns (next catalog, new member rows).
    """
    fresh = (
        new_index.filter(F.col("stem").isNotNull())
        .dropDuplicates(["result_path"])
        .join(members.select("result_path"), "result_path", "left_anti")
    )
    delta = fresh.groupBy("dir", "stem").agg(F.count(F.lit(1)).alias("n"), F.max(choice_key("state")).alias("best"))
    old = catalog.select("dir", "stem", "results", choice_key("state").alias("old"))
    merged = old.join(delta, ["dir", "stem"], "full_outer")
    pick = F.greatest(F.col("old"), F.col("best"))
    next_catalog = merged.select(
        "dir",
        "stem",
        (F.coalesce("results", F.lit(0)) + F.coalesce("n", F.lit(0))).cast("bigint").alias("results"),
        pick["result_path"].alias("result_path"),
        pick["job_id"].alias("job_id"),
        pick["state"].alias("state"),
    )
    return next_catalog, fresh.select("result_path", "dir", "stem", "job_id", "state")
