"""Intake: which documents exist, which are done or pending, and what to send.

Planning works on path-only columns (``path``, ``dir``, ``stem``, ``ext``,
``size_bytes``) so the anti joins never move document bytes; the bytes are
attached once, to the survivors only, when requests are built.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from folio.functions.paths import dir_of, name_of
from folio.operators.partitioning import spread
from folio.sources.files import DEFAULT_TYPES, clean_types

PLAN_COLUMNS = ["path", "dir", "stem", "ext"]


def count_by_type(documents: DataFrame, types: str | list[str] = DEFAULT_TYPES) -> DataFrame:
    """Files per requested type, zeros included, counted in one pass.

    One conditional count per type is computed in a single aggregation and then
    unpivoted, so no join with the type list is needed.  Columns: type, files.
    """
    wanted = clean_types(types)
    if not wanted:
        return documents.sparkSession.createDataFrame([], "type string, files bigint")
    counts = [F.count_if(F.col("ext") == F.lit(t)).alias(f"c{i}") for i, t in enumerate(wanted)]
    row = documents.select("ext").agg(*counts)
    pairs = F.array(*[F.struct(F.lit(t).alias("type"), F.col(f"c{i}").cast("bigint").alias("files")) for i, t in enumerate(wanted)])
    return row.select(F.inline(pairs))


def payload_of(content: Column) -> Column:
    """Standard base64 text of bytes with '=' padding and no line breaks."""
    return F.regexp_replace(F.base64(content), r"[\r\n]", "")


def fingerprint_documents(documents: DataFrame) -> DataFrame:
    """Corpus manifest: size, hex MD5 and base64 upload payload of each document's bytes."""
    return spread(documents).select(
        "path",
        F.col("size_bytes"),
        F.md5("content").alias("md5"),
        payload_of(F.col("content")).alias("payload"),
    )


def completed_keys(index: DataFrame) -> DataFrame:
    """(dir, stem) of results whose name says state exactly "completed"."""
    return index.filter((F.col("state") == "completed") & F.col("stem").isNotNull()).select("dir", "stem")


def skip_completed(documents: DataFrame, index: DataFrame) -> DataFrame:
    """Documents without a completed result of the same folder and stem (exact match).

    Only names count: error results do not hide a document, and ``a.pdf`` and
    ``a.png`` share the stem ``a``.
    """
    return documents.join(completed_keys(index), ["dir", "stem"], "left_anti")


def _folders_above(dir_col: Column) -> Column:
    """The folder itself and every folder above it, as path strings."""
    parts = F.split(dir_col, "/")
    upper = F.transform(F.sequence(F.lit(1), F.size(parts)), lambda i: F.array_join(F.slice(parts, 1, i), "/"))
    return F.array_distinct(F.concat(F.filter(upper, lambda folder: folder != ""), F.array(dir_col)))


def hidden_by_prefix(documents: DataFrame, result_files: DataFrame) -> DataFrame:
    """(dir, stem) of documents that a completed result hides under the legacy prefix rule.

    A result hides a stem if its name starts with it.  Sorted together, such names
    directly follow the stem, so the next name alone decides, whatever the lengths.
    Each folder's stems and names are cut into ranges of about equal size, so a folder
    above very many results is spread over several tasks; a range whose stems have no
    name after them takes the first name of a later range.
    """
    stems = documents.select("dir", "stem").distinct()
    completed = result_files.select(dir_of("result_path").alias("at"), name_of("result_path").alias("name")).filter(F.col("name").endswith(".completed.json"))
    names = completed.select(F.explode(_folders_above(F.col("at"))).alias("dir"), "name").distinct().join(stems.select("dir").distinct(), "dir", "left_semi")
    both = stems.select("dir", F.col("stem").alias("text"), F.lit(None).cast("string").alias("name")).unionByName(names.select("dir", F.col("name").alias("text"), "name"))
    # Stored, since the ranges come from a sample and must not be drawn twice.
    ranged = both.repartitionByRange("dir", "text").withColumn("range", F.spark_partition_id()).checkpoint()
    following = Window.partitionBy("dir").orderBy("range").rowsBetween(1, Window.unboundedFollowing)
    later = ranged.groupBy("dir", "range").agg(F.min("name").alias("first")).select("dir", "range", F.min("first").over(following).alias("later"))
    onwards = Window.partitionBy("dir", "range").orderBy("text").rangeBetween(Window.currentRow, Window.unboundedFollowing)
    next_name = ranged.withColumn("next", F.min("name").over(onwards)).filter("name is null").join(later, ["dir", "range"])
    return next_name.filter(F.coalesce("next", "later").startswith(F.col("text"))).select("dir", F.col("text").alias("stem"))


def skip_completed_prefix(documents: DataFrame, result_files: DataFrame) -> DataFrame:
    """Documents kept under the legacy prefix rule: no completed result in the
    folder or below whose file name starts with the document's stem.

    The rule is looser than ``skip_completed``: ``scan10_7.completed.json``
    also hides ``scan1.pdf``.  It exists to check parity before switching a
    corpus from the legacy rule to exact matching.
    """
    return documents.join(hidden_by_prefix(documents, result_files), ["dir", "stem"], "left_anti")


def skip_pending(documents: DataFrame, ledger: DataFrame) -> DataFrame:
    """Documents whose path has no job in the ledger (exact, after the ledger's trimming)."""
    return documents.join(ledger.select("path"), "path", "left_anti")


def plan_submissions(documents: DataFrame, index: DataFrame, ledger: DataFrame, reprocess: bool = False) -> DataFrame:
    """The work set of a run: documents neither completed nor pending.

    With ``reprocess`` every document is planned and results and ledger are
    ignored.  Documents whose only results are errors are planned again.
    """
    if reprocess:
        return documents
    return skip_pending(skip_completed(documents, index), ledger)


def document_status(documents: DataFrame, index: DataFrame, ledger: DataFrame) -> DataFrame:
    """Where every document stands: completed, pending, failed or new.

    Result and job counts are aggregated per key first (partial aggregation
    before the shuffle), then joined to the documents.
    Columns: path, status, completed_results, error_results, ledger_jobs.
    """
    results = (
        index.filter(F.col("state").isin("completed", "error"))
        .groupBy("dir", "stem")
        .agg(
            F.count_if(F.col("state") == "completed").alias("completed_results"),
            F.count_if(F.col("state") == "error").alias("error_results"),
        )
    )
    jobs = ledger.groupBy("path").agg(F.countDistinct("job_id").alias("ledger_jobs"))
    zero = F.lit(0).cast("bigint")
    joined = documents.select("path", "dir", "stem").join(results, ["dir", "stem"], "left").join(jobs, "path", "left")
    c = F.coalesce(F.col("completed_results"), zero)
    e = F.coalesce(F.col("error_results"), zero)
    j = F.coalesce(F.col("ledger_jobs"), zero)
    status = F.when(c > 0, "completed").when(j > 0, "pending").when(e > 0, "failed").otherwise("new")
    return joined.select(
        "path",
        "dir",
        "stem",
        status.alias("status"),
        c.alias("completed_results"),
        e.alias("error_results"),
        j.alias("ledger_jobs"),
    )


def folder_progress(status: DataFrame) -> DataFrame:
    """Documents per folder and per status; the four counts add up to ``documents``."""
    s = F.col("status")
    return status.groupBy("dir").agg(
        F.count(F.lit(1)).alias("documents"),
        F.count_if(s == "completed").alias("completed"),
        F.count_if(s == "pending").alias("pending"),
        F.count_if(s == "failed").alias("failed"),
        F.count_if(s == "new").alias("new"),
    )


def retry_candidates(status: DataFrame, index: DataFrame) -> DataFrame:
    """Failed documents (only error results) with the time of their latest error.

    ``index`` must carry ``modified_at``.  Columns: path, error_results, last_error_at.
    """
    last = index.filter(F.col("state") == "error").groupBy("dir", "stem").agg(F.max("modified_at").alias("last_error_at"))
    failed = status.filter(F.col("status") == "failed").select("path", "dir", "stem", "error_results")
    return failed.join(last, ["dir", "stem"], "left").select("path", "error_results", "last_error_at")


def duplicate_content(fingerprints: DataFrame) -> DataFrame:
    """Digests shared by two or more documents, with the count, size and all paths.

    The path list of a digest is the output itself, so it grows with the
    number of copies.  Columns: md5, copies, size_bytes, paths.
    """
    return (
        fingerprints.groupBy("md5")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min("size_bytes").alias("size_bytes"),
            F.array_sort(F.collect_list("path")).alias("paths"),
        )
        .filter(F.col("copies") >= 2)
    )


def upload_volume(planned: DataFrame) -> DataFrame:
    """Files, bytes and base64 upload bytes per file type of a work set."""
    size = F.col("size_bytes")
    return planned.groupBy("ext").agg(
        F.count(F.lit(1)).alias("files"),
        F.sum(size).cast("bigint").alias("bytes"),
        F.sum(F.lit(4) * F.ceil(size / F.lit(3))).cast("bigint").alias("upload_bytes"),
    )


def latest_upload_key(locations: DataFrame) -> DataFrame:
    """Data key of each file's latest usable upload location (by issued_at, then location_id).

    A max over a struct is a partial aggregate, so a file with many locations
    does not need a window over all of them.  Columns: path, data_key, location_id, issued_at.
    """
    key = F.col("fields")["key"]
    best = (
        locations.filter(key.isNotNull())
        .groupBy("path")
        .agg(F.max(F.struct("issued_at", "location_id", key.alias("data_key"))).alias("best"))
    )
    return best.select("path", "best.data_key", "best.location_id", "best.issued_at")


def shared_stems(documents: DataFrame) -> DataFrame:
    """(dir, stem) pairs held by two or more documents, with their extensions sorted."""
    return (
        documents.groupBy("dir", "stem")
        .agg(F.count(F.lit(1)).alias("documents"), F.array_sort(F.collect_list("ext")).alias("exts"))
        .filter(F.col("documents") >= 2)
    )


def prefix_exact_difference(kept_exact: DataFrame, kept_prefix: DataFrame) -> DataFrame:
    """Documents kept by exactly one of the two completion-matching modes."""
    both = kept_exact.select("path", F.lit("exact").alias("kept_by")).unionByName(
        kept_prefix.select("path", F.lit("prefix").alias("kept_by"))
    )
    return both.groupBy("path").agg(F.count(F.lit(1)).alias("n"), F.min("kept_by").alias("kept_by")).filter("n = 1").select("path", "kept_by")


def orphan_ledger_jobs(ledger: DataFrame, files: DataFrame) -> DataFrame:
    """Distinct ledger (job_id, path) pairs whose path is no file in the listing (any type)."""
    return ledger.select("job_id", "path").distinct().join(files.select("path"), "path", "left_anti").select("job_id", "path")


DEFAULT_SERVICE = "intake-east"
DEFAULT_JOB_NAME = "customername_job_x"
DEFAULT_MODEL = "base-medrec-anesthesia"
DEFAULT_CONFIDENCE = 0.9


def submission_plan(documents: DataFrame, index: DataFrame, ledger: DataFrame, locations: DataFrame) -> DataFrame:
    """What ``build_requests`` needs of each planned document but its bytes.

    Store it, and then bring in the bytes: unplanned documents are neither read from
    storage nor hashed.  Columns: path, name, ext, size_bytes, data_key.
    """
    return with_data_keys(plan_submissions(documents.drop("content"), index, ledger), locations)


def with_data_keys(planned: DataFrame, locations: DataFrame) -> DataFrame:
    """Planned documents as ``build_requests`` needs them, without their bytes."""
    return planned.select("path", "name", "ext", "size_bytes").join(latest_upload_key(locations).select("path", "data_key"), "path", "left")


def build_requests(
    documents: DataFrame,
    locations: DataFrame | None = None,
    service: str = DEFAULT_SERVICE,
    job_name: str = DEFAULT_JOB_NAME,
    model: str = DEFAULT_MODEL,
    confidence: float = DEFAULT_CONFIDENCE,
    planned: DataFrame | None = None,
    carry: tuple[str, ...] = (),
) -> DataFrame:
    """One extraction request per document, with its fingerprint and upload data key.

    With ``planned``, only for the documents whose ``path`` it lists.  Plan and
    data keys are joined first, so the bytes meet one narrow table, once.  Documents
    of a ``submission_plan`` have their data keys already and need no ``locations``.

    Request constants: ``dataType`` "blob", ``encodingType`` "base64/utf-8",
    ``isPerformOCR`` true; ``mimeType`` is the bare extension.  A missing data
    key is written as JSON null.
    Columns: path, name, mime_type, model, confidence, size_bytes, md5, data_key,
    request_json, then the document columns named in ``carry``.
    """
    known = [] if locations is not None else ["data_key"]
    joined = documents.select("path", "name", "ext", "size_bytes", F.md5("content").alias("md5"), *known, *carry)
    if locations is not None:
        keys = latest_upload_key(locations).select("path", "data_key")
        if planned is not None:
            keys = planned.select("path").distinct().join(keys, "path", "left")
        joined = joined.join(keys, "path", "left" if planned is None else "inner")
    document = F.struct(
        F.col("name").alias("name"),
        F.lit("blob").alias("dataType"),
        F.lit("base64/utf-8").alias("encodingType"),
        F.col("ext").alias("mimeType"),
        F.lit(model).alias("model"),
        F.lit(float(confidence)).alias("confidenceInterval"),
        F.lit(True).alias("isPerformOCR"),
        F.col("size_bytes").alias("sizeBytes"),
        F.col("md5").alias("md5Sum"),
        F.col("data_key").alias("dataKey"),
    )
    request = F.struct(F.lit(job_name).alias("name"), F.struct(F.lit(service).alias("service"), document.alias("document")).alias("request"))
    return joined.select(
        "path",
        "name",
        F.col("ext").alias("mime_type"),
        F.lit(model).alias("model"),
        F.lit(float(confidence)).alias("confidence"),
        "size_bytes",
        "md5",
        "data_key",
        F.to_json(request, {"ignoreNullFields": "false"}).alias("request_json"),
        *carry,
    )


def plan_unique_submissions(status: DataFrame, fingerprints: DataFrame) -> DataFrame:
    """Plan the documents still to be extracted so that equal bytes are sent only once.

    ``status`` has path and status, ``fingerprints`` path and md5.  The result of a
    document comes from the first path, in code point order, among its identical
    twins that are completed, else pending, else any.
    Columns: path, md5, send, source_path.
    """
    known = status.select("path", "status").join(fingerprints.select("path", "md5"), "path")
    first = lambda *states: F.min(F.when(F.col("status").isin(*states), F.col("path")))
    sources = known.groupBy("md5").agg(F.coalesce(first("completed"), first("pending"), F.min("path")).alias("source_path"))
    todo = known.filter(F.col("status").isin("new", "failed")).join(sources, "md5")
    return todo.select("path", "md5", (F.col("path") == F.col("source_path")).alias("send"), "source_path")
