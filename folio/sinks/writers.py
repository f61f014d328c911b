"""Writers: stored results, CSV exports, ledger snapshots and bundles.

Outputs are Spark datasets under an output root, not files beside the inputs:

* stored results: Parquet in the shape of ``result_files`` (``result_path``,
  ``modified_at``, ``body``), partitioned by ``state``, so they read back
  through ``read_results`` and ``index_results`` unchanged;
* CSV exports: one folder per result (``result=<sha-256 of result_path>``)
  holding exactly one CSV, plus a ``rows`` table that maps keys to paths and
  holds the exported rows; the key is a digest because result paths are
  longer than a folder name may be;
* ledger snapshots: text files of ``<job_id> <path>`` lines in a new folder;
* bundles: Parquet of document bytes with their result JSON.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from folio.functions.paths import dir_of, name_of, stem_of
from folio.functions.redact import hide_keys
from folio.operators.results import record_confidence, record_page
from folio.sinks.keyed_files import write_keyed_files
from folio.sinks.versions import read_or_none

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "lineSep": "\n",
}


# --- stored results --------------------------------------------------------------


def result_path_for(path_col, job_id_col, state_col):
    """``<dir>/<stem>_<job_id>.<state>.json`` for a document path."""
    return F.concat(dir_of(path_col), F.lit("/"), stem_of(name_of(path_col)), F.lit("_"), job_id_col, F.lit("."), state_col, F.lit(".json"))


def finished_results(reconciled: DataFrame, polls: DataFrame) -> DataFrame:
    """Redacted body of the deciding response of every finished job.

    Columns: result_path, job_id, state, body.
    """
    finished = reconciled.filter(F.col("finished")).select("job_id", "path", "state", F.col("decided_poll_id").alias("poll_id"))
    # One join brings the bodies in; only then do repeated deliveries collapse.
    bodies = polls.select("poll_id", "body")
    return finished.join(bodies, "poll_id").dropDuplicates(["job_id", "path", "poll_id"]).select(
        result_path_for(F.col("path"), F.col("job_id"), F.col("state")).alias("result_path"),
        "job_id",
        "state",
        hide_keys(F.col("body")).alias("body"),
    )


def write_results(results: DataFrame, store: str) -> DataFrame:
    """Append result rows to a result store, never replacing a stored result.

    Rows whose ``result_path`` is already stored are skipped, so a rerun
    writes nothing twice; a stored path with a different body is kept as it
    was (see ``result_conflicts``).  Returns the rows that were given.
    """
    spark = results.sparkSession
    existing = read_or_none(spark, store)
    rows = results.select("result_path", "job_id", "state", "body")
    todo = rows if existing is None else rows.join(existing.select("result_path"), "result_path", "left_anti")
    (
        todo.select("result_path", F.current_timestamp().alias("modified_at"), "body", "job_id", "state")
        .write.mode("append")
        .partitionBy("state")
        .parquet(store)
    )
    return results


def result_conflicts(results: DataFrame, stored: DataFrame) -> DataFrame:
    """Results that can't be stored because their path holds another body already.

    ``stored`` has result_path, stored_at and body.  How a key was masked is no
    difference, since keys are hidden on both sides before comparing.
    Columns: result_path, job_id, state, body, stored_at.
    """
    earlier = stored.select("result_path", hide_keys(F.col("body")).alias("stored_body"), "stored_at")
    differs = ~F.col("body").eqNullSafe(F.col("stored_body"))
    return results.join(earlier, "result_path").filter(differs).select("result_path", "job_id", "state", "body", "stored_at")


def read_result_store(spark: SparkSession, store: str) -> DataFrame:
    """A result store as ``result_files`` rows (result_path, modified_at, body)."""
    existing = read_or_none(spark, store)
    if existing is None:
        return spark.createDataFrame([], "result_path string, modified_at timestamp, body string")
    return existing.select("result_path", "modified_at", "body")


# --- CSV exports -------------------------------------------------------------------


def corpus_extra_fields(extractions: DataFrame) -> list[str]:
    """Every ``extra`` field name used in the corpus, sorted, for a corpus-wide CSV header.

    One distinct pass over the field names; the list returned to the driver is
    the record vocabulary, not the data.
    """
    names = extractions.select(F.explode(F.map_keys("extra")).alias("field")).distinct().collect()
    return sorted(r.field for r in names)


def csv_rows(ranked: DataFrame, extra_cols: list[str] | str | None = None) -> DataFrame:
    """Sorted extraction rows in CSV column order, with chosen ``extra`` fields as columns.

    ``extra_cols`` names the fields of ``extra`` that become columns after
    ``pid`` (default ``["value"]``); "all" takes every field the corpus uses.
    """
    if extra_cols == "all":
        extra_cols = corpus_extra_fields(ranked)
    extra_cols = ["value"] if extra_cols is None else list(extra_cols)
    return ranked.select(
        "result_path",
        "position",
        "OriginDocumentPage",
        "label",
        "confidence",
        "pid",
        *[F.col("extra")[c].alias(c) for c in extra_cols],
        "OriginDocumentName",
    )


def _output_partitions(df: DataFrame) -> int:
    """Partitions for a file-per-key write: at least the session's shuffle width.

    A fixed count keeps adaptive execution from coalescing the write into a
    few tasks, each then writing thousands of small files one after another.
    """
    conf = df.sparkSession.conf.get("spark.sql.shuffle.partitions") or "200"
    return max(int(conf), df.sparkSession.sparkContext.defaultParallelism)


def _file_columns(rows: DataFrame) -> list[str]:
    return [c for c in rows.columns if c not in ("result_path", "position")]


def _stage_rows(rows: DataFrame, out: str, keys: dict) -> DataFrame:
    """Write the rows once as a Parquet table keyed for the CSV folders, and read it back.

    The table is the export's manifest (folder keys next to result paths) and
    the source of the CSV files, so the sorted rows are computed once and the
    returned DataFrame does not recompute them.
    """
    keyed = rows
    for name, expr in keys.items():
        keyed = keyed.withColumn(name, expr)
    keyed.write.mode("errorifexists").parquet(f"{out}/rows")
    return rows.sparkSession.read.parquet(f"{out}/rows")


def _csv_line(values: Column) -> Column:
    """Text values as one line of CSV: null and empty text are both empty fields."""

    def quoted(value):
        text = F.coalesce(value, F.lit(""))
        return F.when(text.rlike('[",\r\n]'), F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))).otherwise(text)

    return F.array_join(F.transform(values, quoted), ",")


def _write_csv_files(table: DataFrame, out: str, keys: list[str], names: Column, values: Column) -> None:
    """Write one CSV for each key folder: a header of ``names``, then ``values`` by position."""
    file = F.concat_ws("/", *[F.concat(F.lit(f"{key}="), F.col(key)) for key in keys], F.lit("part-00000.csv"))
    line = F.struct((F.col("position") + 1).alias("number"), _csv_line(values).alias("line"))
    header = F.struct(F.lit(0).alias("number"), _csv_line(names).alias("line"))
    lines = table.select(file.alias("file"), F.explode(F.when(F.col("position") == 0, F.array(header, line)).otherwise(F.array(line))).alias("l"))
    write_keyed_files(lines.select("file", "l.number", "l.line"), f"{out}/csv", "number", _output_partitions(table))


def _write_columns(table: DataFrame, out: str, keys: list[str], columns: list[str]) -> None:
    names = F.array(*[F.lit(c) for c in columns])
    _write_csv_files(table, out, keys, names, F.array(*[F.col(f"`{c}`").cast("string") for c in columns]))


def write_document_csv(rows: DataFrame, out: str) -> DataFrame:
    """Write one CSV per result file, rows in position order, null-pid rows kept.

    Rows are hash-partitioned by result so each result lands in one task and
    one file; the sort inside the partition gives the file its order.
    Returns the rows as stored in the export's row table.
    """
    table = _stage_rows(rows, out, {"result": F.sha2("result_path", 256)})
    _write_columns(table, out, ["result"], _file_columns(rows))
    return table.select(*rows.columns)


def pid_rows(document_rows: DataFrame) -> DataFrame:
    """Rows of the per-encounter files: non-null pids, positions renumbered per (result, pid)."""
    w = Window.partitionBy("result_path", "pid").orderBy("position")
    return document_rows.filter(F.col("pid").isNotNull()).withColumn("position", (F.row_number().over(w) - 1).cast("int"))


def write_pid_csv(rows: DataFrame, out: str) -> DataFrame:
    """Write one CSV per (result, pid), keeping the pid column in the file.

    The encounter folder is ``encounter=p<hex of the pid text>``, so "", "7"
    and "a/b" each get their own folder without changing the layout.
    Returns the rows as stored in the export's row table.
    """
    keys = {"result": F.sha2("result_path", 256), "encounter": F.concat(F.lit("p"), F.hex("pid"))}
    table = _stage_rows(rows, out, keys)
    _write_columns(table, out, ["result", "encounter"], _file_columns(rows))
    return table.select(*rows.columns)


def all_field_rows(parsed: DataFrame) -> DataFrame:
    """Each result's records in export order, with every field that any of them has.

    ``columns`` lists the result's fields in order of first appearance;
    ``OriginDocumentName`` always holds the result's document name.  A result's rows
    are ordered within its own record array, without a shuffle.
    Columns: result_path, position, columns, fields.
    """
    name = "OriginDocumentName"
    seen = F.array_distinct(F.concat(F.flatten(F.transform("records", lambda r: F.map_keys(r))), F.array(F.lit(name))))

    def place(record, i):
        page, label, confidence = record_page(record), record["label"], record_confidence(record)
        return F.struct(page.isNull(), page, label.isNull(), label, confidence.isNull(), -confidence, i.alias("i"))

    def all_fields(place):
        record = F.get("records", place["i"])
        return F.map_from_arrays("columns", F.transform("columns", lambda c: F.when(c == name, F.col("origin_document_name")).otherwise(record[c])))

    # One-row generators keep the column list and the order from being worked out anew per record.
    listed = parsed.filter("parse_error is null").select(
        "result_path", "origin_document_name", "records", F.explode(F.array(F.struct(seen.alias("columns"), F.array_sort(F.transform("records", place)).alias("places")))).alias("s")
    )
    rows = listed.select("result_path", "origin_document_name", "records", "s.columns", "s.places")
    return rows.select("result_path", "columns", F.posexplode(F.transform("places", all_fields)).alias("position", "fields")).select("result_path", "position", "columns", "fields")


def write_all_fields_csv(rows: DataFrame, out: str) -> DataFrame:
    """Write one CSV per result with a header of its own; ``rows`` as from ``all_field_rows``.

    Returns the rows as stored in the export's row table.
    """
    table = _stage_rows(rows, out, {"result": F.sha2("result_path", 256)})
    _write_csv_files(table, out, ["result"], F.col("columns"), F.transform("columns", lambda c: F.col("fields")[c]))
    return table.select(*rows.columns)


def read_csv_export(spark: SparkSession, out: str) -> DataFrame:
    """Read a CSV export back as text columns, with the result path from the manifest."""
    data = spark.read.options(**CSV_OPTIONS).option("multiLine", "true").csv(f"{out}/csv")
    keys = [c for c in ("result", "encounter") if c in data.columns]
    manifest = spark.read.parquet(f"{out}/rows").select(*keys, "result_path").distinct()
    return data.join(manifest, keys)


# --- ledger snapshots --------------------------------------------------------------


def write_ledger(pending: DataFrame, out: str, replace: bool = False) -> DataFrame:
    """Write a ledger snapshot of ``<job_id> <path>`` lines to a new folder.

    The snapshot is written even when no job is pending; the folder read from
    is never the folder written to.  ``replace`` overwrites a snapshot an
    interrupted run left at ``out``.
    """
    mode = "overwrite" if replace else "errorifexists"
    pending.select(F.concat_ws(" ", "job_id", "path").alias("value")).write.mode(mode).text(out)
    return pending.select("job_id", "path")


# --- bundles -----------------------------------------------------------------------


def write_bundles(bundles: DataFrame, out: str, overwrite: bool = False, intake_root: str | None = None) -> DataFrame:
    """Store bundles as Parquet; replace an earlier output only with ``overwrite``.

    Without ``overwrite`` an existing output makes the write fail and stays
    intact.  Source documents and results are never written to; an output
    folder inside ``intake_root`` is refused, so bundles are never scanned as
    new input.
    """
    if intake_root:
        root = intake_root.rstrip("/") + "/"
        if out.rstrip("/") + "/" == root or out.startswith(root):
            raise ValueError(f"bundle output {out!r} lies inside the intake tree {intake_root!r}")
    bundles.write.mode("overwrite" if overwrite else "errorifexists").parquet(out)
    return bundles.sparkSession.read.parquet(out)
