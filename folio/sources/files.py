"""Sources: document listings, result files and ledger lines.

Two shapes of input are accepted.  A *listing* is a DataFrame with one row per
file (``path``, ``length``, ``content`` and a modification time), as Spark's
``binaryFile`` source produces and as the ``scan_files`` table stores.  Result
files are rows of ``result_path`` and ``body`` (the whole file text), as the
``result_files`` table stores and as ``read_result_files`` produces from
storage.  Everything after the source is the same relational code.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from folio.functions.paths import decoded_path, dir_of, ext_of, has_hidden_part, name_of, stem_of, under_folder

DEFAULT_TYPES = "pdf,png,jpg"

# Columns of Spark's binaryFile source; streams must be given them up front.
BINARY_FILE_SCHEMA = "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY"


def clean_types(types: str | list[str] = DEFAULT_TYPES) -> list[str]:
    """Split a comma list of file types, trim each entry, drop empty and repeated ones."""
    entries = types.split(",") if isinstance(types, str) else list(types)
    seen: list[str] = []
    for entry in entries:
        entry = entry.strip()
        if entry and entry not in seen:
            seen.append(entry)
    return seen


def list_document_files(spark: SparkSession, root: str, types: str | list[str] = DEFAULT_TYPES) -> DataFrame:
    """List and load the files of the requested types below ``root`` from storage.

    Uses the ``binaryFile`` source with a recursive lookup and an extension glob,
    so files of other types are pruned before any byte is read.  The result has
    the listing shape that ``scan_documents`` takes.  Spark's file scan already
    skips hidden entries and empty files are dropped by ``scan_documents``.
    """
    wanted = clean_types(types)
    glob = "*.{" + ",".join(wanted) + "}" if wanted else "*"
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", glob)
        .load(root)
        .withColumnRenamed("modificationTime", "modification_time")
    )


def stream_document_files(spark: SparkSession, root: str, types: str | list[str] = DEFAULT_TYPES, max_files_per_trigger: int = 1000) -> DataFrame:
    """Files of the requested types arriving below ``root``, as a stream.

    The streaming twin of ``list_document_files``: each file is seen once,
    in bounded micro-batches.
    """
    wanted = clean_types(types)
    glob = "*.{" + ",".join(wanted) + "}" if wanted else "*"
    return (
        spark.readStream.format("binaryFile")
        .schema(BINARY_FILE_SCHEMA)
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", glob)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .load(root)
        .withColumnRenamed("modificationTime", "modification_time")
    )


def scan_documents(files: DataFrame, types: str | list[str] = DEFAULT_TYPES, keep: tuple[str, ...] = ()) -> DataFrame:
    """Documents of the requested types in a listing, with their bytes and path parts.

    The extension must equal a type exactly (``B.PDF`` is not ``pdf``).  Files of
    zero length and files under a name or folder starting with '_' or '.' are
    left out.  Paths are kept exactly as listed.

    Columns: path, dir, name, stem, ext, size_bytes, content if the listing has it, then
    the columns in ``keep``.
    """
    wanted = clean_types(types)
    name = name_of("path")
    ext = ext_of(name)
    out = (
        files.filter((F.col("length") > 0) & ~has_hidden_part("path"))
        .select(
            "path",
            dir_of("path").alias("dir"),
            name.alias("name"),
            stem_of(name).alias("stem"),
            ext.alias("ext"),
            F.col("length").cast("bigint").alias("size_bytes"),
            *[c for c in files.columns if c == "content"],
            *keep,
        )
        .filter(F.col("ext").isin(wanted) if wanted else F.lit(False))
    )
    return out


def read_result_files(spark: SparkSession, root: str, recursive: bool = False) -> DataFrame:
    """Load result JSON files from storage: one row per file with its whole text.

    ``root`` may be one file, a folder (its ``*.json`` files) or, with
    ``recursive``, a whole tree.  Columns: result_path, modified_at, body.
    """
    reader = spark.read
    if recursive:
        reader = reader.option("recursiveFileLookup", "true").option("pathGlobFilter", "*.json")
        source = root
    elif root.endswith(".json"):
        source = root
    else:
        source = root.rstrip("/") + "/*.json"
    return reader.text(source, wholetext=True).select(
        decoded_path(F.col("_metadata.file_path")).alias("result_path"),
        F.col("_metadata.file_modification_time").alias("modified_at"),
        F.col("value").alias("body"),
    )


def list_result_files(spark: SparkSession, root: str) -> DataFrame:
    """Name the ``*.json`` files below ``root`` without reading them: result_path, modified_at."""
    listed = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.json").load(root)
    return listed.select(F.col("path").alias("result_path"), F.col("modificationTime").alias("modified_at"))


def read_results(result_files: DataFrame, root: str = "/data/intake", recursive: bool = False) -> DataFrame:
    """Result files under ``root``: one row per ``*.json`` file with its full text.

    A file is read when its name ends in ".json" (case matters) and its folder is
    ``root`` or, with ``recursive``, below it.  A ``root`` naming one file reads
    that file alone.  Bodies are passed through unparsed, empty and broken
    files included.  Columns: result_path, dir, and body if the listing has it.
    """
    d = dir_of("result_path")
    prefix = root.rstrip("/") + "/"
    # The prefix test is implied by the folder test; it is stated separately
    # because the Parquet reader can prune row groups with it.
    in_scope = F.col("result_path").startswith(prefix) & name_of("result_path").endswith(".json") & under_folder(d, root, recursive)
    in_scope = in_scope | (F.col("result_path") == F.lit(root))
    return result_files.filter(in_scope).select("result_path", d.alias("dir"), *[c for c in result_files.columns if c == "body"])


RESULT_NAME = r"^(.*)_([^_]+)\.([A-Za-z0-9_]+)\.json$"


def index_results(result_files: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Catalogue result files from their names alone, without reading bodies.

    A name ``<stem>_<job_id>.<state>.json`` gives its three parts, the state
    kept as written; other ``*.json`` names give nulls.
    Columns: result_path, dir, stem, job_id, state, then the columns in ``keep``.
    """
    name = name_of("result_path")
    parts = [
        F.when(name.rlike(RESULT_NAME), F.regexp_extract(name, RESULT_NAME, i)).alias(alias)
        for i, alias in ((1, "stem"), (2, "job_id"), (3, "state"))
    ]
    return result_files.filter(name.endswith(".json")).select(
        "result_path", dir_of("result_path").alias("dir"), *parts, *keep
    )


_BLANK = r"^\s*$"
LEDGER_LINE = "ledger_file string, line_no bigint, value string"


def _ledger_shape(lines: DataFrame) -> DataFrame:
    if "ledger_file" not in lines.columns:
        lines = lines.withColumn("ledger_file", F.lit(None).cast("string"))
    if "line_no" not in lines.columns:
        lines = lines.withColumn("line_no", F.lit(None).cast("bigint"))
    return lines


def read_ledger(ledger_lines: DataFrame) -> DataFrame:
    """Pending jobs from ledger lines ``<job_id> <path>``.

    Blank lines are skipped and lines without a space are left for
    ``malformed_ledger_lines``.  The job id is the text before the first space;
    the path is the rest with spaces, tabs, CR and LF trimmed at both ends.
    Columns: ledger_file, line_no, job_id, path.
    """
    lines = _ledger_shape(ledger_lines)
    v = F.col("value")
    at = F.instr(v, " ")
    return lines.filter(~v.rlike(_BLANK) & (at > 0)).select(
        "ledger_file",
        "line_no",
        F.substring(v, F.lit(1), at - 1).alias("job_id"),
        F.regexp_replace(F.expr("substring(value, instr(value, ' ') + 1)"), r"^[ \t\r\n]+|[ \t\r\n]+$", "").alias("path"),
    )


def malformed_ledger_lines(ledger_lines: DataFrame) -> DataFrame:
    """Ledger lines that are not blank yet name no path (no space character)."""
    lines = _ledger_shape(ledger_lines)
    v = F.col("value")
    return lines.filter(~v.rlike(_BLANK) & (F.instr(v, " ") == 0)).select("ledger_file", "line_no", "value")


def read_ledger_text(spark: SparkSession, path: str) -> DataFrame:
    """Ledger lines from text files, with the file each line comes from.

    A path that does not exist means no pending jobs: the result is empty.
    Line numbers are 1-based positions of lines within their file.  Large files are
    read in blocks by several tasks: a line's number is its place in its block, after
    the lines of all earlier blocks of the file.
    """
    try:
        text = spark.read.option("lineSep", "\n").text(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            return spark.createDataFrame([], LEDGER_LINE)
        raise
    block = [F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start")]
    # Rows of a task are numbered without gaps, and a block is read by one task.
    lines = text.select(*block, F.col("_metadata.file_size").alias("size"), F.monotonically_increasing_id().alias("row"), "value")
    size = F.octet_length("value") + 1
    blocks = lines.groupBy("file", "start").agg(F.min("row").alias("first"), F.count("*").alias("lines"), F.sum(size).alias("bytes"), F.max("size").alias("size"))
    earlier = Window.partitionBy("file").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.select("file", "start", (F.coalesce(F.sum("lines").over(earlier), F.lit(0)) - F.col("first") + 1).alias("offset"))
    numbered = lines.join(offsets, ["file", "start"]).select("file", (F.col("row") + F.col("offset")).alias("line_no"), "value")
    # If all lines have a line feed after them, an empty line follows the last one.
    whole = blocks.groupBy("file").agg(F.sum("lines").alias("lines"), (F.sum("bytes") == F.max("size")).alias("ended")).filter("ended")
    last = whole.select("file", (F.col("lines") + 1).alias("line_no"), F.lit("").alias("value"))
    return numbered.unionByName(last).select(decoded_path("file").alias("ledger_file"), "line_no", "value")
