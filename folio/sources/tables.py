"""Readers for the service's raw tables stored as Parquet.

Each table is one Parquet dataset named after the table inside a folder:
``scan_files``, ``result_files``, ``ledger_lines``, ``submission_replies``,
``status_polls`` and ``upload_locations``.  The readers only name the table;
column pruning and filter pushdown are left to Catalyst, so a job that needs
the paths of ``scan_files`` never reads its ``content``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RAW_TABLES = (
    "scan_files",
    "result_files",
    "ledger_lines",
    "submission_replies",
    "status_polls",
    "upload_locations",
    "stored_results",
)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One raw table of ``folder`` as a DataFrame."""
    return spark.read.parquet(table_path(folder, name))


class Tables:
    """Lazy access to the raw tables of one folder: ``Tables(spark, folder).status_polls``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name in RAW_TABLES:
            return read_table(self.spark, self.folder, name)
        raise AttributeError(name)

    def path(self, name: str) -> str:
        return table_path(self.folder, name)


# Files taken per micro-batch: an initial run over a large backlog proceeds in
# bounded batches instead of one batch holding everything.
MAX_FILES_PER_TRIGGER = 1000


def read_table_stream(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int = MAX_FILES_PER_TRIGGER) -> DataFrame:
    """One raw table of ``folder`` as a stream of arriving files.

    The file stream source needs a folder or a glob; the bracket glob matches
    the table's own file or folder name exactly and nothing beside it.  The
    schema is taken from the table as it stands, since streams do not infer it.
    """
    schema = read_table(spark, folder, name).schema
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(f"{folder.rstrip('/')}/{name}[.]parquet")
    )
