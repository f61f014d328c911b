"""Running a user-supplied extraction model over the corpus on the executors.

The model is a plain Python callable ``extractor(content: bytes, request: dict)
-> dict`` returning the ``response`` part of a result envelope
(``processedDocument`` and ``result`` with ``METADATA`` and ``RESULT``).  It
runs inside ``mapInPandas``, one Arrow batch of documents at a time, so the
number of partitions bounds how many documents are processed at once.

Job ids are a SHA-256 of path, MD5 and run id, computed in Spark before the
model runs, so a retried task produces the same ids.

``answer_all`` stores the answers.  Each task's answers count as soon as it ends, so a
run that stops loses only those of unfinished tasks, and the next one goes on from there.
"""

from __future__ import annotations

import json
import re
import sys
import uuid
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.operators.intake import build_requests
from folio.operators.partitioning import spread
from folio.sinks.versions import read_or_none
from folio.sources.contents import with_contents


# Functions of this module run inside Python workers.  Sending them by value
# means executors need pandas and pyarrow, not an installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


RESPONSE_SCHEMA = "job_id string, path string, http_status int, body string"

Extractor = Callable[[bytes, dict], dict]

_PAGE_MARK = re.compile(rb"/Type\s*/Page(?!s)")


def page_count_extractor(content: bytes, request: dict) -> dict:
    """A minimal model: counts PDF page objects and predicts no fields.

    Useful to exercise the extraction path and the page audits without a
    trained model; non-PDF input counts as one page.
    """
    document = request.get("request", {}).get("document", {})
    pages = len(_PAGE_MARK.findall(content)) if document.get("mimeType") == "pdf" else 1
    return {
        "processedDocument": {"name": document.get("name")},
        "result": {"METADATA": {"pagesProcessed": max(pages, 1)}, "RESULT": []},
    }


def _apply(extractor: Extractor) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for job_id, path, content, request_json in zip(batch["job_id"], batch["path"], batch["content"], batch["request_json"]):
                try:
                    response = extractor(bytes(content), json.loads(request_json))
                    body = {"id": job_id, "state": "completed", "response": response}
                    out.append((job_id, path, 200, json.dumps(body)))
                except Exception as exc:
                    body = {"id": job_id, "state": "error", "error": f"{type(exc).__name__}: {exc}"}
                    out.append((job_id, path, 500, json.dumps(body)))
            yield pd.DataFrame(out, columns=["job_id", "path", "http_status", "body"])

    return run


def run_extraction(requests: DataFrame, extractor: Extractor, run_id: str, partitions: int | None = None) -> DataFrame:
    """One response per planned document: the model's envelope, or an error row.

    ``requests`` holds ``path``, ``md5``, ``request_json`` and ``content``, as
    ``build_requests`` gives them when told to carry the content.
    Columns: job_id, path, http_status, body.
    """
    work = requests.select(
        F.sha2(F.concat_ws("|", "path", "md5", F.lit(run_id)), 256).alias("job_id"), "path", "content", "request_json"
    )
    if partitions:
        work = work.repartition(partitions, "job_id")
    return work.mapInPandas(_apply(extractor), RESPONSE_SCHEMA)


def stored_answers(spark: SparkSession, out: str) -> DataFrame | None:
    """Answers that the runs under ``out`` have stored, one per document; None before the first."""
    return read_or_none(spark, f"{out}/answers")


def answer_all(plan: DataFrame, documents: DataFrame, extractor: Extractor, out: str, **request_options) -> DataFrame:
    """Have the model answer every planned document that has no answer under ``out`` yet.

    ``plan`` is a ``submission_plan`` and ``documents`` the listing it was made from.  Run
    it again with the same ``out`` after a stop: documents answered before, also with
    an error, are neither read nor given to the model again.  To ask anew, use another
    ``out``.  Columns: job_id, path, http_status, body, run; ``run`` counts from 1.
    """
    spark = plan.sparkSession
    before = stored_answers(spark, out)
    run = 1 if before is None else 1 + (before.agg(F.max("run")).first()[0] or 0)
    todo = f"{out}/todo/{uuid.uuid4().hex}"
    (plan if before is None else plan.join(before.select("path"), "path", "left_anti")).write.parquet(todo)
    # Stored first: Spark then knows how small the plan is, and sends it to the bytes rather than the other way round.
    chosen = with_contents(spread(spark.read.parquet(todo)), documents)
    answered = run_extraction(build_requests(chosen, carry=("content",), **request_options), extractor, run_id=out.rstrip("/").rsplit("/", 1)[-1])
    (
        answered.withColumn("run", F.lit(run))
        .write.mode("append")
        # The second version of the commit algorithm publishes files task by task.
        .option("mapreduce.fileoutputcommitter.algorithm.version", "2")
        .parquet(f"{out}/answers")
    )
    return stored_answers(spark, out)
