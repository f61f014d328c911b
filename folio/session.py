"""Session settings and the shared work folder.

``build_session`` gives the settings the jobs are written for: adaptive query
execution (runtime coalescing and skew-join splitting), UTC session time and
Arrow transfer for the few pandas steps.

Jobs that write intermediate tables or stream checkpoints put them under the
folder the cluster names as its checkpoint directory, which on a cluster is
shared storage every executor can reach.  ``work_folder`` reads that setting
from the session and never falls back to a machine-local folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

SESSION_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "folio", **conf: str) -> SparkSession:
    """Create or reuse a session with the defaults above, overridable by ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(SESSION_DEFAULTS)
    settings.update({k.replace("__", "."): v for k, v in conf.items()})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as the session names it.

    Looks at the SparkContext checkpoint directory first, then at the
    ``spark.checkpoint.dir`` setting.  Raises when neither is set, because a
    machine-local fallback would break as soon as a second executor is involved.
    """
    sc = spark.sparkContext
    folder = sc.getCheckpointDir()
    if not folder:
        folder = sc.getConf().get("spark.checkpoint.dir", None)
    if not folder:
        raise RuntimeError(
            "No checkpoint folder is set: start the session with spark.checkpoint.dir "
            "pointing at shared storage, or call sparkContext.setCheckpointDir(...)"
        )
    return folder.rstrip("/")


def work_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the checkpoint root for one run of job ``name``."""
    return f"{checkpoint_root(spark)}/folio/{name}-{uuid.uuid4().hex[:12]}"
