"""Session set-up and the shared work folder.

Every job runs in UTC with ANSI arithmetic and adaptive query execution on.
Jobs that cut lineage or write side tables do so below the cluster's shared
checkpoint folder (``spark.checkpoint.dir``). Only a local session without
that setting gets a private folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

SESSION_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Rankings checkpoint their partition tags; remove those files once the
    # DataFrame that used them is gone.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str | None = None, app: str = "kontor",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the settings the jobs rely on.

    ``master`` is only set when given, so that ``spark-submit`` decides on a
    cluster. ``conf`` adds or overrides settings.
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_sql_conf(spark)
    return spark


def apply_sql_conf(spark: SparkSession) -> None:
    """Pin the SQL settings that change results (time zone, ANSI mode)."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.ansi.enabled", "true")


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Reads ``spark.checkpoint.dir`` from the session. When it is unset and the
    session is local (tests, a laptop), a private folder is made and set;
    on a cluster an unset folder is an error, since a machine-local folder
    would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = spark.conf.get("kontor.work.dir", None)
    if not root:
        if not _is_local(spark):
            raise RuntimeError(
                "spark.checkpoint.dir must name a shared folder on a cluster")
        root = tempfile.mkdtemp(prefix="kontor-work-")
        spark.conf.set("kontor.work.dir", root)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(os.path.join(root, "checkpoints"))
    return root


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder below the shared root for one job run."""
    return os.path.join(checkpoint_root(spark), "kontor", name,
                        uuid.uuid4().hex)
