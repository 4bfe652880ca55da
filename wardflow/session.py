"""Session helpers: building a session and locating the shared work folder."""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app: str = "wardflow", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the settings the library relies on.

    On a cluster, `master` stays None and the launcher decides.
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    A session that runs on this machine alone gets a temporary one where none
    is named.

    Jobs that save intermediate or final tables write below it, so lost
    executors never take written data with them.
    """
    found = spark.sparkContext.getCheckpointDir()
    if not found:
        found = spark.conf.get("spark.checkpoint.dir", None)
        if found:
            spark.sparkContext.setCheckpointDir(found)
            found = spark.sparkContext.getCheckpointDir()
    if not found and re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="wardflow-"))
        found = spark.sparkContext.getCheckpointDir()
    if not found:
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    return found


def saved(df: DataFrame) -> DataFrame:
    """The same rows, written once below the checkpoint root, without the plan that made them.

    Steps that build on a long plan many times spend their time on planning it
    again and on sending it to the executors.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def work_dir(spark: SparkSession, name: str, fresh: bool = True) -> str:
    """A folder for one job's outputs on the storage of the checkpoints.

    With `fresh`, each call gets its own sub-folder, so runs never clash.
    Otherwise every application that names the same checkpoint folder finds the
    same one. Spark gives each application a folder of its own in there, so
    lasting outputs lie beside those.
    """
    own = checkpoint_root(spark)
    base = spark.conf.get("wardflow.work.dir", None)
    if fresh:
        return os.path.join(base or os.path.join(own, "wardflow"), name, uuid.uuid4().hex)
    return os.path.join(base or os.path.join(os.path.dirname(own), "wardflow"), name)
