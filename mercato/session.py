"""Session construction and the shared working folder.

Jobs that write intermediate or final tables put them under the folder the
cluster names in ``spark.checkpoint.dir``; that folder is shared by all
executors, so a lost executor never takes written data with it.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def build_session(master: str | None = None, app_name: str = "mercato", conf: dict | None = None):
    """Create (or reuse) a session with the settings the jobs are tuned for."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    A session that runs in one local process gets a scratch folder where it
    has none.  On a cluster that raises, since a machine-local folder would
    not survive the loss of an executor.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root and re.match(r"local(\[[^,]*\])?$", spark.sparkContext.master):
        root = tempfile.mkdtemp(prefix="mercato-")
        spark.sparkContext.setCheckpointDir(root)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by the cluster"
        )
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder for one run of a job under the shared root."""
    return f"{shared_root(spark)}/mercato/{name}/run-{uuid.uuid4().hex[:12]}"


def checkpointed(df):
    """Write ``df`` to the shared checkpoint folder now and return a DataFrame reading it back.

    Cuts the lineage of a result that is read more than once, so it is
    neither recomputed nor lost with an executor.
    """
    spark = df.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_root(spark))
    return df.checkpoint(eager=True)
