"""Session helpers: building a session and finding the shared working folder.

Jobs that cut lineage or stage outputs write under the folder the cluster
names in ``spark.checkpoint.dir``, which must be shared storage visible to
every executor.  Only on a local master, where no such setting exists, is a
private temporary folder created and registered instead.
"""

from __future__ import annotations

import tempfile
import time
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", app: str = "wxlayers", conf: dict | None = None) -> SparkSession:
    """Create or reuse a session with adaptive execution on and the web UI off."""
    builder = SparkSession.builder.master(master).appName(app)
    for k, v in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session, as a URI.

    Reads ``spark.checkpoint.dir``.  When it is unset and the master is local,
    a fresh temporary folder is registered; on a cluster an unset value is an
    error, because a machine-local folder is not visible to other executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")
        configured = tempfile.mkdtemp(prefix="wxlayers-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir().rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the shared folder for one run of a job."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{shared_dir(spark)}/runs/{name}-{stamp}-{uuid.uuid4().hex[:8]}"
