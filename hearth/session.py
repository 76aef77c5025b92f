"""Where jobs keep their outputs and checkpoints.

Outputs go below a shared folder the cluster names in ``spark.checkpoint.dir``
so that every executor, and a restarted driver, can read them.  Each run of a
writing job uses a folder of its own, so an interrupted run never mixes with
a finished one and nothing earlier is removed.
"""

from __future__ import annotations

import hashlib
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

WORK_SUBFOLDER = "hearth"


def shared_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, plus this library's subfolder."""
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a folder every executor can reach"
        )
    return f"{base.rstrip('/')}/{WORK_SUBFOLDER}"


def new_run_id() -> str:
    """A sortable, unique name for one run of a job."""
    return time.strftime("%Y%m%dT%H%M%S", time.gmtime()) + "-" + uuid.uuid4().hex[:10]


def stable_key(*parts: str) -> str:
    """A short name derived from its inputs, for folders reused across restarts."""
    return hashlib.sha1("\x1f".join(parts).encode("utf-8")).hexdigest()[:16]


def saved(df: DataFrame) -> DataFrame:
    """The same rows, written once to the shared folder and read back, for results used several times."""
    folder = f"{shared_root(df.sparkSession)}/steps/{new_run_id()}"
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
