"""Session settings and the shared work folder.

Jobs that materialise intermediate state (targets, staged snapshots, stream
checkpoints) put it under the folder named by ``spark.checkpoint.dir``.  On a
cluster that setting names shared storage every executor can reach; the
library never falls back to a machine-local temporary folder on its own.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Recommended settings: runtime re-planning (AQE coalesces small shuffles and
# splits skewed join partitions) and a UTC session zone for displaying
# timestamps.  Results do not depend on the session zone: reporting periods
# are computed from epoch seconds.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def build_session(app_name: str = "ledgerline", master: str | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_folder(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Raises when the session names none: jobs must not guess a local path.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a shared folder for job state")
    return folder.rstrip("/")


def new_work_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder under the shared folder for one run."""
    return f"{shared_folder(spark)}/ledgerline/{purpose}-{uuid.uuid4().hex[:12]}"
