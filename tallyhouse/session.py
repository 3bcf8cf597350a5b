"""Session settings and the shared work folder.

Jobs that publish tables or cut lineage write under the folder the cluster
names in ``spark.checkpoint.dir``; it must be a shared file system (HDFS,
object store) visible to every executor. Each job run takes a fresh
sub-folder, so two runs never see each other's files.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

#: Settings every job assumes. Times are compared as UTC instants, so the
#: session time zone only affects display; it is pinned for stable output.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
}


def build_session(app_name: str = "tallyhouse", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs rely on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder: ``spark.checkpoint.dir``, else the context's checkpoint dir."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder (HDFS or object store) "
            "when the session is created"
        )
    return root.rstrip("/")


def workspace(spark: SparkSession, label: str) -> str:
    """A new, unused folder under the shared checkpoint folder for one job run."""
    return f"{shared_root(spark)}/tallyhouse/{label}-{uuid.uuid4().hex[:12]}"


def written(rows: DataFrame, label: str) -> DataFrame:
    """The same rows from a fresh table under the shared folder: read often, computed once."""
    path = workspace(rows.sparkSession, label)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
