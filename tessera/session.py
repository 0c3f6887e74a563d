"""Session helpers: the shared scratch folder and recommended settings.

Intermediate results that cut lineage (``DataFrame.checkpoint``) and scratch
targets live under the folder the cluster names in ``spark.checkpoint.dir``,
which must be a shared file system path (HDFS, object store, NFS) so that any
executor can read what another wrote.  The library reads that setting from the
session and never invents a machine-local folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are designed for; a cluster profile usually sets them.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder named by the session, if any."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    return spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)


def require_checkpoint_dir(spark: SparkSession) -> str:
    d = checkpoint_dir(spark)
    if not d:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(d)
    return d


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once into the shared checkpoint folder; several branches can read it from there."""
    require_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """A new, unique folder name under the shared checkpoint folder (not created here)."""
    base = require_checkpoint_dir(spark).rstrip("/")
    return f"{base}/{prefix}-{uuid.uuid4().hex[:12]}"
