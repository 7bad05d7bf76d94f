"""Session settings and shared working folders.

Jobs that write (warehouses, landing files, stream checkpoints) need a folder
that every executor can reach. On a cluster that is the shared folder named by
``spark.checkpoint.dir``; a job never falls back to a machine-local folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are written for: AQE re-plans joins and partition counts at
# run time, splits skewed join partitions (one product holds a tenth of the
# feed), and timestamps are read and written in UTC.
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "static",
}


# Settings read when the session starts: remove checkpoint files of loads once
# their DataFrames are gone.
STARTUP_CONF: dict[str, str] = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply :data:`RECOMMENDED_CONF` to an existing session."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder, from ``spark.checkpoint.dir``."""
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: name a folder every executor can reach"
        )
    return base.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/retailstar/{purpose}-{uuid.uuid4().hex[:12]}"


def spread(df: DataFrame) -> DataFrame:
    """Spread a small input over all cores; a larger one is returned untouched.

    A feed with many file splits already runs in parallel and gains nothing
    from a shuffle, nor does one that occupies most cores. One with at most half
    as many partitions as the default parallelism (a single small file, one
    micro-batch) is redistributed round-robin, so
    the enrichment and the staging write do not run in a single task and no
    hot key decides where rows go.
    """
    n = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(n) if 2 * df.rdd.getNumPartitions() <= n else df
