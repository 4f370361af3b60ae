"""Session settings the jobs rely on."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

SETTINGS = {
    # All timestamps in the load-test tables are UTC; minute buckets and
    # dates must not move with the host's zone.
    "spark.sql.session.timeZone": "UTC",
    # An object that repeats a key is still an object; the last value counts.
    "spark.sql.variant.allowDuplicateKeys": "true",
}


def pin_settings(spark: SparkSession) -> SparkSession:
    """Set what the jobs rely on in the session: UTC and lenient JSON keys (idempotent)."""
    for key, value in SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs that cut lineage or keep streaming state write below it. On a
    cluster it must be set by whoever runs the job (a shared file system
    path). Only a local-mode session without one gets a fresh temporary
    folder, as in tests.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a shared folder "
                "before running jobs that keep state or cut lineage")
        root = tempfile.mkdtemp(prefix="sweepstats-ckpt-")
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext.getCheckpointDir()
    return str(root).rstrip("/")

