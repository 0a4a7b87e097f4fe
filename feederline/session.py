"""Session settings the jobs are designed for.

``recommended_conf`` lists the settings that matter for these plans:
adaptive execution (runtime join strategy from measured sizes, skewed
partition splitting, partition coalescing), a UTC session zone for
printing and parsing instants, and Arrow batches for the one grouped
Python step.  ``build_session`` applies them on top of whatever the cluster
already sets; it never changes ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def recommended_conf(shuffle_partitions: int = 200) -> dict[str, str]:
    """Settings for the feederline jobs; size ``shuffle_partitions`` to the cluster."""
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
        "spark.sql.shuffle.partitions": str(shuffle_partitions),
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "10000",
        "spark.sql.files.maxPartitionBytes": "128m",
        "spark.ui.enabled": "false",
    }


def build_session(app_name: str = "feederline", master: str | None = None, shuffle_partitions: int = 200,
                  **overrides: str) -> SparkSession:
    """A session with the recommended settings, plus any ``overrides``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**recommended_conf(shuffle_partitions), **overrides}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
