"""Per-circuit project counts kept up to date as project deliveries stream in.

Every micro-batch first merges the batch into the installed or planned
current-state table and then refreshes the stored counts from the new
current rows.  Counting from the current table (not from the batch) is what
moves a project from its old circuit to its new one and ignores late, older
rows.  The counts are a pre-aggregated table keyed by (kind, utility,
circuit), written as a snapshot per batch next to the project tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feederline.functions.columns import non_blank
from feederline.operators.upsert import KeyedSnapshotTable
from feederline.sources.storage import exists
from feederline.streaming.layout import StoreLayout
from feederline.streaming.projects import KINDS, silver_store

KIND_LABELS = {"install_der": "installed", "planned_der": "planned"}


def count_current(current: DataFrame, kind: str) -> DataFrame:
    """Current projects per circuit, circuit ids compared exactly."""
    return (current.filter(non_blank("circuit_id"))
            .groupBy(F.lit(KIND_LABELS[kind]).alias("kind"), "utility_id", "circuit_id")
            .agg(F.count(F.lit(1)).alias("projects")))


def counts_path(layout: StoreLayout, kind: str, version: int) -> str:
    return f"{layout.gold('circuit_der_counts')}/kind={kind}/v={version:012d}"


def refresh_counts(spark: SparkSession, layout: StoreLayout, kind: str, store: KeyedSnapshotTable,
                   version: int) -> None:
    """Write the counts of ``kind`` as of snapshot ``version`` (once per version)."""
    path = counts_path(layout, kind, version)
    if exists(spark, f"{path}/_SUCCESS"):
        return
    current = store.read(version)
    if current is not None:
        count_current(current, kind).write.mode("overwrite").parquet(path)


def read_counts(spark: SparkSession, layout: StoreLayout) -> DataFrame:
    """The newest stored counts of every kind."""
    parts = []
    for kind in KINDS:
        latest = silver_store(spark, layout, kind).latest_version()
        if latest is not None and exists(spark, f"{counts_path(layout, kind, latest)}/_SUCCESS"):
            parts.append(spark.read.parquet(counts_path(layout, kind, latest)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("kind", "utility_id", "circuit_id", "projects")
