"""Published (gold) tables: circuits with project counts, and categorized projects."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feederline.functions.columns import audit_timestamp, der_category, non_blank
from feederline.operators.dedup import descending, latest_per_key
from feederline.operators.unions import union_tagged
from feederline.plans.circuits import current_circuits_df, silver_circuits_df
from feederline.plans.projects import silver_installed_df, silver_planned_df
from feederline.sources.feeds import read_feed

GOLD_CIRCUIT_COLUMNS = [
    "utility_id", "circuit_id", "voltage_kv", "max_hosting_capacity_mw", "min_hosting_capacity_mw",
    "hca_refresh_date", "circuit_data_source", "shape_length", "num_segments", "data_quality_flag",
    "ingestion_date", "installed_der_count", "planned_der_count", "last_refreshed",
]

GOLD_CIRCUIT_DER_COLUMNS = [
    "project_id", "project_type", "nameplate_rating_mw", "circuit_id", "utility_id", "data_source",
    "ingestion_date", "interconnection_cost", "cesir_estimate", "system_upgrade_estimate", "service_address",
    "technology_breakdown_json", "data_quality_flag", "project_status", "planned_installation_date",
    "completion_date", "queue_position", "inverter_nameplate_rating_mw", "total_mw_for_substation",
    "status_rationale", "der_status", "gold_transformation_timestamp", "der_category", "total_capacity_mw",
]

CIRCUIT_KEYS = ["utility_id", "circuit_id"]


def count_children(projects: DataFrame, name: str, keys=CIRCUIT_KEYS) -> DataFrame:
    """Projects per (utility, circuit), circuit ids compared exactly.

    Rows whose circuit id is NULL or only spaces are not counted.  The
    count is pre-aggregated (map-side partial aggregation) before any join,
    so the join sees one row per circuit however many projects it has.
    """
    return (projects.filter(non_blank("circuit_id"))
                    .groupBy(*keys).agg(F.count(F.lit(1)).alias(name)))


def attach_counts(parent: DataFrame, counts: list[DataFrame], keys=CIRCUIT_KEYS) -> DataFrame:
    """Left-join pre-aggregated counts onto ``parent``; no match gives NULL.

    No broadcast is forced: the count tables grow with the number of
    circuits, so the join strategy is left to the planner and adaptive
    execution, which broadcasts only when the measured size is small.
    """
    out = parent
    for c in counts:
        out = out.join(c, list(keys), "left")
    return out


def gold_circuit_df(current: DataFrame, installed: DataFrame, planned: DataFrame,
                    now: _dt.datetime | None = None) -> DataFrame:
    """Every current circuit with its installed and planned project counts."""
    return gold_circuit_from_counts(current, count_children(installed, "installed_der_count"),
                                    count_children(planned, "planned_der_count"), now)


def gold_circuit_from_counts(current: DataFrame, installed_counts: DataFrame, planned_counts: DataFrame,
                             now: _dt.datetime | None = None) -> DataFrame:
    """Every current circuit with pre-aggregated project counts attached."""
    out = attach_counts(current.withColumnRenamed("data_source", "circuit_data_source"),
                        [installed_counts, planned_counts])
    return (out.withColumn("installed_der_count", F.col("installed_der_count").cast("int"))
               .withColumn("planned_der_count", F.col("planned_der_count").cast("int"))
               .withColumn("last_refreshed", audit_timestamp(now))
               .select(*GOLD_CIRCUIT_COLUMNS))


def gold_circuit_der_df(installed: DataFrame, planned: DataFrame, now: _dt.datetime | None = None,
                        changed: DataFrame | None = None) -> DataFrame:
    """One categorized row per project, installed and planned combined.

    The later delivery date wins; on equal dates the installed row does.
    With ``changed``, which has no key twice, only its projects are returned.
    """
    both = union_tagged({"INSTALLED": installed.drop("is_hybrid", "silver_transformation_timestamp"),
                         "PLANNED": planned.drop("is_hybrid", "silver_transformation_timestamp")},
                        "der_status")
    if changed is not None:
        # An inner join stays above the union, so one shuffle by key serves it and the choice of the latest row.
        # Hashing the keys spares it a sort of the whole rows.
        both = both.join(changed.hint("shuffle_hash"), ["project_id", "utility_id"])
    order = descending(["ingestion_date"]) + [F.col("der_status").asc()]
    latest = latest_per_key(both, ["project_id", "utility_id"], order)
    return (latest.withColumn("gold_transformation_timestamp", audit_timestamp(now))
                  .withColumn("der_category", der_category("der_status", "project_status"))
                  .withColumn("total_capacity_mw", F.col("nameplate_rating_mw"))
                  .select(*GOLD_CIRCUIT_DER_COLUMNS))


# Jobs over the feed tables under ``root``.

def installed_and_planned(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Current installed and planned projects."""
    installed = silver_installed_df(read_feed(spark, root, "u1_installed_der"),
                                    read_feed(spark, root, "u2_installed_der"))
    planned = silver_planned_df(read_feed(spark, root, "u1_planned_der"), read_feed(spark, root, "u2_planned_der"))
    return installed, planned


def current_circuits_of(spark: SparkSession, root: str) -> DataFrame:
    """Current circuits of both utilities."""
    return current_circuits_df(silver_circuits_df(read_feed(spark, root, "u1_circuit_segments"),
                                                  read_feed(spark, root, "u2_circuits")))


def gold_circuit(spark: SparkSession, root: str) -> DataFrame:
    """Current circuits with hosting capacity and attached project counts."""
    installed, planned = installed_and_planned(spark, root)
    return gold_circuit_df(current_circuits_of(spark, root), installed, planned)


def gold_circuit_der(spark: SparkSession, root: str) -> DataFrame:
    """Categorized current projects, installed and planned combined."""
    installed, planned = installed_and_planned(spark, root)
    return gold_circuit_der_df(installed, planned)
