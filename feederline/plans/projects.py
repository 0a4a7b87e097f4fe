"""Project datasets: installed and planned DER, conformed and current.

Each utility's project deliveries are conformed to one schema per kind,
flagged, and reduced to the current row per (project_id, utility_id).  The
newest row wins: greatest delivery date, then load timestamp, then the
remaining columns, so the outcome never depends on arrival order.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feederline.functions.columns import (
    audit_timestamp,
    non_blank,
    pack_technology_json,
    parse_iso_date_prefix,
    parse_us_date,
    parse_us_timestamp,
    sum_null_as_zero,
)
from feederline.operators.dedup import latest_per_key, newest_first, newest_loads
from feederline.operators.quality import flag_quality
from feederline.operators.unions import union_sources
from feederline.sources.feeds import read_feed

PROJECT_KEYS = ["project_id", "utility_id"]
SEQUENCE = ["ingestion_date", "ingestion_timestamp"]

INSTALLED_COLUMNS = [
    "project_id", "project_type", "nameplate_rating_mw", "circuit_id", "interconnection_cost",
    "cesir_estimate", "system_upgrade_estimate", "service_address", "is_hybrid",
    "technology_breakdown_json", "data_source", "utility_id", "ingestion_date",
    "silver_transformation_timestamp", "data_quality_flag",
]

PLANNED_COLUMNS = [
    "project_id", "project_type", "nameplate_rating_mw", "circuit_id", "project_status",
    "planned_installation_date", "completion_date", "is_hybrid", "technology_breakdown_json",
    "queue_position", "inverter_nameplate_rating_mw", "total_mw_for_substation", "status_rationale",
    "data_source", "utility_id", "ingestion_date", "silver_transformation_timestamp", "data_quality_flag",
]



def _null_str() -> Column:
    return F.lit(None).cast("string")


def _null_dbl() -> Column:
    return F.lit(None).cast("double")


def _rating_flag() -> Column:
    rating = F.col("nameplate_rating_mw")
    return flag_quality(rating.isNotNull() & (rating > F.lit(0.0)))


# Installed projects.

def conform_installed_u1(df: DataFrame) -> DataFrame:
    """Utility 1 installed rows in the installed schema (plus load stamp)."""
    return df.select(
        F.col("ProjectID").alias("project_id"),
        F.col("ProjectType").alias("project_type"),
        F.col("NamePlateRating").alias("nameplate_rating_mw"),
        F.col("ProjectCircuitID").alias("circuit_id"),
        sum_null_as_zero("TotalChargesCESIR", "TotalChargesConstruction").alias("interconnection_cost"),
        F.col("CESIR_EST").alias("cesir_estimate"),
        F.col("SystemUpgrade_EST").alias("system_upgrade_estimate"),
        _null_str().alias("service_address"),
        F.col("Hybrid").alias("is_hybrid"),
        pack_technology_json().alias("technology_breakdown_json"),
        F.lit("Utility 1").alias("data_source"),
        F.lit("1").alias("utility_id"),
        "ingestion_date", "ingestion_timestamp",
    )


def conform_installed_u2(df: DataFrame) -> DataFrame:
    """Utility 2 installed rows in the installed schema (plus load stamp)."""
    return df.select(
        F.col("DER_ID").alias("project_id"),
        F.col("DER_TYPE").alias("project_type"),
        F.col("DER_NAMEPLATE_RATING").alias("nameplate_rating_mw"),
        F.col("DER_INTERCONNECTION_LOCATION").alias("circuit_id"),
        F.col("INTERCONNECTION_COST").alias("interconnection_cost"),
        _null_dbl().alias("cesir_estimate"),
        _null_dbl().alias("system_upgrade_estimate"),
        F.col("SERVICE_STREET_ADDRESS").alias("service_address"),
        _null_str().alias("is_hybrid"),
        _null_str().alias("technology_breakdown_json"),
        F.lit("Utility 2").alias("data_source"),
        F.lit("2").alias("utility_id"),
        "ingestion_date", "ingestion_timestamp",
    )


def installed_rows(u1: DataFrame, u2: DataFrame, now: _dt.datetime | None = None) -> DataFrame:
    """Conformed, flagged installed rows of both utilities, every delivery.

    Rows with a NULL or space-only project id are dropped; ids are kept
    untrimmed.  ``ingestion_timestamp`` is carried for ordering.
    """
    rows = union_sources(conform_installed_u1(u1), conform_installed_u2(u2)).filter(non_blank("project_id"))
    return (rows.withColumn("silver_transformation_timestamp", audit_timestamp(now))
                .withColumn("data_quality_flag", _rating_flag())
                .select(*INSTALLED_COLUMNS, "ingestion_timestamp"))


# Planned projects.

def conform_planned_u1(df: DataFrame) -> DataFrame:
    """Utility 1 planned rows in the planned schema (plus load stamp)."""
    return df.select(
        F.col("ProjectID").alias("project_id"),
        F.col("ProjectType").alias("project_type"),
        F.col("NamePlateRating").alias("nameplate_rating_mw"),
        F.col("ProjectCircuitID").alias("circuit_id"),
        F.col("ProjectStatus").alias("project_status"),
        parse_iso_date_prefix("InServiceDate").alias("planned_installation_date"),
        F.col("CompletionDate").alias("completion_date"),
        F.col("Hybrid").alias("is_hybrid"),
        pack_technology_json().alias("technology_breakdown_json"),
        F.lit(None).cast("timestamp").alias("queue_position"),
        _null_dbl().alias("inverter_nameplate_rating_mw"),
        _null_dbl().alias("total_mw_for_substation"),
        _null_str().alias("status_rationale"),
        F.lit("Utility 1").alias("data_source"),
        F.lit("1").alias("utility_id"),
        "ingestion_date", "ingestion_timestamp",
    )


def conform_planned_u2(df: DataFrame) -> DataFrame:
    """Utility 2 interconnection-queue rows in the planned schema (plus load stamp)."""
    return df.select(
        F.col("INTERCONNECTION_QUEUE_REQUEST_ID").alias("project_id"),
        F.col("DER_TYPE").alias("project_type"),
        F.col("DER_NAMEPLATE_RATING").alias("nameplate_rating_mw"),
        F.col("DER_INTERCONNECTION_LOCATION").alias("circuit_id"),
        F.col("DER_STATUS").alias("project_status"),
        parse_us_date("PLANNED_INSTALLATION_DATE").alias("planned_installation_date"),
        _null_str().alias("completion_date"),
        _null_str().alias("is_hybrid"),
        _null_str().alias("technology_breakdown_json"),
        parse_us_timestamp("INTERCONNECTION_QUEUE_POSITION").alias("queue_position"),
        F.col("INVERTER_NAMEPLATE_RATING").alias("inverter_nameplate_rating_mw"),
        F.col("TOTAL_MW_FOR_SUBSTATION").alias("total_mw_for_substation"),
        F.col("DER_STATUS_RATIONALE").alias("status_rationale"),
        F.lit("Utility 2").alias("data_source"),
        F.lit("2").alias("utility_id"),
        "ingestion_date", "ingestion_timestamp",
    )


def planned_rows(u1: DataFrame, u2: DataFrame, now: _dt.datetime | None = None) -> DataFrame:
    """Conformed, flagged planned rows of both utilities, every delivery.

    No row is filtered here; rows with a NULL id are split off by
    ``split_rejects`` before the upsert.
    """
    rows = union_sources(conform_planned_u1(u1), conform_planned_u2(u2))
    return (rows.withColumn("silver_transformation_timestamp", audit_timestamp(now))
                .withColumn("data_quality_flag", _rating_flag())
                .select(*PLANNED_COLUMNS, "ingestion_timestamp"))


def split_rejects(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows that can be upserted, rows whose project id is NULL)."""
    return rows.filter(F.col("project_id").isNotNull()), rows.filter(F.col("project_id").isNull())


def current_projects(rows: DataFrame, keep_stamp: bool = False) -> DataFrame:
    """Newest row per (project_id, utility_id) of conformed project rows."""
    order = newest_first(rows, SEQUENCE, PROJECT_KEYS, exclude=["silver_transformation_timestamp"])
    out = latest_per_key(rows.filter(F.col("project_id").isNotNull()), PROJECT_KEYS, order)
    return out if keep_stamp else out.drop("ingestion_timestamp")


def silver_installed_df(u1: DataFrame, u2: DataFrame, now: _dt.datetime | None = None) -> DataFrame:
    """Current installed project per (project_id, utility_id)."""
    return current_projects(installed_rows(newest_loads(u1, ["ProjectID"], SEQUENCE),
                                           newest_loads(u2, ["DER_ID"], SEQUENCE), now))


def silver_planned_df(u1: DataFrame, u2: DataFrame, now: _dt.datetime | None = None) -> DataFrame:
    """Current planned project per (project_id, utility_id); NULL ids set aside."""
    return current_projects(planned_rows(newest_loads(u1, ["ProjectID"], SEQUENCE),
                                         newest_loads(u2, ["INTERCONNECTION_QUEUE_REQUEST_ID"], SEQUENCE), now))


def rejected_planned_df(u1: DataFrame, u2: DataFrame) -> DataFrame:
    """Planned feed rows that cannot be upserted because their id is NULL."""
    _, rejects = split_rejects(planned_rows(u1, u2))
    return rejects.select(
        "utility_id", "ingestion_timestamp", "ingestion_date", "circuit_id", "nameplate_rating_mw",
        F.lit("null_project_id").alias("reason"))


# Jobs over the feed tables under ``root``.

def silver_installed(spark: SparkSession, root: str) -> DataFrame:
    """Current installed projects of both utilities."""
    return silver_installed_df(read_feed(spark, root, "u1_installed_der"), read_feed(spark, root, "u2_installed_der"))


def silver_planned(spark: SparkSession, root: str) -> DataFrame:
    """Current planned projects of both utilities."""
    return silver_planned_df(read_feed(spark, root, "u1_planned_der"), read_feed(spark, root, "u2_planned_der"))


def rejected_planned_rows(spark: SparkSession, root: str) -> DataFrame:
    """Planned rows quarantined for a NULL project id."""
    return rejected_planned_df(read_feed(spark, root, "u1_planned_der"), read_feed(spark, root, "u2_planned_der"))
