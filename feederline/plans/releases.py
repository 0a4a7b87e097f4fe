"""What goes out with a release: nested circuit documents, and what the newest delivery changed."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField

from feederline.plans.circuits import current_circuits_df, silver_circuits_df
from feederline.plans.gold import gold_circuit_der_df, gold_circuit_df
from feederline.plans.layers import Layers
from feederline.plans.projects import silver_installed_df, silver_planned_df
from feederline.sources.feeds import FEEDS
from feederline.sources.storage import new_run_folder

CIRCUIT_FIELDS = ["utility_id", "circuit_id", "voltage_kv", "max_hosting_capacity_mw", "hca_refresh_date"]
PROJECT_FIELDS = ["project_id", "der_status", "der_category", "project_type", "nameplate_rating_mw",
                  "planned_installation_date"]

# Stamps of a load or a run; a mere redelivery moves them.
STAMP_COLUMNS = ("ingestion_date", "last_refreshed", "gold_transformation_timestamp")


def circuit_documents_df(circuits: DataFrame, projects: DataFrame) -> DataFrame:
    """Each published circuit with the list of its published projects, in order of their ids.

    Circuit ids match exactly; a circuit without projects has an empty list.
    """
    lists = projects.groupBy("utility_id", "circuit_id").agg(
        F.array_sort(F.collect_list(F.struct(*PROJECT_FIELDS))).alias("projects"))
    out = circuits.select(*CIRCUIT_FIELDS).join(lists, ["utility_id", "circuit_id"], "left")
    return out.withColumn("projects", F.coalesce("projects", F.array().cast(lists.schema["projects"].dataType)))


def circuit_documents(spark: SparkSession, root: str) -> DataFrame:
    """Write one JSON document per circuit, a line each, and return them as read back."""
    layers = Layers(spark, root)
    documents = circuit_documents_df(layers.gold_circuit, layers.gold_circuit_der)
    path = new_run_folder(spark, "circuit-documents")
    documents.write.json(path)
    return spark.read.schema(documents.schema).json(path)


def _differs(field: StructField) -> Column:
    old, new = F.col(f"old.{field.name}"), F.col(f"new.{field.name}")
    same = old.eqNullSafe(new)
    if isinstance(field.dataType, DoubleType):
        same |= F.coalesce(F.abs(old - new) < 1e-9 * F.greatest(F.abs(old), F.abs(new)), F.lit(False))
    return ~same


def table_changes(old: DataFrame, new: DataFrame, entity: str, id_column: str) -> DataFrame:
    """Rows of ``new`` that ``old`` lacks or has with other values, and the columns that differ.

    NULL equals NULL and NaN equals NaN; doubles may differ by their rounding.
    """
    keys = ["utility_id", id_column]
    fields = [f for f in new.schema.fields if f.name not in (*keys, *STAMP_COLUMNS)]
    pairs = new.alias("new").join(old.withColumn("_known", F.lit(True)).alias("old"), keys, "left")
    columns = F.array_compact(F.array(*[F.when(_differs(f), F.lit(f.name)) for f in fields]))
    known = F.col("_known").isNotNull()
    return (pairs.select(F.lit(entity).alias("entity"), "utility_id", F.col(id_column).alias("id"),
                         F.when(known, "changed").otherwise("added").alias("change"),
                         F.when(known, columns).alias("changed_columns"))
            .filter((F.col("change") == "added") | (F.size("changed_columns") > 0)))


def published_as_of(layers: Layers, day: _dt.date | None) -> tuple[DataFrame, DataFrame]:
    """The circuit and project tables after the refresh of ``day``; both empty for None."""

    def upto(name: str) -> DataFrame:
        return layers.feed(name).filter(F.col("ingestion_date") <= F.lit(day).cast("date"))

    installed = silver_installed_df(upto("u1_installed_der"), upto("u2_installed_der"))
    planned = silver_planned_df(upto("u1_planned_der"), upto("u2_planned_der"))
    circuits = current_circuits_df(silver_circuits_df(upto("u1_circuit_segments"), upto("u2_circuits"), per_date=True))
    return gold_circuit_df(circuits, installed, planned), gold_circuit_der_df(installed, planned)


def release_changes(spark: SparkSession, root: str, new_date: _dt.date | None = None,
                    old_date: _dt.date | None = None) -> DataFrame:
    """What changed in the published tables from the refresh of ``old_date`` to that of ``new_date``.

    By default these are the two latest delivery dates of all feeds; with
    only one, everything is new.
    """
    layers = Layers(spark, root)
    if new_date is None or old_date is None:
        days = None
        for name in FEEDS:
            part = layers.feed(name).select("ingestion_date").distinct()
            days = part if days is None else days.union(part)
        latest = [r[0] for r in days.distinct().orderBy(F.desc("ingestion_date")).limit(2).collect()] + [None, None]
        new_date, old_date = new_date or latest[0], old_date or latest[1]
    (old_circuits, old_projects), (circuits, projects) = (published_as_of(layers, d) for d in (old_date, new_date))
    return table_changes(old_circuits, circuits, "circuit", "circuit_id").unionByName(
        table_changes(old_projects, projects, "project", "project_id"))
