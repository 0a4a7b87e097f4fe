"""Taking back a delivery that should not have been loaded.

Bronze files hold the rows of one delivery date each and are never
rewritten.  A retraction lists the files of its date; readers of bronze
leave them out, and their rows stay available.  Circuits and projects whose
current row came from the delivery are then put back to their previous
version, in the current tables and in the published ones.  All others
already have a row of another date and stay as they are.

The same rows loaded again come in new files, so they count again.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feederline.operators.dedup import descending, latest_per_key
from feederline.operators.upsert import KeyedSnapshotTable
from feederline.plans.gold import GOLD_CIRCUIT_COLUMNS, gold_circuit_der_df
from feederline.plans.projects import PROJECT_KEYS, split_rejects
from feederline.sources.feeds import FEEDS, Feed, feed_path
from feederline.sources.storage import new_run_folder
from feederline.streaming.ingest import bronze_with_files, read_bronze
from feederline.streaming.layout import StoreLayout
from feederline.streaming.projects import KINDS, gold_der_store, silver_projects, silver_store
from feederline.streaming.refresh import CIRCUIT_KEYS, current_circuit_store, refresh_gold_circuit, run_refresh


def circuit_versions(spark: SparkSession, layout: StoreLayout, feed: Feed) -> DataFrame:
    """A utility's circuit rows of every delivery date, as the refresh stored them, invalid ones too.

    Of a (circuit, date) stored more than once the last row counts.  On
    dates with retracted deliveries, only circuits delivered again have one.
    """
    key = ["circuit_id", "ingestion_date"]
    schema = current_circuit_store(spark, layout, "circuits_current", with_load_timestamp=True).read().schema
    stored = (spark.read.schema(schema.add("v", "long")).parquet(layout.silver("circuits"))
              .filter(F.col("utility_id") == feed.utility_id))
    taken = F.col("ingestion_date").isin([r[0] for r in read_bronze(spark, layout, feed.name, retracted=True).select(
        "ingestion_date").distinct().collect()])
    again = read_bronze(spark, layout, feed.name).filter(taken).select(F.trim(feed.id_column).alias(key[0]), key[1]).distinct()
    rows = stored.filter(~taken).unionByName(stored.filter(taken).join(again, key, "left_semi"))
    return latest_per_key(rows, key, descending(["v"])).drop("v")


def retract(spark: SparkSession, layout: StoreLayout, utility_id: str, day: _dt.date,
            now: _dt.datetime | None = None) -> KeyedSnapshotTable:
    """Take back all rows that a utility delivered on ``day``; returns the published circuits.

    Call it between runs of ``run_refresh``.  A date without deliveries
    changes no row, and neither does a second call, which may finish what a
    failed one began.
    """
    feeds = {f.data_type: f for f in FEEDS.values() if f.utility_id == utility_id}
    on_day = F.col("ingestion_date") == F.lit(day)
    for feed in feeds.values():
        (bronze_with_files(spark, layout, feed.name).filter(on_day).select("bronze_file").distinct()
         .write.mode("append").parquet(layout.retracted(feed.name)))

    def from_delivery(table: DataFrame, keys: list[str]) -> DataFrame:
        return table.filter(on_day & (F.col("utility_id") == utility_id)).select(*keys)

    def others(feed: Feed, ids: DataFrame) -> DataFrame:
        rows = read_bronze(spark, layout, feed.name)
        if feed.utility_id != utility_id:
            return rows.limit(0)
        return rows.withColumn("project_id", F.col(feed.id_column)).join(ids, "project_id", "left_semi").drop("project_id")

    current = current_circuit_store(spark, layout, "circuits_current", with_load_timestamp=True)
    circuits = from_delivery(current.read(), CIRCUIT_KEYS)
    valid = (circuit_versions(spark, layout, feeds["circuits"]).join(circuits, CIRCUIT_KEYS, "left_semi")
             .filter(F.col("data_quality_flag") == "VALID"))
    current.replace(circuits, latest_per_key(valid, CIRCUIT_KEYS, current.order).select(*current.read().columns))

    for kind, (u1, u2, conform, _) in KINDS.items():
        ids = from_delivery(silver_projects(spark, layout, kind), PROJECT_KEYS)
        accepted, _ = split_rejects(conform(*[others(FEEDS[name], ids) for name in (u1, u2)], now))
        store = silver_store(spark, layout, kind)
        store.replace(ids, latest_per_key(accepted, PROJECT_KEYS, store.order))
    published = gold_der_store(spark, layout)
    changed = from_delivery(published.read(), PROJECT_KEYS)
    silver = [silver_projects(spark, layout, kind).join(changed, PROJECT_KEYS, "left_semi") for kind in KINDS]
    published.replace(changed, gold_circuit_der_df(*silver, now))
    return refresh_gold_circuit(spark, layout, now)


def retract_delivery(spark: SparkSession, root: str, utility_id: str = "1",
                     delivery_date: _dt.date = _dt.date(2026, 6, 1)) -> DataFrame:
    """Published circuits after a refresh over all feeds and the retraction of one delivery."""
    layout = StoreLayout(new_run_folder(spark, "retract-delivery"))
    run_refresh(spark, {name: feed_path(root, name) for name in FEEDS}, layout)
    return retract(spark, layout, utility_id, delivery_date).read().select(*GOLD_CIRCUIT_COLUMNS)
