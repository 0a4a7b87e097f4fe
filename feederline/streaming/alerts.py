"""Alerts on sharp drops of a circuit's hosting capacity, raised as deliveries arrive.

Spark's streaming state holds the capacities delivered for each circuit, distinct ones only: a handful per
delivery, however many segments a circuit has.  Every delivery re-judges its circuits from that state.  Late
deliveries and reloads thus correct earlier alerts, and the alert table always is what a batch job over
all deliveries would give.  New alerts also go to a log, each once, for whoever notifies people.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feederline.functions.columns import is_valid_number
from feederline.operators.upsert import KeyedSnapshotTable
from feederline.plans.circuits import conform_feeders, segment_circuit_ids
from feederline.sources.feeds import CIRCUIT_FEEDS, FEEDS, feed_path, stream_parquet
from feederline.sources.storage import new_run_folder
from feederline.streaming.layout import StoreLayout

KEY = ["circuit_id", "utility_id"]
ALERT_SCHEMA = ("circuit_id string, utility_id string, ingestion_date date, previous_mw double, "
                "max_hosting_capacity_mw double, drop_ratio double")


def delivered_capacities(feeds: dict[str, DataFrame]) -> DataFrame:
    """Capacities by circuit; the greatest ``delivered`` of a date is the one that counts.

    For utility 1 that is the greatest capacity of any segment, for utility 2 that of the newest row.
    """
    segments = segment_circuit_ids(feeds["u1_circuit_segments"]).select(
        "circuit_id", F.lit("1").alias("utility_id"), F.struct(
            "ingestion_date", F.lit(None).cast("timestamp").alias("loaded"), F.lit(None).cast("double").alias("kv"),
            F.col("NYHCPV_csv_FMAXHC").alias("mw")).alias("delivered"))
    feeders = conform_feeders(feeds["u2_circuits"]).select(*KEY, F.struct(
        "ingestion_date", F.col("ingestion_timestamp").alias("loaded"), F.col("voltage_kv").alias("kv"),
        F.col("max_hosting_capacity_mw").alias("mw")).alias("delivered"))
    return segments.unionByName(feeders)


def _alerts(deliveries: Column, threshold: float) -> Column:
    """Alerts among one circuit's deliveries, given in date order, one per date."""
    def compared(now: Column, place: Column) -> Column:
        before = F.when(place > 0, F.get(deliveries, place - 1).getField("mw"))
        return F.struct(now["ingestion_date"].alias("ingestion_date"), before.alias("previous_mw"),
                        now["mw"].alias("max_hosting_capacity_mw"),
                        F.when(before > 0, (before - now["mw"]) / before).alias("drop_ratio"))

    return F.filter(F.transform(deliveries, compared),
                    lambda a: is_valid_number(a["drop_ratio"]) & (a["drop_ratio"] >= threshold))


def circuit_alerts(capacities: DataFrame, threshold: float = 0.25) -> DataFrame:
    """Per circuit, the array of its alerts: deliveries with at least ``threshold`` less than the one before."""
    ordered = capacities.groupBy(*KEY).agg(F.array_sort(F.collect_set("delivered")).alias("all"))
    last_of_date = ordered.withColumn("deliveries", F.filter("all", lambda now, place: ~F.coalesce(
        F.get("all", place + 1).getField("ingestion_date") == now["ingestion_date"], F.lit(False))))
    return last_of_date.select(*KEY, _alerts(F.col("deliveries"), threshold).alias("alerts"))


def run_capacity_alerts(spark: SparkSession, sources: dict[str, str], layout: StoreLayout, threshold: float = 0.25,
                        max_files_per_trigger: int | None = None) -> KeyedSnapshotTable:
    """Judge all new circuit deliveries under ``sources`` (feed name -> folder); returns the alert table.

    Each batch makes one version of the table.  A batch repeated after a failure finds its version complete and
    raises nothing again.
    """
    feeds = {name: stream_parquet(spark, sources[name], FEEDS[name].schema, max_files_per_trigger)
             for name in CIRCUIT_FEEDS}
    table = KeyedSnapshotTable(spark, layout.gold("capacity_alerts"), KEY, [])

    def store(batch: DataFrame, number: int) -> None:
        if table.has_version(number):
            return
        path = f"{layout.changes('capacity_alerts')}/batch={number}"
        batch.write.mode("overwrite").parquet(path)
        judged = spark.read.parquet(path)
        alerts, known = judged.select(*KEY, F.inline("alerts")), table.read()
        raised = alerts if known is None else alerts.join(known, [*KEY, "ingestion_date"], "left_anti")
        raised.write.mode("overwrite").parquet(f"{_log(layout)}/batch={number}")
        if known is not None:
            alerts = known.join(judged, KEY, "left_anti").unionByName(alerts)
        table.write_version(alerts, number)

    (circuit_alerts(delivered_capacities(feeds), threshold).writeStream.outputMode("update").foreachBatch(store)
     .option("checkpointLocation", layout.checkpoint("capacity_alerts"))
     .trigger(availableNow=True).start().awaitTermination())
    return table


def _log(layout: StoreLayout) -> str:
    return layout.gold("capacity_alert_log")


def raised_alerts(spark: SparkSession, layout: StoreLayout) -> DataFrame:
    """Every alert when it was first raised, with the ``batch`` that raised it; nothing here is taken back."""
    return spark.read.schema(f"{ALERT_SCHEMA}, batch long").parquet(_log(layout))


def arriving_capacity_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Deliveries where a circuit's capacity fell by a quarter or more, found while reading the feeds as streams."""
    layout = StoreLayout(new_run_folder(spark, "capacity-alerts"))
    return run_capacity_alerts(spark, {name: feed_path(root, name) for name in CIRCUIT_FEEDS}, layout).read()
