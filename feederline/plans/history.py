"""Circuit and project history across deliveries.

Versions, trends, first sightings, status changes, rating revisions and
point-in-time reconstructions.  Every per-key window here runs over rows
already reduced to one per key and delivery date, so a window partition
holds at most one row per delivery whatever the raw volume of the key.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feederline.functions.columns import is_valid_number, non_blank, positive_rating, utc_date
from feederline.operators.asof import as_of_join
from feederline.operators.dedup import latest_per_key, newest_first
from feederline.plans.circuits import (
    circuits_from_segments_df,
    conform_feeders,
    newest_feeder_rows,
    segment_circuit_ids,
)
from feederline.plans.gold import gold_circuit_der_df
from feederline.plans.layers import Layers
from feederline.plans.projects import (
    conform_installed_u1,
    conform_installed_u2,
    conform_planned_u1,
    conform_planned_u2,
    silver_installed_df,
    silver_planned_df,
)
from feederline.sources.feeds import FEEDS, PROJECT_FEEDS

CIRCUIT_KEY = ["circuit_id", "utility_id"]
MEASURES = ["voltage_kv", "max_hosting_capacity_mw", "min_hosting_capacity_mw", "shape_length", "num_segments"]

_CONFORM = {
    "u1_installed_der": conform_installed_u1,
    "u2_installed_der": conform_installed_u2,
    "u1_planned_der": conform_planned_u1,
    "u2_planned_der": conform_planned_u2,
}


def circuit_deliveries(layers: Layers) -> DataFrame:
    """One circuit row per (circuit, utility, delivery date), NULL capacity kept.

    Utility 1: the segment rollup of that date.  Utility 2: the newest row
    of that date.
    """
    u1 = circuits_from_segments_df(layers.feed("u1_circuit_segments")).select(*CIRCUIT_KEY, "ingestion_date",
                                                                              "hca_refresh_date", *MEASURES)
    u2 = (newest_feeder_rows(conform_feeders(layers.feed("u2_circuits")), per_date=True)
          .select(*CIRCUIT_KEY, "ingestion_date", "hca_refresh_date", *MEASURES))
    return u1.unionByName(u2)


def change_history_df(deliveries: DataFrame) -> DataFrame:
    """Versions of each circuit: the deliveries whose row would become current.

    A delivery with NULL capacity fails the silver expectation and never
    becomes current, so only non-NULL capacity rows are versions.
    """
    versions = deliveries.filter(F.col("max_hosting_capacity_mw").isNotNull())
    w = Window.partitionBy(*CIRCUIT_KEY).orderBy("ingestion_date")
    return versions.select(*CIRCUIT_KEY, F.col("ingestion_date").alias("valid_from"),
                           F.lead("ingestion_date").over(w).alias("valid_to"), *MEASURES
                           ).withColumn("is_current", F.col("valid_to").isNull()).select(
        *CIRCUIT_KEY, "valid_from", "valid_to", "is_current", *MEASURES)


def circuit_change_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of each circuit with the period it was current."""
    return change_history_df(circuit_deliveries(Layers(spark, root)))


def circuits_as_of(spark: SparkSession, root: str, as_of: _dt.date | str = "2025-06-01") -> DataFrame:
    """Current circuits as they stood after the refresh of ``as_of``."""
    layers = Layers(spark, root)
    deliveries = circuit_deliveries(layers).filter(F.col("ingestion_date") <= F.lit(as_of).cast("date"))
    versions = deliveries.filter(F.col("max_hosting_capacity_mw").isNotNull())
    latest = latest_per_key(versions, CIRCUIT_KEY, [F.col("ingestion_date").desc()])
    return latest.select(*CIRCUIT_KEY, F.col("ingestion_date").alias("valid_from"), *MEASURES)


def hosting_capacity_trend_df(deliveries: DataFrame) -> DataFrame:
    """Each delivery's maximum hosting capacity with the previous one and the change."""
    w = Window.partitionBy(*CIRCUIT_KEY).orderBy("ingestion_date")
    prev = F.lag("max_hosting_capacity_mw").over(w)
    return deliveries.select(*CIRCUIT_KEY, "ingestion_date", "max_hosting_capacity_mw",
                             prev.alias("previous_mw")).withColumn(
        "change_mw", F.col("max_hosting_capacity_mw") - F.col("previous_mw"))


def hosting_capacity_trend(spark: SparkSession, root: str) -> DataFrame:
    """Maximum hosting capacity per circuit delivery and its change."""
    return hosting_capacity_trend_df(circuit_deliveries(Layers(spark, root)))


def capacity_drop_alerts(spark: SparkSession, root: str, threshold: float = 0.25) -> DataFrame:
    """Deliveries where a circuit's capacity fell by at least ``threshold`` of the previous value."""
    trend = hosting_capacity_trend(spark, root)
    ok = (is_valid_number("previous_mw") & (F.col("previous_mw") > 0) & is_valid_number("max_hosting_capacity_mw"))
    ratio = (F.col("previous_mw") - F.col("max_hosting_capacity_mw")) / F.col("previous_mw")
    return (trend.filter(ok).withColumn("drop_ratio", ratio).filter(F.col("drop_ratio") >= threshold)
            .select(*CIRCUIT_KEY, "ingestion_date", "previous_mw", "max_hosting_capacity_mw", "drop_ratio"))


def new_circuits_per_delivery(spark: SparkSession, root: str) -> DataFrame:
    """First delivery date and number of deliveries of every cleaned circuit id."""
    layers = Layers(spark, root)
    u1 = segment_circuit_ids(layers.feed("u1_circuit_segments")).select(F.lit("1").alias("utility_id"),
                                                                        "circuit_id", "ingestion_date")
    u2 = conform_feeders(layers.feed("u2_circuits")).select("utility_id", "circuit_id", "ingestion_date")
    days = u1.unionByName(u2).distinct()
    return days.groupBy("utility_id", "circuit_id").agg(F.min("ingestion_date").alias("first_seen"),
                                                        F.count(F.lit(1)).alias("deliveries"))


def same_day_reloads(spark: SparkSession, root: str) -> DataFrame:
    """Utility 1 circuits loaded more than once on one date."""
    rows = segment_circuit_ids(Layers(spark, root).feed("u1_circuit_segments"))
    out = rows.groupBy("circuit_id", "ingestion_date").agg(
        F.count_distinct("ingestion_timestamp").alias("loads"), F.count(F.lit(1)).alias("rows"),
        F.count_distinct("NYHCPV_csv_NSECTION").alias("distinct_sections"))
    return out.filter(F.col("loads") > 1)


def feeder_section_changes(spark: SparkSession, root: str) -> DataFrame:
    """Sections added, removed and kept between a feeder's consecutive deliveries.

    Section sets are compared with a full outer join on (feeder, date,
    section), pairing each delivery's sections with the previous delivery's
    sections shifted forward to it.  The join key includes the section, so
    a feeder with very many sections spreads over many tasks.
    """
    rows = segment_circuit_ids(Layers(spark, root).feed("u1_circuit_segments"))
    days = rows.select("circuit_id", "ingestion_date").distinct()
    w = Window.partitionBy("circuit_id").orderBy("ingestion_date")
    days = days.select("circuit_id", "ingestion_date", F.lag("ingestion_date").over(w).alias("previous_date"),
                       F.lead("ingestion_date").over(w).alias("next_date"))
    sections = (rows.filter(F.col("NYHCPV_csv_NSECTION").isNotNull())
                .select("circuit_id", "ingestion_date", F.col("NYHCPV_csv_NSECTION").alias("section")).distinct())
    now = (sections.join(days.filter(F.col("previous_date").isNotNull()).select("circuit_id", "ingestion_date"),
                         ["circuit_id", "ingestion_date"])
           .withColumn("_now", F.lit(True)))
    before = (sections.join(days.filter(F.col("next_date").isNotNull()).select("circuit_id", "ingestion_date",
                                                                                 "next_date"),
                            ["circuit_id", "ingestion_date"])
              .select("circuit_id", F.col("next_date").alias("ingestion_date"), "section",
                      F.lit(True).alias("_before")))
    paired = now.join(before, ["circuit_id", "ingestion_date", "section"], "full")
    counts = paired.groupBy("circuit_id", "ingestion_date").agg(
        F.count_if(F.col("_now").isNotNull() & F.col("_before").isNull()).alias("added"),
        F.count_if(F.col("_now").isNull() & F.col("_before").isNotNull()).alias("removed"),
        F.count_if(F.col("_now").isNotNull() & F.col("_before").isNotNull()).alias("kept"))
    out = days.filter(F.col("previous_date").isNotNull()).join(counts, ["circuit_id", "ingestion_date"], "left")
    return out.select("circuit_id", "ingestion_date", "previous_date",
                      *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("added", "removed", "kept")])


# Project history.

def _project_days(layers: Layers, names=PROJECT_FEEDS) -> DataFrame:
    """Per project feed, the newest conformed row of each (project, date).

    Rows with a NULL project id are left out; blank ids are ordinary keys.
    """
    out = None
    for name in names:
        rows = _CONFORM[name](layers.feed(name)).filter(F.col("project_id").isNotNull())
        order = newest_first(rows, ["ingestion_timestamp"], ["project_id", "ingestion_date"])
        day = latest_per_key(rows, ["project_id", "ingestion_date"], order).withColumn("feed", F.lit(name))
        keep = ["feed", "utility_id", "project_id", "ingestion_date", "circuit_id", "nameplate_rating_mw"]
        keep += [c for c in ("project_status", "queue_position") if c in rows.columns]
        day = day.select(*keep)
        out = day if out is None else out.unionByName(day, allowMissingColumns=True)
    return out


def status_transitions(spark: SparkSession, root: str) -> DataFrame:
    """Status changes of planned projects between consecutive deliveries."""
    days = _project_days(Layers(spark, root), ["u1_planned_der", "u2_planned_der"])
    w = Window.partitionBy("utility_id", "project_id").orderBy("ingestion_date")
    moves = days.select("utility_id", F.lag("project_status").over(w).alias("from_status"),
                        F.col("project_status").alias("to_status"),
                        F.lag("ingestion_date").over(w).alias("_prev"))
    moves = moves.filter(F.col("_prev").isNotNull() & ~F.col("from_status").eqNullSafe(F.col("to_status")))
    return moves.groupBy("utility_id", "from_status", "to_status").agg(F.count(F.lit(1)).alias("transitions"))


def rating_revisions(spark: SparkSession, root: str) -> DataFrame:
    """Projects whose rating changed between consecutive deliveries (NaN equals NaN)."""
    days = _project_days(Layers(spark, root))
    w = Window.partitionBy("feed", "project_id").orderBy("ingestion_date")
    out = days.select("feed", "project_id", "ingestion_date",
                      F.lag("ingestion_date").over(w).alias("previous_date"),
                      F.lag("nameplate_rating_mw").over(w).alias("previous_mw"),
                      F.col("nameplate_rating_mw").alias("rating_mw"))
    return out.filter(F.col("previous_date").isNotNull() & ~F.col("previous_mw").eqNullSafe(F.col("rating_mw")))


def project_change_history(spark: SparkSession, root: str) -> DataFrame:
    """Every delivered version of each project, per feed, with the period it was current.

    A version is the project's newest row of a delivery date.  Rows with a
    NULL id are left out, and so are installed rows with a blank one, as in
    the current tables.  valid_to is the next version's date, NULL for
    the latest; consecutive identical versions stay separate rows.
    """
    days = _project_days(Layers(spark, root)).filter(F.col("feed").endswith("planned_der") | non_blank("project_id"))
    w = Window.partitionBy("feed", "project_id").orderBy("ingestion_date")
    out = days.select("feed", "project_id", F.col("ingestion_date").alias("valid_from"),
                      F.lead("ingestion_date").over(w).alias("valid_to"), "circuit_id", "nameplate_rating_mw",
                      "project_status")
    return out.withColumn("is_current", F.col("valid_to").isNull()).select(
        "feed", "project_id", "valid_from", "valid_to", "is_current", "circuit_id", "nameplate_rating_mw",
        "project_status")


def project_capacity_history(spark: SparkSession, root: str) -> DataFrame:
    """Every delivered version of a project with the hosting capacity its circuit had on that day.

    The capacity is that of the circuit version valid on the project's delivery date; capacity_date tells
    since when.  Later circuit deliveries change nothing.  A project whose circuit had no version yet, or
    names no circuit exactly, stays with NULL in both.
    """
    layers = Layers(spark, root)
    planned = F.col("feed").endswith("planned_der")
    projects = _project_days(layers).filter(planned | non_blank("project_id")).select(
        F.when(planned, "PLANNED").otherwise("INSTALLED").alias("der_status"), "utility_id", "project_id",
        "ingestion_date", "circuit_id", "nameplate_rating_mw")
    capacities = change_history_df(circuit_deliveries(layers)).select(
        "utility_id", "circuit_id", F.col("valid_from").alias("capacity_date"), "max_hosting_capacity_mw")
    return as_of_join(projects, capacities, ["utility_id", "circuit_id"], "ingestion_date", "capacity_date").select(
        *projects.columns, "capacity_date", "max_hosting_capacity_mw")


def der_penetration_trend(spark: SparkSession, root: str) -> DataFrame:
    """Installed DER capacity over maximum hosting capacity for every circuit delivery.

    The installed capacity of a circuit at date d sums the positive ratings
    of the installed project versions current at d (from the project's
    delivery on or before d until its next delivery) whose circuit id
    equals the circuit's exactly.  Instead of pairing every version with
    every delivery date of its circuit, each version adds its rating at its
    start and removes it at its end; the changes are pre-aggregated per
    (circuit, date) and a running sum per circuit - over at most two rows
    per delivery date - gives the capacity at each date.
    """
    layers = Layers(spark, root)
    days = _project_days(layers, ["u1_installed_der", "u2_installed_der"]).filter(non_blank("project_id"))
    w = Window.partitionBy("utility_id", "project_id").orderBy("ingestion_date")
    versions = days.select("utility_id", "circuit_id", F.col("ingestion_date").alias("valid_from"),
                           F.lead("ingestion_date").over(w).alias("valid_to"),
                           F.when(positive_rating("nameplate_rating_mw"), F.col("nameplate_rating_mw"))
                           .otherwise(F.lit(0.0)).alias("mw")).filter(non_blank("circuit_id"))
    starts = versions.select("utility_id", "circuit_id", F.col("valid_from").alias("ingestion_date"), "mw")
    ends = versions.filter(F.col("valid_to").isNotNull()).select(
        "utility_id", "circuit_id", F.col("valid_to").alias("ingestion_date"), (-F.col("mw")).alias("mw"))
    changes = starts.unionByName(ends).groupBy("utility_id", "circuit_id", "ingestion_date").agg(
        F.sum("mw").alias("delta"))
    deliveries = circuit_deliveries(layers).select("utility_id", "circuit_id", "ingestion_date",
                                                   "max_hosting_capacity_mw", F.lit(True).alias("_delivery"))
    both = (deliveries.join(changes, ["utility_id", "circuit_id", "ingestion_date"], "full")
            .withColumn("delta", F.coalesce("delta", F.lit(0.0))))
    running = Window.partitionBy("utility_id", "circuit_id").orderBy("ingestion_date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    out = (both.withColumn("installed_mw", F.round(F.sum("delta").over(running), 9))
           .filter(F.col("_delivery").isNotNull()))
    cap = F.col("max_hosting_capacity_mw")
    return out.select("utility_id", "circuit_id", "ingestion_date", "max_hosting_capacity_mw", "installed_mw",
                      F.when(is_valid_number(cap) & (cap > 0), F.col("installed_mw") / cap).alias("penetration"))


# Statuses of a utility 2 queue entry that is no longer waiting.
CLOSED_QUEUE_STATUSES = ("IN_SERVICE", "WITHDRAWN")


def interconnection_queue_aging(spark: SparkSession, root: str,
                                closed: tuple[str, ...] = CLOSED_QUEUE_STATUSES) -> DataFrame:
    """Age of every utility 2 queue entry at each delivery, and whether it is still open.

    Per queue request and delivery date, the entry's newest row that date
    gives its status and queue position; age_days counts from the UTC date
    of the queue position to the delivery date (NULL when the position is
    unknown); an entry is open unless its status, trimmed and upper-cased,
    is one of ``closed``.  previous_status is the status at the entry's
    previous delivery, so stalled entries (same open status for many
    deliveries) stand out.
    """
    days = _project_days(Layers(spark, root), ["u2_planned_der"])
    w = Window.partitionBy("project_id").orderBy("ingestion_date")
    is_open = ~F.coalesce(F.upper(F.trim("project_status")).isin(*closed), F.lit(False))
    return days.select(
        "project_id", "ingestion_date", "project_status",
        F.lag("project_status").over(w).alias("previous_status"), "queue_position",
        F.datediff("ingestion_date", utc_date("queue_position")).cast("int").alias("age_days"),
        is_open.alias("open"))


def first_deliveries(layers: Layers, kind: str) -> DataFrame:
    """First delivery date of each project in both utilities' ``kind`` feeds, as ``first_<kind>``."""
    out = None
    for name in (f"u1_{kind}_der", f"u2_{kind}_der"):
        feed = FEEDS[name]
        part = (layers.feed(name).filter(non_blank(feed.id_column))
                .groupBy(F.lit(feed.utility_id).alias("utility_id"), F.col(feed.id_column).alias("project_id"))
                .agg(F.min("ingestion_date").alias(f"first_{kind}")))
        out = part if out is None else out.unionByName(part)
    return out


def project_graduation(spark: SparkSession, root: str) -> DataFrame:
    """Projects delivered both as planned and as installed, with days between first sightings.

    Both sides are reduced to one row per (utility, project) before the
    join, so the join is one-to-one.
    """
    layers = Layers(spark, root)
    out = first_deliveries(layers, "planned").join(first_deliveries(layers, "installed"), ["utility_id", "project_id"])
    return out.withColumn("days_to_install", F.datediff("first_installed", "first_planned").cast("int"))


def time_to_installation(spark: SparkSession, root: str) -> DataFrame:
    """Share of planned projects not yet installed after each number of days (a Kaplan-Meier estimate).

    A project waits from its first planned delivery to its first installed
    one.  One that was never installed has waited until the utility's last
    installed delivery and counts as at risk until then.  Projects that were
    installed when first planned are left out.  Projects are counted per
    wait first, so the windows hold one row per distinct wait.
    """
    layers = Layers(spark, root)
    ends = None
    for name in ("u1_installed_der", "u2_installed_der"):
        part = layers.feed(name).agg(F.max("ingestion_date").alias("last_delivery")).withColumn(
            "utility_id", F.lit(FEEDS[name].utility_id))
        ends = part if ends is None else ends.unionByName(part)
    projects = (first_deliveries(layers, "planned")
                .join(first_deliveries(layers, "installed"), ["utility_id", "project_id"], "left")
                .filter(F.col("first_installed").isNull() | (F.col("first_installed") > F.col("first_planned")))
                .join(F.broadcast(ends), "utility_id"))  # one row per utility
    waits = projects.groupBy("utility_id", F.datediff(
        F.coalesce("first_installed", "last_delivery"), "first_planned").alias("days")).agg(
        F.count("first_installed").alias("installed"), F.count(F.lit(1)).alias("ended"))
    by_wait = Window.partitionBy("utility_id")
    at_risk = F.sum("ended").over(by_wait.orderBy(F.desc("days")))
    steps = waits.withColumn("at_risk", at_risk).filter(F.col("installed") > 0)
    left = F.product(1 - F.col("installed") / F.col("at_risk")).over(by_wait.orderBy("days"))
    return steps.select("utility_id", "days", "at_risk", "installed", left.alias("share_not_installed"))


def vanished_projects(spark: SparkSession, root: str) -> DataFrame:
    """Projects absent from their feed's latest delivery but still current.

    The feed-wide latest date is one row per feed, a bound that holds at
    any volume, so it is broadcast to the per-project aggregate.
    """
    layers = Layers(spark, root)
    out = None
    for name in PROJECT_FEEDS:
        feed = layers.feed(name)
        seen = (feed.filter(non_blank(FEEDS[name].id_column))
                .groupBy(F.col(FEEDS[name].id_column).alias("project_id"))
                .agg(F.max("ingestion_date").alias("last_seen")).withColumn("feed", F.lit(name)))
        latest = feed.agg(F.max("ingestion_date").alias("feed_latest")).withColumn("feed", F.lit(name))
        part = seen.join(F.broadcast(latest), "feed").filter(F.col("last_seen") < F.col("feed_latest"))
        part = part.select("feed", "project_id", "last_seen", "feed_latest")
        out = part if out is None else out.unionByName(part)
    return out


def late_rows(spark: SparkSession, root: str) -> DataFrame:
    """Rows that arrive after a newer delivery of the same key had already arrived.

    Arrival order is the stored row order of the feed files.  A row is late
    when an earlier row of its key carries a later delivery date.  Instead
    of a per-key window over raw rows, each (key, date) is reduced to its
    first arrival position, a running minimum over the key's later dates
    gives the threshold position for every (key, date), and a row is late
    when it arrives after that threshold.  The per-key window therefore
    holds one row per delivery date.
    """
    layers = Layers(spark, root)
    out = None
    for name in ["u1_installed_der", "u2_installed_der", "u1_planned_der", "u2_planned_der", "u2_circuits"]:
        f = FEEDS[name]
        key = F.trim(f.id_column) if f.data_type == "circuits" else F.col(f.id_column)
        rows = (layers.feed(name)
                .select(key.alias("key"), "ingestion_date",
                        F.struct(F.col("_metadata.file_modification_time").alias("t"),
                                 F.col("_metadata.file_path").alias("p"),
                                 F.col("_metadata.row_index").alias("i")).alias("pos"))
                .filter(F.col("key").isNotNull()))
        first = rows.groupBy("key", "ingestion_date").agg(F.min("pos").alias("first_pos"))
        w = (Window.partitionBy("key").orderBy(F.col("ingestion_date").desc())
             .rowsBetween(Window.unboundedPreceding, -1))
        limits = first.select("key", "ingestion_date", F.min("first_pos").over(w).alias("limit_pos"))
        late = (rows.join(limits.filter(F.col("limit_pos").isNotNull()), ["key", "ingestion_date"])
                .filter(F.col("pos") > F.col("limit_pos")))
        part = late.groupBy("ingestion_date").agg(F.count(F.lit(1)).alias("late_rows")).select(
            F.lit(name).alias("feed"), "ingestion_date", "late_rows")
        out = part if out is None else out.unionByName(part)
    return out


def projects_as_of(spark: SparkSession, root: str, as_of: _dt.date | str = "2025-06-01") -> DataFrame:
    """The published project table as computed from deliveries up to ``as_of``.

    The date filter is pushed into the Parquet scans of the feeds.
    """
    layers = Layers(spark, root)
    cutoff = F.col("ingestion_date") <= F.lit(as_of).cast("date")

    def upto(name: str) -> DataFrame:
        return layers.feed(name).filter(cutoff)

    der = gold_circuit_der_df(silver_installed_df(upto("u1_installed_der"), upto("u2_installed_der")),
                              silver_planned_df(upto("u1_planned_der"), upto("u2_planned_der")))
    return der.select("project_id", "utility_id", "der_status", "der_category", "circuit_id",
                      "nameplate_rating_mw", "ingestion_date")
