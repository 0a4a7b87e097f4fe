"""Analytics over the current circuit and project tables.

Capacity, penetration and headroom per circuit, technology mixes, cost and
queue reports, validation views and quality summaries.  Every job groups or
joins on circuit or project keys after pre-aggregating, so joins see at most
one row per key on the aggregated side; no side is broadcast by force.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feederline.functions.columns import (
    is_valid_number,
    non_blank,
    pack_technology_json,
    parse_iso_date_prefix,
    parse_offset_stamp,
    parse_us_date,
    parse_us_timestamp,
    positive_rating,
    standardize_technology,
    utc_date,
)
from feederline.operators.dedup import newest_loads
from feederline.operators.quality import filter_bounds, filter_future, filter_horizon, filter_status
from feederline.operators.similar_keys import keys_within_two_edits
from feederline.plans.circuits import segment_circuit_ids
from feederline.plans.layers import Layers
from feederline.sources.feeds import FEEDS, PROJECT_FEEDS, feed_path

KEYS = ["utility_id", "circuit_id"]


def _sum_or_zero(c) -> F.Column:
    return F.coalesce(F.sum(c), F.lit(0.0))


# Circuit segment and capacity views.

def segment_profile_df(segments: DataFrame) -> DataFrame:
    """Per utility 1 circuit and delivery: mean voltage, length, capacity, rows."""
    return (segment_circuit_ids(segments)
            .groupBy("circuit_id", "ingestion_date")
            .agg(F.avg("NYHCPV_csv_NVOLTAGE").alias("mean_voltage_kv"),
                 F.sum("Shape_Length").alias("total_length"),
                 F.sum("NYHCPV_csv_NMAXHC").alias("total_capacity_mw"),
                 F.count(F.lit(1)).alias("segment_rows")))


def segment_profile(spark: SparkSession, root: str) -> DataFrame:
    """Segment measures per utility 1 circuit and delivery."""
    return segment_profile_df(Layers(spark, root).feed("u1_circuit_segments"))


def _newest_readings(spark: SparkSession, root: str, table: str, load: str, capacity: str, total) -> DataFrame:
    """Load and capacity of each circuit's newest delivery of readings, fully repeated rows counted once."""
    readings = spark.read.parquet(feed_path(root, table)).withColumn("_circuit", F.trim("circuit_id"))
    newest = newest_loads(readings.filter(F.col("_circuit").isNotNull()), ["_circuit"],
                          ["ingestion_date", "ingestion_timestamp"]).distinct()
    return newest.groupBy(F.lit(table[1]).alias("utility_id"), F.col("_circuit").alias("circuit_id")).agg(
        F.max("ingestion_date").alias("load_date"), F.avg(load).alias("avg_load_mva"),
        total(capacity).alias("total_capacity_mva"))


def circuit_utilization(spark: SparkSession, root: str) -> DataFrame:
    """Mean load over total capacity of every current circuit, in percent, from its newest readings.

    Utility 1 reads segments, whose capacities add up; utility 2 reads whole
    circuits.  A circuit without readings has NULLs, and the percentage is
    NULL unless the capacity is positive and the load isn't negative.
    """
    readings = _newest_readings(spark, root, "u1_segment_loads", "load_mva", "capacity_mva", F.sum).unionByName(
        _newest_readings(spark, root, "u2_circuit_loads", "avg_load_mva", "total_capacity_mva", F.avg))
    load, capacity = F.col("avg_load_mva"), F.col("total_capacity_mva")
    usable = (capacity > 0) & ~F.isnan(capacity) & (load >= 0) & ~F.isnan(load)
    return Layers(spark, root).current_circuits.select(*KEYS).join(readings, KEYS, "left").select(
        *KEYS, "load_date", "avg_load_mva", "total_capacity_mva",
        F.when(usable, load / F.when(usable, capacity) * 100).alias("utilization_pct"))


# Project counts and capacity per circuit.

def der_counts_per_circuit_df(layers: Layers) -> DataFrame:
    """Current projects per kind, utility and exact circuit id."""
    rows = layers.projects_by_kind(["utility_id", "circuit_id"]).filter(non_blank("circuit_id"))
    return rows.groupBy("kind", *KEYS).agg(F.count(F.lit(1)).alias("projects"))


def der_counts_per_circuit(spark: SparkSession, root: str) -> DataFrame:
    """Installed and planned project counts per circuit."""
    return der_counts_per_circuit_df(Layers(spark, root))


def der_capacity_by_circuit_df(layers: Layers) -> DataFrame:
    """Capacity (positive ratings) and count per kind, utility and circuit."""
    rows = (layers.projects_by_kind(["utility_id", "circuit_id", "nameplate_rating_mw"])
            .filter(non_blank("circuit_id") & positive_rating("nameplate_rating_mw")))
    return rows.groupBy("kind", *KEYS).agg(F.sum("nameplate_rating_mw").alias("total_mw"),
                                            F.count(F.lit(1)).alias("projects"))


def der_capacity_by_circuit(spark: SparkSession, root: str) -> DataFrame:
    """Installed and planned capacity per circuit."""
    return der_capacity_by_circuit_df(Layers(spark, root))


def capacity_by_technology(spark: SparkSession, root: str) -> DataFrame:
    """Total, mean and count of positive ratings per kind and standard technology."""
    rows = (Layers(spark, root).projects_by_kind(["project_type", "nameplate_rating_mw"])
            .filter(positive_rating("nameplate_rating_mw"))
            .withColumn("standard_type", standardize_technology("project_type")))
    return rows.groupBy("kind", "standard_type").agg(F.sum("nameplate_rating_mw").alias("total_mw"),
                                                      F.avg("nameplate_rating_mw").alias("mean_mw"),
                                                      F.count(F.lit(1)).alias("projects"))


def _capacity_on_circuits(projects: DataFrame, name: str) -> DataFrame:
    return (projects.filter(non_blank("circuit_id") & positive_rating("nameplate_rating_mw"))
                    .groupBy(*KEYS).agg(F.sum("nameplate_rating_mw").alias(name)))


def _usable_capacity() -> F.Column:
    cap = F.col("max_hosting_capacity_mw")
    return is_valid_number(cap) & (cap > 0)


def der_penetration(spark: SparkSession, root: str) -> DataFrame:
    """Installed capacity on each current circuit over its maximum hosting capacity."""
    layers = Layers(spark, root)
    installed = _capacity_on_circuits(layers.installed, "installed_mw")
    out = layers.current_circuits.select(*KEYS, "max_hosting_capacity_mw").join(installed, KEYS, "left")
    installed_mw = F.coalesce(F.col("installed_mw"), F.lit(0.0))
    return out.select(*KEYS, "max_hosting_capacity_mw", installed_mw.alias("installed_mw"),
                      F.when(_usable_capacity(), installed_mw / F.col("max_hosting_capacity_mw"))
                      .alias("penetration"))


def planned_vs_installed(spark: SparkSession, root: str) -> DataFrame:
    """Planned against installed capacity per circuit, in one aggregate (no join)."""
    rows = (Layers(spark, root).projects_by_kind(["utility_id", "circuit_id", "nameplate_rating_mw"])
            .filter(non_blank("circuit_id") & positive_rating("nameplate_rating_mw")))
    is_inst, is_plan = F.col("kind") == "installed", F.col("kind") == "planned"
    out = rows.groupBy(*KEYS).agg(
        _sum_or_zero(F.when(is_inst, F.col("nameplate_rating_mw"))).alias("installed_mw"),
        _sum_or_zero(F.when(is_plan, F.col("nameplate_rating_mw"))).alias("planned_mw"),
        F.count_if(is_inst).alias("installed_projects"),
        F.count_if(is_plan).alias("planned_projects"))
    return out.withColumn("difference_mw", F.col("planned_mw") - F.col("installed_mw"))


def hosting_headroom(spark: SparkSession, root: str) -> DataFrame:
    """Hosting capacity left on each current circuit after planned projects."""
    layers = Layers(spark, root)
    planned = _capacity_on_circuits(layers.planned, "planned_mw")
    out = layers.current_circuits.select(*KEYS, "max_hosting_capacity_mw").join(planned, KEYS, "left")
    planned_mw = F.coalesce(F.col("planned_mw"), F.lit(0.0))
    headroom = F.when(is_valid_number("max_hosting_capacity_mw"), F.col("max_hosting_capacity_mw") - planned_mw)
    return (out.select(*KEYS, "max_hosting_capacity_mw", planned_mw.alias("planned_mw"), headroom.alias("headroom_mw"))
               .withColumn("oversubscribed", F.col("headroom_mw") < 0))


# Statuses, in lower case with spaces, of projects that will not take up planned capacity any more.
CLOSED_STATUSES = ("cancelled", "canceled", "withdrawn", "completed", "in service")


def circuit_hosting_forecast(spark: SparkSession, root: str, closed: Sequence[str] = CLOSED_STATUSES) -> DataFrame:
    """Hosting capacity left on each current circuit as planned projects come into service, by month.

    Planned projects with a positive rating, a known in-service date and no
    ``closed`` status are summed per (circuit, month); a running sum per circuit - over at
    most one row per month - gives the planned capacity in service by the
    end of each month, and the remaining headroom against the circuit's
    maximum hosting capacity (NULL when that capacity is unknown or NaN).
    """
    layers = Layers(spark, root)
    status = F.translate(F.lower(F.trim("project_status")), "_", " ")
    open_project = ~F.coalesce(status.isin(*closed), F.lit(False))
    monthly = (layers.planned.filter(non_blank("circuit_id") & positive_rating("nameplate_rating_mw")
                                     & F.col("planned_installation_date").isNotNull() & open_project)
               .groupBy(*KEYS, F.trunc("planned_installation_date", "month").alias("service_month"))
               .agg(F.sum("nameplate_rating_mw").alias("planned_mw"), F.count(F.lit(1)).alias("projects")))
    running = Window.partitionBy(*KEYS).orderBy("service_month").rowsBetween(Window.unboundedPreceding,
                                                                              Window.currentRow)
    circuits = layers.current_circuits.select(*KEYS, "max_hosting_capacity_mw")
    out = monthly.join(circuits, KEYS).withColumn("cumulative_planned_mw", F.sum("planned_mw").over(running))
    remaining = F.when(is_valid_number("max_hosting_capacity_mw"),
                       F.col("max_hosting_capacity_mw") - F.col("cumulative_planned_mw"))
    return out.select(*KEYS, "service_month", "projects", "planned_mw", "cumulative_planned_mw",
                      "max_hosting_capacity_mw", remaining.alias("remaining_mw"))


def technology_mix(spark: SparkSession, root: str) -> DataFrame:
    """Capacity and share per circuit, status and technology.

    Uses the per-technology breakdown when it has any key, else the rating
    under the standardized project type.  Totals per (circuit, status) are
    taken over the already aggregated rows, a handful per circuit.
    """
    der = Layers(spark, root).gold_circuit_der.filter(non_blank("circuit_id"))
    breakdown = F.from_json("technology_breakdown_json", "map<string,double>")
    whole = F.create_map(F.coalesce(standardize_technology("project_type"), F.lit("Unknown")), "nameplate_rating_mw")
    mix = F.when(F.size(breakdown) > 0, breakdown).when(positive_rating("nameplate_rating_mw"), whole)
    agg = (der.select(*KEYS, "der_status", F.explode(mix).alias("technology", "mw")).filter(F.col("mw") > 0)
           .groupBy(*KEYS, "der_status", "technology").agg(F.sum("mw").alias("capacity_mw")))
    total = F.sum("capacity_mw").over(Window.partitionBy(*KEYS, "der_status"))
    return agg.withColumn("share", F.col("capacity_mw") / total)


def der_by_location(spark: SparkSession, root: str) -> DataFrame:
    """Installed projects per normalized service address."""
    rows = Layers(spark, root).installed.filter(F.col("service_address").isNotNull())
    location = F.upper(F.regexp_replace(F.trim("service_address"), " +", " "))
    rows = rows.withColumn("location", location).filter(F.col("location") != "")
    return rows.groupBy("location").agg(
        F.count(F.lit(1)).alias("projects"),
        F.sum(F.when(is_valid_number("nameplate_rating_mw"), F.col("nameplate_rating_mw"))).alias("total_mw"))


def orphan_projects(spark: SparkSession, root: str) -> DataFrame:
    """Published projects whose circuit is not a current circuit of their utility.

    The reason says whether trimming spaces would have matched ('padded'),
    whether the id is a circuit of the other utility ('other_utility') or
    neither ('missing').  Circuit ids have no spaces at their ends, so one
    join on the trimmed id, with the utilities that have such a circuit,
    tells all cases apart.
    """
    layers = Layers(spark, root)
    owners = layers.current_circuits.groupBy(F.col("circuit_id").alias("_trimmed")).agg(
        F.collect_set("utility_id").alias("_owners"))
    projects = (layers.gold_circuit_der.filter(non_blank("circuit_id"))
                .select("project_id", "utility_id", "circuit_id", "der_status", F.trim("circuit_id").alias("_trimmed"))
                .join(owners, "_trimmed", "left"))
    own = F.coalesce(F.array_contains("_owners", F.col("utility_id")), F.lit(False))
    exact = F.col("circuit_id") == F.col("_trimmed")
    reason = F.when(own, "padded").when(exact & F.col("_owners").isNotNull(), "other_utility").otherwise("missing")
    return projects.filter(~(own & exact)).select("project_id", "utility_id", "circuit_id", "der_status",
                                                  reason.alias("reason"))


def orphan_circuit_matches(spark: SparkSession, root: str) -> DataFrame:
    """Existing circuits that the unknown circuit ids of projects may have meant.

    Lists all current circuits of the same utility whose id is at most two typing errors away, ignoring case
    and white space at the ends, with the number of projects that name the unknown id.
    """
    circuits = Layers(spark, root).current_circuits.select("utility_id", F.col("circuit_id").alias("candidate_id"))
    unknown = orphan_projects(spark, root).groupBy(*KEYS).agg(F.count(F.lit(1)).alias("projects"))
    near = keys_within_two_edits(unknown.select(*KEYS), circuits, "utility_id", "circuit_id", "candidate_id")
    return near.join(unknown, KEYS).select(*KEYS, "candidate_id", "edits", "projects")


def utility_capacity_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per utility: circuits, hosting capacity, projects and their capacity."""
    layers = Layers(spark, root)
    circuits = layers.current_circuits.groupBy("utility_id").agg(
        F.count(F.lit(1)).alias("circuits"),
        F.sum(F.when(~F.isnan("max_hosting_capacity_mw"), F.col("max_hosting_capacity_mw"))).alias("total_hosting_mw"))
    rows = layers.projects_by_kind(["utility_id", "nameplate_rating_mw", "data_quality_flag"])
    is_inst, is_plan = F.col("kind") == "installed", F.col("kind") == "planned"
    good = positive_rating("nameplate_rating_mw")
    projects = rows.groupBy("utility_id").agg(
        F.count_if(is_inst).alias("installed_projects"),
        F.count_if(is_plan).alias("planned_projects"),
        _sum_or_zero(F.when(is_inst & good, F.col("nameplate_rating_mw"))).alias("installed_mw"),
        _sum_or_zero(F.when(is_plan & good, F.col("nameplate_rating_mw"))).alias("planned_mw"),
        (F.count_if(F.col("data_quality_flag") == "VALID") / F.count(F.lit(1))).alias("valid_share"))
    out = circuits.join(projects, "utility_id", "full")
    return out.select(
        "utility_id", F.coalesce("circuits", F.lit(0)).cast("bigint").alias("circuits"), "total_hosting_mw",
        F.coalesce("installed_projects", F.lit(0)).cast("bigint").alias("installed_projects"),
        F.coalesce("planned_projects", F.lit(0)).cast("bigint").alias("planned_projects"),
        F.coalesce("installed_mw", F.lit(0.0)).alias("installed_mw"),
        F.coalesce("planned_mw", F.lit(0.0)).alias("planned_mw"), "valid_share")


def top_circuits_by_installed(spark: SparkSession, root: str, top: int = 10) -> DataFrame:
    """The ``top`` circuits per utility by installed capacity.

    ``row_number() <= top`` lets Spark keep only the top rows of each
    utility inside every map task before the shuffle, so the per-utility
    window never gathers all of a utility's circuits in one task.
    """
    rows = der_capacity_by_circuit_df(Layers(spark, root)).filter(F.col("kind") == "installed")
    w = Window.partitionBy("utility_id").orderBy(F.col("total_mw").desc(), F.col("circuit_id").asc())
    ranked = rows.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= top)
    return ranked.select("utility_id", F.col("rank").cast("int").alias("rank"), "circuit_id", "total_mw", "projects")


# Project reports.

def queue_backlog_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Utility 2 queue entries per UTC queue month and status."""
    rows = Layers(spark, root).planned.filter((F.col("utility_id") == "2") & F.col("queue_position").isNotNull())
    rows = rows.withColumn("queue_month", F.trunc(utc_date("queue_position"), "month"))
    return rows.groupBy("queue_month", "project_status").agg(
        F.count(F.lit(1)).alias("projects"),
        _sum_or_zero(F.when(positive_rating("nameplate_rating_mw"), F.col("nameplate_rating_mw"))).alias("total_mw"))


def planned_capacity_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Planned capacity coming into service per year, utility and technology."""
    rows = Layers(spark, root).planned.filter(F.col("planned_installation_date").isNotNull()
                                              & positive_rating("nameplate_rating_mw"))
    rows = rows.select("utility_id", F.year("planned_installation_date").cast("int").alias("service_year"),
                       standardize_technology("project_type").alias("standard_type"), "nameplate_rating_mw")
    return rows.groupBy("utility_id", "service_year", "standard_type").agg(
        F.count(F.lit(1)).alias("projects"), F.sum("nameplate_rating_mw").alias("total_mw"))


def interconnection_cost_per_mw(spark: SparkSession, root: str) -> DataFrame:
    """Interconnection cost per installed MW, per utility and technology."""
    rows = Layers(spark, root).installed.filter(F.col("interconnection_cost").isNotNull()
                                                & positive_rating("nameplate_rating_mw"))
    rows = rows.withColumn("standard_type", standardize_technology("project_type"))
    out = rows.groupBy("utility_id", "standard_type").agg(
        F.count(F.lit(1)).alias("projects"), F.sum("interconnection_cost").alias("total_cost"),
        F.sum("nameplate_rating_mw").alias("total_mw"))
    return out.withColumn("cost_per_mw", F.col("total_cost") / F.col("total_mw"))


def upgrade_cost_by_circuit(spark: SparkSession, root: str) -> DataFrame:
    """Utility 1 estimated upgrade and study costs per circuit."""
    rows = Layers(spark, root).installed.filter((F.col("utility_id") == "1") & non_blank("circuit_id"))
    return rows.groupBy("circuit_id").agg(
        F.count(F.lit(1)).alias("projects"), F.sum("system_upgrade_estimate").alias("upgrade_total"),
        F.sum("cesir_estimate").alias("cesir_total"), F.count("system_upgrade_estimate").alias("estimated_projects"))


def hybrid_share(spark: SparkSession, root: str) -> DataFrame:
    """Share of utility 1 projects declared hybrid, per kind."""
    rows = Layers(spark, root).projects_by_kind(["utility_id", "is_hybrid"]).filter(F.col("utility_id") == "1")
    hybrid = F.upper(F.trim("is_hybrid")).isin("Y", "YES")
    out = rows.groupBy("kind").agg(F.count(F.lit(1)).alias("projects"),
                                   F.count_if(hybrid).alias("hybrid_projects"),
                                   F.count_if(F.col("is_hybrid").isNull()).alias("unknown_projects"))
    known = F.col("projects") - F.col("unknown_projects")
    return out.withColumn("hybrid_share", F.when(known != 0, F.col("hybrid_projects") / known))


def der_category_summary(spark: SparkSession, root: str) -> DataFrame:
    """Published projects per utility, category and quality flag."""
    der = Layers(spark, root).gold_circuit_der
    return der.groupBy("utility_id", "der_category", "data_quality_flag").agg(
        F.count(F.lit(1)).alias("projects"),
        F.sum(F.when(is_valid_number("total_capacity_mw"), F.col("total_capacity_mw"))).alias("total_mw"))


# Validation views.

def circuits_in_bounds(spark: SparkSession, root: str) -> DataFrame:
    """Current circuits with plausible voltage and hosting capacities."""
    current = Layers(spark, root).current_circuits
    kept = filter_bounds(current, {"voltage_kv": (">", 0.0), "max_hosting_capacity_mw": (">", 0.0),
                                   "min_hosting_capacity_mw": (">=", 0.0)})
    return kept.select("circuit_id", "utility_id", "voltage_kv", "max_hosting_capacity_mw", "min_hosting_capacity_mw")


def positive_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Current projects whose rating is a positive number (no unit conversion)."""
    rows = Layers(spark, root).projects_by_kind(["project_id", "utility_id", "nameplate_rating_mw"])
    return rows.filter(positive_rating("nameplate_rating_mw"))


def active_planned_projects(spark: SparkSession, root: str, as_of: _dt.date | str = "2026-01-01") -> DataFrame:
    """Planned projects passing status, capacity, circuit and future-date checks."""
    rows = filter_status(Layers(spark, root).planned, "project_status", ("Planned", "Approved"))
    rows = filter_future(rows.filter(positive_rating("nameplate_rating_mw") & non_blank("circuit_id")),
                         "planned_installation_date", as_of)
    return rows.select("project_id", "utility_id", "circuit_id", "project_type", "nameplate_rating_mw",
                       "project_status", "planned_installation_date")


def planned_within_horizon(spark: SparkSession, root: str, as_of: _dt.date | str = "2026-01-01",
                           days: int = 730) -> DataFrame:
    """Planned projects due no later than ``days`` after ``as_of``."""
    rows = Layers(spark, root).planned.filter(F.col("planned_installation_date").isNotNull())
    rows = filter_horizon(rows, "planned_installation_date", as_of, days)
    return rows.select("project_id", "utility_id", "planned_installation_date",
                       F.datediff("planned_installation_date", F.lit(as_of).cast("date")).cast("int")
                       .alias("days_from_as_of"))


def validated_installed_projects(spark: SparkSession, root: str) -> DataFrame:
    """Installed projects with a positive rating and a known location."""
    rows = Layers(spark, root).installed.filter(positive_rating("nameplate_rating_mw") & non_blank("circuit_id"))
    return rows.select("project_id", "utility_id", "circuit_id", "project_type", "nameplate_rating_mw",
                       "interconnection_cost")


def stale_hca_circuits(spark: SparkSession, root: str, as_of: _dt.date | str = "2027-01-01",
                       max_age_days: int = 365) -> DataFrame:
    """Current circuits whose capacity analysis is unknown or older than ``max_age_days``."""
    age = F.datediff(F.lit(as_of).cast("date"), F.col("hca_refresh_date"))
    rows = Layers(spark, root).current_circuits.withColumn("age_days", age.cast("int"))
    rows = rows.filter(F.col("hca_refresh_date").isNull() | (F.col("age_days") > max_age_days))
    return rows.select("circuit_id", "utility_id", "hca_refresh_date", "age_days")


# Parsing and naming views.

def technology_json(spark: SparkSession, root: str) -> DataFrame:
    """Utility 1 per-technology columns packed to JSON, one row per feed row."""
    layers = Layers(spark, root)
    parts = [layers.feed(name).select(F.lit("1").alias("utility_id"), F.lit(kind).alias("feed"),
                                      F.col("ProjectID").alias("project_id"), "ingestion_timestamp",
                                      pack_technology_json().alias("technology_breakdown_json"))
             for name, kind in [("u1_installed_der", "install_der"), ("u1_planned_der", "planned_der")]]
    return parts[0].unionByName(parts[1])


def refresh_date_parse(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct utility 2 refresh stamp with its UTC date and row count."""
    raw = Layers(spark, root).feed("u2_circuits").groupBy(F.col("hca_refresh_date").alias("raw")).agg(
        F.count(F.lit(1)).alias("rows"))
    return raw.select("raw", utc_date(parse_offset_stamp("raw")).alias("parsed"), "rows")


def planned_date_parse(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct planned date and queue text with their parsed values.

    Texts are grouped first and parsed once per distinct value.
    """
    layers = Layers(spark, root)
    u1 = (layers.feed("u1_planned_der").groupBy(F.col("InServiceDate").alias("raw_date")).agg(
        F.count(F.lit(1)).alias("rows"))
        .select(F.lit("1").alias("utility_id"), "raw_date", F.lit(None).cast("string").alias("raw_queue"),
                parse_iso_date_prefix("raw_date").alias("parsed_date"),
                F.lit(None).cast("timestamp").alias("parsed_queue"), "rows"))
    u2 = (layers.feed("u2_planned_der").groupBy(F.col("PLANNED_INSTALLATION_DATE").alias("raw_date"),
                                                F.col("INTERCONNECTION_QUEUE_POSITION").alias("raw_queue"))
          .agg(F.count(F.lit(1)).alias("rows"))
          .select(F.lit("2").alias("utility_id"), "raw_date", "raw_queue", parse_us_date("raw_date").alias("parsed_date"),
                  parse_us_timestamp("raw_queue").alias("parsed_queue"), "rows"))
    return u1.unionByName(u2)


def technology_aliases(spark: SparkSession, root: str) -> DataFrame:
    """Each current project type with its standard technology and project count."""
    rows = Layers(spark, root).projects_by_kind(["project_type"])
    out = rows.groupBy("project_type").agg(F.count(F.lit(1)).alias("projects"))
    return out.select("project_type", standardize_technology("project_type").alias("standard_type"), "projects")


def distinct_project_types(spark: SparkSession, root: str) -> DataFrame:
    """Distinct standard technologies among current projects."""
    types = technology_aliases(spark, root).select("standard_type").filter(F.col("standard_type").isNotNull())
    return types.distinct()


def circuit_id_variants(spark: SparkSession, root: str) -> DataFrame:
    """Raw circuit ids that collapse to one identifier once whitespace and case are ignored.

    The distinct count per canonical id is aggregated on (canonical, raw)
    first, so a heavily used circuit id never lands whole on one task.
    """
    layers = Layers(spark, root)
    sources = [("u1_circuit_segments", "NYHCPV_csv_NFEEDER"), ("u2_circuits", "Master_CDF"),
               ("u1_installed_der", "ProjectCircuitID"), ("u1_planned_der", "ProjectCircuitID"),
               ("u2_installed_der", "DER_INTERCONNECTION_LOCATION"),
               ("u2_planned_der", "DER_INTERCONNECTION_LOCATION")]
    raw = None
    for name, col in sources:
        part = layers.feed(name).select(F.col(col).alias("raw")).filter(F.col("raw").isNotNull())
        raw = part if raw is None else raw.unionByName(part)
    raw = raw.withColumn("canonical", F.upper(F.regexp_replace("raw", r"^\s+|\s+$", "")))
    raw = raw.filter(F.col("canonical") != "")
    per_raw = raw.groupBy("canonical", "raw").agg(F.count(F.lit(1)).alias("n"))
    out = per_raw.groupBy("canonical").agg(F.count(F.lit(1)).alias("variants"), F.sum("n").alias("rows"))
    return out.filter(F.col("variants") > 1)


# Quality summaries.

def _rule_counts(df: DataFrame, entity: str, rules: dict[str, F.Column]) -> DataFrame:
    aggs = []
    for name, pred in rules.items():
        ok = F.coalesce(pred, F.lit(False))
        aggs += [F.count_if(ok).alias(f"{name}__passed"), F.count_if(~ok).alias(f"{name}__failed")]
    counts = df.agg(*aggs)
    stack = ", ".join(f"'{n}', `{n}__passed`, `{n}__failed`" for n in rules)
    return counts.selectExpr(f"'{entity}' AS entity", f"stack({len(rules)}, {stack}) AS (rule, passed, failed)")


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Pass and fail counts of the documented rules on current circuits and projects."""
    layers = Layers(spark, root)
    circuits = _rule_counts(layers.current_circuits, "circuits", {
        "circuit_id_not_null": F.col("circuit_id").isNotNull(),
        "voltage_positive": F.col("voltage_kv") > 0,
        "capacity_positive": F.col("max_hosting_capacity_mw") > 0})
    planned = _rule_counts(layers.planned, "planned", {
        "project_id_not_null": F.col("project_id").isNotNull(),
        "capacity_positive": F.col("nameplate_rating_mw") > 0,
        "status_allowed": F.col("project_status").isin("Planned", "Approved"),
        "date_not_null": F.col("planned_installation_date").isNotNull()})
    installed = _rule_counts(layers.installed, "installed", {
        "project_id_not_null": F.col("project_id").isNotNull(),
        "capacity_positive": F.col("nameplate_rating_mw") > 0,
        "location_not_null": non_blank("circuit_id")})
    return circuits.unionByName(planned).unionByName(installed)


def reconcile_layers(spark: SparkSession, root: str) -> DataFrame:
    """Row counts per layer, entity and utility, and whether each layer reduces."""
    layers = Layers(spark, root)
    def counted(df: DataFrame, layer: str, entity: str) -> DataFrame:
        return df.groupBy("utility_id").agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(layer).alias("layer"), F.lit(entity).alias("entity"), "utility_id", "rows")

    parts = [counted(layers.feed(name).withColumn("utility_id", F.lit(f.utility_id)), "bronze", f.data_type)
             for name, f in FEEDS.items()]
    parts += [counted(layers.silver_circuits, "silver", "circuits"),
              counted(layers.installed, "silver", "install_der"),
              counted(layers.planned, "silver", "planned_der"),
              counted(layers.current_circuits, "current", "circuits"),
              counted(layers.gold_circuit, "gold", "circuits"),
              counted(layers.gold_circuit_der, "gold", "circuit_der")]
    counts = parts[0]
    for p in parts[1:]:
        counts = counts.unionByName(p)
    counts = counts.groupBy("layer", "entity", "utility_id").agg(F.sum("rows").alias("rows"))
    # Previous layer of each (layer, entity); gold projects compare with both silver kinds.
    previous = spark.createDataFrame(
        [("silver", "circuits", "bronze", "circuits"), ("silver", "install_der", "bronze", "install_der"),
         ("silver", "planned_der", "bronze", "planned_der"), ("current", "circuits", "silver", "circuits"),
         ("gold", "circuits", "current", "circuits"), ("gold", "circuit_der", "silver", "install_der"),
         ("gold", "circuit_der", "silver", "planned_der")],
        "layer string, entity string, prev_layer string, prev_entity string")
    prev_rows = (previous.join(counts.select(F.col("layer").alias("prev_layer"), F.col("entity").alias("prev_entity"),
                                             "utility_id", F.col("rows").alias("prev_rows")),
                               ["prev_layer", "prev_entity"])
                 .groupBy("layer", "entity", "utility_id").agg(F.sum("prev_rows").alias("prev_rows")))
    out = counts.join(prev_rows, ["layer", "entity", "utility_id"], "left")
    ok = F.when(F.col("layer") == "bronze", F.lit(True)).otherwise(
        F.coalesce(F.col("rows") <= F.col("prev_rows"), F.lit(False)))
    return out.select("layer", "entity", "utility_id", F.col("rows").cast("bigint").alias("rows"), ok.alias("ok"))


# Approximate monitoring aggregates.

def capacity_quantiles(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles of current circuits' maximum hosting capacity per utility.

    ``percentile_approx`` keeps a bounded-size sketch per group and merges
    sketches map-side, so a utility with most circuits costs no more than
    any other.  Rank error is at most ``1 / accuracy`` of the group size.
    """
    rows = Layers(spark, root).current_circuits.filter(is_valid_number("max_hosting_capacity_mw"))
    q = F.percentile_approx("max_hosting_capacity_mw", [0.25, 0.5, 0.75], accuracy)
    out = rows.groupBy("utility_id").agg(q.alias("q"), F.count(F.lit(1)).alias("circuits"))
    return out.select("utility_id", F.col("q")[0].alias("p25"), F.col("q")[1].alias("p50"),
                      F.col("q")[2].alias("p75"), "circuits")


def approx_distinct_sections(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct (feeder, section) pairs per utility 1 delivery date (HyperLogLog++)."""
    seg = Layers(spark, root).feed("u1_circuit_segments")
    feeder = F.trim("NYHCPV_csv_NFEEDER")
    counted = F.when(feeder.isNotNull() & (feeder != "") & F.col("NYHCPV_csv_NSECTION").isNotNull(),
                     F.struct(feeder.alias("f"), F.col("NYHCPV_csv_NSECTION").alias("s")))
    return seg.groupBy("ingestion_date").agg(F.approx_count_distinct(counted, rsd).alias("approx_sections"),
                                             F.count(F.lit(1)).alias("rows"))


def approx_active_projects(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct project ids per project feed and delivery date."""
    layers = Layers(spark, root)
    out = None
    for name in PROJECT_FEEDS:
        part = layers.feed(name).groupBy("ingestion_date").agg(
            F.approx_count_distinct(FEEDS[name].id_column, rsd).alias("approx_projects"),
            F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("feed"), "ingestion_date",
                                                     "approx_projects", "rows")
        out = part if out is None else out.unionByName(part)
    return out
