"""Circuit datasets: segment rollup, feeder conform, silver and current circuits.

Utility 1 delivers hosting capacity per line segment; its rows are rolled up
to one row per feeder and delivery date.  Utility 2 delivers one row per
circuit; only each circuit's newest row is kept.  Both are conformed to one
circuit schema, validated, and reduced to one current row per circuit.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from feederline.functions.columns import audit_timestamp, parse_offset_stamp, utc_date
from feederline.operators.dedup import descending, latest_per_key
from feederline.operators.quality import clean_key, expect_or_drop, flag_quality
from feederline.operators.unions import union_sources
from feederline.sources.feeds import read_feed

CIRCUIT_COLUMNS = [
    "circuit_id", "utility_id", "voltage_kv", "max_hosting_capacity_mw", "min_hosting_capacity_mw",
    "hca_refresh_date", "data_source", "shape_length", "num_segments", "ingestion_date",
    "silver_transformation_timestamp", "data_quality_flag",
]

# Measures that break ties between two feeder rows loaded with the same stamps.
_FEEDER_TIE_BREAK = ["voltage_kv", "max_hosting_capacity_mw", "min_hosting_capacity_mw",
                     "hca_refresh_date", "shape_length"]

# Expectations of the silver circuit table: rule name -> predicate.
CIRCUIT_EXPECTATIONS = {
    "valid_circuit_id": "circuit_id IS NOT NULL",
    "valid_capacity": "max_hosting_capacity_mw IS NOT NULL",
}


def _finish(df: DataFrame, now: _dt.datetime | None, extra: tuple[str, ...] = ()) -> DataFrame:
    df = (df.withColumn("silver_transformation_timestamp", audit_timestamp(now))
            .withColumn("data_quality_flag",
                        flag_quality(F.col("circuit_id").isNotNull()
                                     & F.col("max_hosting_capacity_mw").isNotNull())))
    return df.select(*CIRCUIT_COLUMNS, *extra)


def segment_circuit_ids(segments: DataFrame) -> DataFrame:
    """Utility 1 segment rows with ``circuit_id`` = trimmed feeder, blanks dropped."""
    return clean_key(segments, "NYHCPV_csv_NFEEDER", "circuit_id")


def rollup_segments(segments: DataFrame) -> DataFrame:
    """One row per (feeder, delivery date) with the feeder-level measures.

    Every remaining row counts, repeats included.  The exact distinct
    section count is planned by Spark as a two-level aggregate on
    (feeder, date, section) and then (feeder, date); both levels combine
    map-side, so a feeder with most of the rows does not skew a task.
    """
    rows = segment_circuit_ids(segments)
    return (rows.groupBy("circuit_id", "ingestion_date")
                .agg(F.max("NYHCPV_csv_FVOLTAGE").alias("voltage_kv"),
                     F.max("NYHCPV_csv_FMAXHC").alias("max_hosting_capacity_mw"),
                     F.min("NYHCPV_csv_FMINHC").alias("min_hosting_capacity_mw"),
                     utc_date(F.max("NYHCPV_csv_FHCADATE")).alias("hca_refresh_date"),
                     F.sum("Shape_Length").alias("shape_length"),
                     F.count_distinct("NYHCPV_csv_NSECTION").alias("num_segments"),
                     F.max("ingestion_timestamp").alias("load_timestamp"),
                     F.count(F.lit(1)).alias("source_rows")))


def circuits_from_segments_df(segments: DataFrame, now: _dt.datetime | None = None,
                              extra: tuple[str, ...] = ()) -> DataFrame:
    """Utility 1 circuit rows: one per feeder and delivery date."""
    df = (rollup_segments(segments)
          .withColumn("utility_id", F.lit("1"))
          .withColumn("data_source", F.lit("Utility 1")))
    return _finish(df, now, extra)


def conform_feeders(feeders: DataFrame, extra: dict[str, str] | None = None) -> DataFrame:
    """Utility 2 rows conformed to the circuit schema, one per raw row.

    ``ingestion_timestamp`` is kept so that the newest row can be chosen;
    ``extra`` carries further raw columns along, as ``{name: raw column}``.
    """
    rows = clean_key(feeders, "Master_CDF", "circuit_id")
    carried = [F.col(src).alias(name) for name, src in (extra or {}).items()]
    return rows.select(
        "circuit_id",
        F.lit("2").alias("utility_id"),
        F.col("feeder_voltage").alias("voltage_kv"),
        F.col("feeder_max_hc").alias("max_hosting_capacity_mw"),
        F.col("feeder_min_hc").alias("min_hosting_capacity_mw"),
        utc_date(parse_offset_stamp("hca_refresh_date")).alias("hca_refresh_date"),
        F.lit("Utility 2").alias("data_source"),
        F.col("shape_length"),
        F.lit(1).cast("bigint").alias("num_segments"),
        "ingestion_date",
        "ingestion_timestamp",
        *carried,
    )


def newest_feeder_rows(conformed: DataFrame, per_date: bool = False) -> DataFrame:
    """Newest conformed utility 2 row per circuit (or per circuit and date).

    Newest = greatest delivery date, then load timestamp, then the measures
    in column order, all descending with NULLs last.
    """
    keys = ["circuit_id", "ingestion_date"] if per_date else ["circuit_id"]
    order = descending(["ingestion_date", "ingestion_timestamp"] + _FEEDER_TIE_BREAK)
    return latest_per_key(conformed, keys, order)


def circuits_from_feeders_df(feeders: DataFrame, now: _dt.datetime | None = None,
                             per_date: bool = False) -> DataFrame:
    """Utility 2 circuit rows: each circuit's newest row (or newest per delivery date)."""
    return _finish(newest_feeder_rows(conform_feeders(feeders), per_date), now)


def circuit_candidates(segments: DataFrame, feeders: DataFrame, now: _dt.datetime | None = None,
                       wanted: DataFrame | None = None) -> DataFrame:
    """One flagged circuit row per (circuit, utility, delivery date), failures kept.

    ``load_timestamp`` is the latest load stamp behind the row (utility 1:
    of the date's segments; utility 2: of the date's newest row) and
    ``source_rows`` the number of utility 1 segment rows behind it.  A
    recomputation of a (circuit, date) always sees at least the rows of an
    earlier one, so ordering by both makes the latest recomputation win a
    merge, whatever order the deliveries arrived in.

    With ``wanted``, only its (utility, circuit, date) rows are returned.
    They are picked after the rollup, which leaves far fewer rows to shuffle.
    """
    extra = ("load_timestamp", "source_rows")
    u1 = circuits_from_segments_df(segments, now, extra=extra)
    u2 = _finish(newest_feeder_rows(conform_feeders(feeders), per_date=True)
                 .withColumnRenamed("ingestion_timestamp", "load_timestamp")
                 .withColumn("source_rows", F.lit(1).cast("bigint")), now, extra=extra)
    if wanted is not None:
        u1, u2 = [rows.join(wanted.filter(F.col("utility_id") == utility).select("circuit_id", "ingestion_date"),
                            ["circuit_id", "ingestion_date"], "left_semi").select(*rows.columns)
                  for utility, rows in (("1", u1), ("2", u2))]
    return union_sources(u1, u2)


def silver_circuits_df(segments: DataFrame, feeders: DataFrame, now: _dt.datetime | None = None,
                       observation: Observation | None = None, per_date: bool = False) -> DataFrame:
    """Both utilities' circuits, with rows failing an expectation dropped.

    Pass an ``Observation`` to receive the number of rows failing each
    expectation once the result has been computed.  With ``per_date``,
    utility 2 keeps each circuit's newest row of every delivery date, as a
    refresh of each date on its own would.
    """
    rows = union_sources(circuits_from_segments_df(segments, now),
                         circuits_from_feeders_df(feeders, now, per_date))
    return expect_or_drop(rows, CIRCUIT_EXPECTATIONS, observation)


def current_circuits_df(silver: DataFrame) -> DataFrame:
    """One row per (circuit_id, utility_id): the latest delivery date wins."""
    # Silver has one row per circuit and date.
    return latest_per_key(silver, ["circuit_id", "utility_id"], descending(["ingestion_date"])).select(*CIRCUIT_COLUMNS)


def circuit_drop_counts_df(segments: DataFrame, feeders: DataFrame) -> DataFrame:
    """Rows failing each silver circuit expectation, as a table."""
    rows = union_sources(circuits_from_segments_df(segments), circuits_from_feeders_df(feeders))
    counts = rows.agg(F.count(F.lit(1)).alias("checked"),
                      *[F.count_if(~F.coalesce(F.expr(p), F.lit(False))).alias(r)
                        for r, p in CIRCUIT_EXPECTATIONS.items()])
    stack = ", ".join(f"'{r}', {r}" for r in CIRCUIT_EXPECTATIONS)
    return counts.selectExpr(f"stack({len(CIRCUIT_EXPECTATIONS)}, {stack}) AS (rule, failed)", "checked")


# Jobs over the feed tables under ``root``.

def circuits_from_segments(spark: SparkSession, root: str) -> DataFrame:
    """Utility 1 segments rolled up to one circuit row per feeder and date."""
    return circuits_from_segments_df(read_feed(spark, root, "u1_circuit_segments"))


def circuits_from_feeders(spark: SparkSession, root: str) -> DataFrame:
    """Utility 2 circuits conformed, newest row per circuit."""
    return circuits_from_feeders_df(read_feed(spark, root, "u2_circuits"))


def silver_circuits(spark: SparkSession, root: str) -> DataFrame:
    """Unified, validated circuits of both utilities."""
    return silver_circuits_df(read_feed(spark, root, "u1_circuit_segments"), read_feed(spark, root, "u2_circuits"))


def current_circuits(spark: SparkSession, root: str) -> DataFrame:
    """Current row per circuit and utility over all deliveries."""
    return current_circuits_df(silver_circuits(spark, root))


def circuit_drop_counts(spark: SparkSession, root: str) -> DataFrame:
    """Circuit rows failing each silver expectation."""
    return circuit_drop_counts_df(read_feed(spark, root, "u1_circuit_segments"),
                                  read_feed(spark, root, "u2_circuits"))
