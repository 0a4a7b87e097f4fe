"""Descriptions of the six utility feeds and readers for their tables.

A feed is one (utility, entity) delivery stream.  Its description carries
the typed schema (the schema hints used when reading raw CSV), the column
holding the project or circuit id and the column naming the circuit a
project attaches to.  Adding a utility means adding descriptions here and a
conforming branch in ``plans``; no operator changes.

Feed tables live under a root folder as ``<root>/<feed name>.parquet``; the
root is always an argument.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from feederline.functions.columns import TECHNOLOGY_COLUMNS

_TYPES = {"STRING": StringType(), "INT": IntegerType(), "DOUBLE": DoubleType(),
          "TIMESTAMP": TimestampType(), "DATE": DateType()}

# Load stamps every feed row carries.
STAMPS = (("ingestion_timestamp", "TIMESTAMP"), ("ingestion_date", "DATE"))

# Utility 1 per-technology capacity columns, all MW.
_TECH = tuple((src, "DOUBLE") for src, _ in TECHNOLOGY_COLUMNS)

# Column layouts of the feeds' delivery files, in delivery order.
U1_CIRCUIT_SEGMENTS_COLUMNS = (
    ("row_num", "INT"), ("Circuits_Phase3_CIRCUIT", "STRING"), ("Circuits_Phase3_NUMPHASES", "INT"),
    ("Circuits_Phase3_OVERUNDER", "STRING"), ("Circuits_Phase3_PHASE", "STRING"), ("NYHCPV_csv_NSECTION", "STRING"),
    ("NYHCPV_csv_NFEEDER", "STRING"), ("NYHCPV_csv_NVOLTAGE", "DOUBLE"), ("NYHCPV_csv_NMAXHC", "DOUBLE"),
    ("NYHCPV_csv_NMAPCOLOR", "STRING"), ("NYHCPV_csv_FFEEDER", "STRING"), ("NYHCPV_csv_FVOLTAGE", "DOUBLE"),
    ("NYHCPV_csv_FMAXHC", "DOUBLE"), ("NYHCPV_csv_FMINHC", "DOUBLE"), ("NYHCPV_csv_FHCADATE", "TIMESTAMP"),
    ("NYHCPV_csv_FNOTES", "STRING"), ("Shape_Length", "DOUBLE"),
)
U1_INSTALLED_DER_COLUMNS = (
    ("ProjectID", "STRING"), ("ProjectType", "STRING"), ("NamePlateRating", "DOUBLE"),
    ("TotalChargesCESIR", "DOUBLE"), ("TotalChargesConstruction", "DOUBLE"), ("CESIR_EST", "DOUBLE"),
    ("SystemUpgrade_EST", "DOUBLE"), ("ProjectCircuitID", "STRING"), ("Hybrid", "STRING"),
) + _TECH
U1_PLANNED_DER_COLUMNS = (
    ("ProjectType", "STRING"), ("NamePlateRating", "DOUBLE"), ("InServiceDate", "STRING"),
    ("ProjectStatus", "STRING"), ("ProjectID", "STRING"), ("CompletionDate", "STRING"),
    ("ProjectCircuitID", "STRING"), ("Hybrid", "STRING"),
) + _TECH
U2_CIRCUITS_COLUMNS = (
    ("Master_CDF", "STRING"), ("feeder_voltage", "DOUBLE"), ("feeder_max_hc", "DOUBLE"), ("feeder_min_hc", "DOUBLE"),
    ("feeder_dg_connected_since_refresh", "DOUBLE"), ("hca_refresh_date", "STRING"), ("color", "STRING"),
    ("shape_length", "DOUBLE"),
)
U2_INSTALLED_DER_COLUMNS = (
    ("DER_ID", "STRING"), ("SERVICE_STREET_ADDRESS", "STRING"), ("DER_TYPE", "STRING"),
    ("DER_NAMEPLATE_RATING", "DOUBLE"), ("DER_INTERCONNECTION_LOCATION", "STRING"), ("INTERCONNECTION_COST", "DOUBLE"),
)
U2_PLANNED_DER_COLUMNS = (
    ("DER_TYPE", "STRING"), ("DER_NAMEPLATE_RATING", "DOUBLE"), ("INVERTER_NAMEPLATE_RATING", "DOUBLE"),
    ("PLANNED_INSTALLATION_DATE", "STRING"), ("DER_STATUS", "STRING"), ("DER_STATUS_RATIONALE", "STRING"),
    ("TOTAL_MW_FOR_SUBSTATION", "DOUBLE"), ("INTERCONNECTION_QUEUE_REQUEST_ID", "STRING"),
    ("INTERCONNECTION_QUEUE_POSITION", "STRING"), ("DER_INTERCONNECTION_LOCATION", "STRING"),
)


def _struct(columns) -> StructType:
    return StructType([StructField(name, _TYPES[kind], True) for name, kind in columns])


@dataclass(frozen=True)
class Feed:
    """One delivery feed: a utility's deliveries of one entity."""

    name: str            # table name of the feed
    utility_id: str      # '1' or '2'
    data_type: str       # 'circuits', 'install_der' or 'planned_der'
    columns: tuple       # (name, type) of a delivery file's columns, in order
    id_column: str       # project id, or circuit id for circuit feeds
    circuit_column: str  # the circuit the row belongs to

    @property
    def ddl(self) -> str:
        """Delivery columns as Spark DDL (the schema hints of a raw delivery)."""
        return ", ".join(f"{name} {kind}" for name, kind in self.columns)

    @property
    def schema(self) -> StructType:
        """Delivery columns plus the two load stamps."""
        return _struct(self.columns + STAMPS)

    @property
    def delivery_schema(self) -> StructType:
        """Columns of a delivery file, without load stamps."""
        return _struct(self.columns)


FEEDS: dict[str, Feed] = {
    f.name: f
    for f in [
        Feed("u1_circuit_segments", "1", "circuits", U1_CIRCUIT_SEGMENTS_COLUMNS,
             "NYHCPV_csv_NFEEDER", "NYHCPV_csv_NFEEDER"),
        Feed("u2_circuits", "2", "circuits", U2_CIRCUITS_COLUMNS, "Master_CDF", "Master_CDF"),
        Feed("u1_installed_der", "1", "install_der", U1_INSTALLED_DER_COLUMNS, "ProjectID", "ProjectCircuitID"),
        Feed("u1_planned_der", "1", "planned_der", U1_PLANNED_DER_COLUMNS, "ProjectID", "ProjectCircuitID"),
        Feed("u2_installed_der", "2", "install_der", U2_INSTALLED_DER_COLUMNS, "DER_ID",
             "DER_INTERCONNECTION_LOCATION"),
        Feed("u2_planned_der", "2", "planned_der", U2_PLANNED_DER_COLUMNS, "INTERCONNECTION_QUEUE_REQUEST_ID",
             "DER_INTERCONNECTION_LOCATION"),
    ]
}

CIRCUIT_FEEDS = ("u1_circuit_segments", "u2_circuits")
PROJECT_FEEDS = ("u1_installed_der", "u2_installed_der", "u1_planned_der", "u2_planned_der")


def feed_path(root: str, name: str) -> str:
    """Location of a feed table under ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_feed(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Batch read of a feed table's whole contents."""
    return spark.read.parquet(feed_path(root, name))


def read_feeds(spark: SparkSession, root: str, names=None) -> dict[str, DataFrame]:
    """Batch reads of several feed tables, by name."""
    names = list(FEEDS) if names is None else list(names)
    return {n: read_feed(spark, root, n) for n in names}


def stream_feed(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Incremental read of a feed table: each new file is a new delivery."""
    return stream_parquet(spark, feed_path(root, name), FEEDS[name].schema, max_files_per_trigger)


def stream_parquet(spark: SparkSession, path: str, schema: StructType,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Incremental read of Parquet files under ``path``; each run sees only new files.

    ``path`` may be a folder (a landing zone or a partitioned table) or a
    single file, which is matched by name inside its folder.
    """
    from feederline.sources.storage import is_dir

    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_dir(spark, path):
        return reader.parquet(path)
    folder, _, name = path.rstrip("/").rpartition("/")
    return reader.option("basePath", folder).parquet(f"{folder}/{name[:-1]}[{name[-1]}]")
