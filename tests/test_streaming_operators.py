"""General streaming operators on small files written by the test (values made up for the test)."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.errors import StreamingQueryException

from feederline.functions.columns import cast_date
from feederline.sources.feeds import FEEDS
from feederline.streaming.operators import enrich_stream, stream_csv

SCHEMA = "DER_ID string, SERVICE_STREET_ADDRESS string, DER_TYPE string, DER_NAMEPLATE_RATING double, " \
         "DER_INTERCONNECTION_LOCATION string, INTERCONNECTION_COST double"
HEADER = "DER_ID,SERVICE_STREET_ADDRESS,DER_TYPE,DER_NAMEPLATE_RATING,DER_INTERCONNECTION_LOCATION,INTERCONNECTION_COST"


def write(folder, name, lines):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w") as f:
        f.write("\n".join(lines) + "\n")


def collect_stream(stream, checkpoint):
    seen = []
    query = (stream.writeStream.foreachBatch(lambda df, _: seen.extend(df.collect()))
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    return seen


def test_csv_stream_types_values_and_keeps_ids(spark):
    base = tempfile.mkdtemp(prefix="feederline-csv-")
    write(f"{base}/in", "d1.csv", [HEADER, "DER-000000001,1 Main St,Solar,1.5,0001234_02,100.0",
                                   "DER-000000002,,PV,abc,0001234_02,"])
    rows = collect_stream(stream_csv(spark, f"{base}/in", FEEDS["u2_installed_der"].delivery_schema,
                                     with_source_file=True), f"{base}/ck")
    got = {r.DER_ID: r for r in rows}
    assert got["DER-000000001"].DER_NAMEPLATE_RATING == 1.5
    assert got["DER-000000002"].DER_NAMEPLATE_RATING is None
    assert got["DER-000000001"].DER_INTERCONNECTION_LOCATION == "0001234_02"
    assert got["DER-000000001"].source_file.endswith("d1.csv")


def test_csv_stream_refuses_a_reordered_header(spark):
    base = tempfile.mkdtemp(prefix="feederline-csv-")
    cols = HEADER.split(",")
    write(f"{base}/in", "d2.csv", [",".join(reversed(cols)), "1.0,0001,PV,2.0,x,DER-9"])
    with pytest.raises(StreamingQueryException):
        collect_stream(stream_csv(spark, f"{base}/in", FEEDS["u2_installed_der"].delivery_schema), f"{base}/ck")


def test_enrich_stream_keeps_unmatched_rows(spark):
    base = tempfile.mkdtemp(prefix="feederline-enrich-")
    spark.createDataFrame([("P1", "C1"), ("P2", "C9")], "project_id string, circuit_id string") \
        .write.parquet(f"{base}/in")
    static = spark.createDataFrame([("C1", 5.0)], "circuit_id string, max_hosting_capacity_mw double")
    stream = spark.readStream.schema("project_id string, circuit_id string").parquet(f"{base}/in")
    rows = {r.project_id: r.max_hosting_capacity_mw
            for r in collect_stream(enrich_stream(stream, static, ["circuit_id"]), f"{base}/ck")}
    assert rows == {"P1": 5.0, "P2": None}


def test_cast_date(spark):
    df = spark.createDataFrame([("2026-06-15",), ("2026-06-15 10:00:00",), ("06/15/2026",)], "t string")
    assert [r.d for r in df.select(cast_date("t").alias("d")).collect()] == [dt.date(2026, 6, 15),
                                                                              dt.date(2026, 6, 15), None]
