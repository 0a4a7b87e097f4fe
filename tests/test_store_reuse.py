"""Stores that are used again: other streams, unchanged clocks, late deliveries, restarts. All rows are made up."""

import datetime as dt
from feederline.plans import analytics
from feederline.sources.feeds import FEEDS
from feederline.sources.storage import OPEN_FILES, unsorted_writes

NOW = dt.datetime(2030, 1, 1)


def deliver(spark, folder, name, day, *rows, hour=8):
    """Append one file with the given columns of a feed to its landing folder."""
    schema = FEEDS[name].schema
    stamp = {"ingestion_date": day, "ingestion_timestamp": dt.datetime(day.year, day.month, day.day, hour)}
    spark.createDataFrame([tuple((row | stamp).get(f.name) for f in schema) for row in rows], schema).coalesce(1).write.mode(
        "append").parquet(f"{folder}/{name}")
    return f"{folder}/{name}"


def test_penetration_needs_no_distinct_count(spark, small_root):
    plan = analytics.der_penetration(spark, small_root)._jdf.queryExecution().optimizedPlan().toString()
    assert "distinct" not in plan.lower()


def files_of(folder):
    return {p: p.stat().st_mtime_ns for p in folder.rglob("*.parquet")}


def test_unsorted_writes_give_the_setting_back(spark, tmp_path):
    before = spark.conf.get(OPEN_FILES)
    with unsorted_writes(spark):
        assert int(spark.conf.get(OPEN_FILES)) > 0
        spark.range(9).selectExpr("id", "id % 3 as part").write.partitionBy("part").parquet(f"{tmp_path}/rows")
    assert spark.conf.get(OPEN_FILES) == before and spark.read.parquet(f"{tmp_path}/rows").count() == 9
