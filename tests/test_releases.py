"""Circuit documents and release changes against reference SQL, and their laws on small rows made up here."""

import math

import pytest
from pyspark.sql import functions as F

from feederline.plans import releases
from feederline.plans.releases_sql import CIRCUIT_DOCUMENTS_SQL, RELEASE_CHANGES_SQL
from tests.conftest import assert_matches_sql, duckdb_rows


@pytest.mark.parametrize("scale", ["medium_root", "odd_root"])
def test_circuit_documents(spark, request, scale):
    root = request.getfixturevalue(scale)
    documents = releases.circuit_documents(spark, root).cache()
    rows = documents.select("utility_id", "circuit_id", "voltage_kv", F.posexplode("projects").alias("place", "p"))
    sql = f"""SELECT utility_id, circuit_id, voltage_kv, CAST(place - 1 AS INTEGER) AS place, unnest(projects[place])
              FROM (SELECT *, unnest(range(1, len(projects) + 1)) AS place FROM ({CIRCUIT_DOCUMENTS_SQL}))"""
    assert_matches_sql(rows.select("utility_id", "circuit_id", "voltage_kv", "place", "p.*"), root, sql)
    assert documents.filter("projects is null").isEmpty()
    assert documents.count() == len(duckdb_rows(root, CIRCUIT_DOCUMENTS_SQL)[1])


@pytest.mark.parametrize("scale", ["medium_root", "odd_root"])
def test_release_changes(spark, request, scale):
    root = request.getfixturevalue(scale)
    assert_matches_sql(releases.release_changes(spark, root), root, RELEASE_CHANGES_SQL)


def test_equal_dates_change_nothing(spark, odd_root):
    assert releases.release_changes(spark, odd_root, "2026-01-01", "2026-01-01").isEmpty()


def test_table_changes_compare_values(spark):
    schema = "utility_id string, id string, mw double, name string, ingestion_date int"
    old = [("1", "same", math.nan, None, 1), ("1", "rounded", 0.3, "a", 1), ("1", "number", math.nan, "a", 1),
           ("1", "text", 1.0, None, 1), ("1", "gone", 1.0, "a", 1)]
    new = [("1", "same", math.nan, None, 2), ("1", "rounded", 0.1 + 0.2, "a", 2), ("1", "number", 5.0, "a", 2),
           ("1", "text", 2.0, "", 2), ("2", "same", 1.0, "a", 2)]
    found = releases.table_changes(spark.createDataFrame(old, schema), spark.createDataFrame(new, schema), "row", "id")
    assert {(r.utility_id, r.id): (r.change, r.changed_columns) for r in found.collect()} == {
        ("1", "number"): ("changed", ["mw"]), ("1", "text"): ("changed", ["mw", "name"]), ("2", "same"): ("added", None)}
