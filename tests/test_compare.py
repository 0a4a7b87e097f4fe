"""Row-level differences between two copies of a table, on small rows made up here."""

import math
import re

from feederline.operators.compare import row_differences


def test_lost_doubled_and_altered_rows_are_named(spark):
    schema = "day int, id string, mw double, note string"
    rows = [(1, "same", math.nan, None), (1, "same", math.nan, None), (1, "lost", 1.0, "a"), (1, "doubled", 1.0, "a"),
            (2, "altered", 1.0, None), (2, None, None, "a"), (None, "undated", 1.0, ""), (3, "swapped", None, "b")]
    found = [rows[0], rows[1], rows[3], rows[3], (2, "altered", 1.5, None), rows[5], (None, "undated", 1.0, None),
             (3, "swapped", None, "b")]
    expected, stored = spark.createDataFrame(rows, schema), spark.createDataFrame(found, schema)
    differences = {("lost", 1, 0), ("doubled", 0, 1), ("altered", 1, 1), ("undated", 1, 1)}
    for parts in (1, 4096):
        named = row_differences(expected, stored, ["day", "id"], parts).collect()
        assert {(r.id, r.lost, r.extra) for r in named} == differences
    exchanged = row_differences(stored, expected, ["day", "id"]).collect()
    assert {(r.id, r.extra, r.lost) for r in exchanged} == differences
    assert row_differences(expected, expected.repartition(2), ["day"]).isEmpty()
    assert row_differences(expected.limit(0), stored, ["day"]).selectExpr("sum(extra)").first()[0] == len(found)


def test_many_faults_shuffle_no_whole_rows(spark):
    rows = spark.range(400).selectExpr("1 AS day", "id", "repeat('long text ', 50) AS note", "id % 7 AS mw")
    found = row_differences(rows, rows.withColumn("mw", rows.mw + 1), ["day", "id"])
    assert found.selectExpr("sum(lost)", "sum(extra)").first() == (400, 400)
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert not [line for line in re.findall("(?:Join|Aggregate).*", plan) if "note" in line]
