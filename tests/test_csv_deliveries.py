"""CSV deliveries with changing headers; all files are made up."""

import datetime as dt
import gzip

from feederline.plans.deliveries import column_mismatches


def test_swapped_values_and_double_loads_are_mismatches(spark):
    def mismatches(*rows):
        loaded = spark.createDataFrame(rows, "a string, b int")
        return {r.column: r.mismatches for r in column_mismatches(source, loaded, ["a", "b"]).collect()}

    source = spark.createDataFrame([("x", 1), ("y", 2), (None, 3)], "a string, b int")
    assert mismatches((None, 3), ("y", 2), ("x", 1)) == {"a": 0, "b": 0}
    assert min(mismatches(("x", 2), ("y", 1), (None, 3)).values()) > 0
    assert min(mismatches(*[("x", 1), ("y", 2), (None, 3)] * 2).values()) > 0
    assert mismatches(("x", 1), ("y", 5), (None, 3)) == {"a": 2, "b": 4}
