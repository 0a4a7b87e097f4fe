"""Shifts between deliveries against exact distributions, and a unit error made up here."""

import math

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from feederline.plans import shifts
from feederline.sources.feeds import FEEDS, feed_path, read_feed


def exact(values, before):
    """Greatest difference between the shares of values up to any number."""
    points = np.concatenate([values, before])
    shares = [np.searchsorted(np.sort(side), points, "right") / len(side) for side in (values, before)]
    return np.abs(shares[0] - shares[1]).max()


@pytest.mark.parametrize("scale", ["medium_root", "odd_root"])
def test_shifts_equal_exact_distributions(spark, request, scale):
    root = request.getfixturevalue(scale)
    found = {(r.feed, r.column, r.ingestion_date): r for r in shifts.delivery_shifts(spark, root).collect()}
    expected = 0
    for name, feed in FEEDS.items():
        table = pq.read_table(feed_path(root, name)).to_pandas()
        for column in (c for c, kind in feed.columns if kind == "DOUBLE"):
            for day in sorted(table["ingestion_date"].unique()):
                row = found[name, column, day]
                now, before = (table.loc[part, column].dropna().to_numpy()
                               for part in (table["ingestion_date"] == day, table["ingestion_date"] < day))
                assert (row.value_count, row.earlier_count) == (len(now), len(before))
                expected += 1
                if len(now):
                    below, upto = (np.searchsorted(np.sort(now), row.median, side) for side in ("left", "right"))
                    assert below - 0.01 * len(now) - 1 <= len(now) / 2 <= upto + 0.01 * len(now) + 1
                if not len(now) or not len(before):
                    assert row.shift is None and row.shifted is None
                    continue
                shift = exact(now, before)
                assert row.shift == pytest.approx(shift, abs=0.02)
                limit = max(0.25, 2 * math.sqrt(1 / len(now) + 1 / len(before)))
                assert row.shifted == (shift > limit) or abs(shift - limit) <= 0.02
    assert expected == len(found)


def test_a_delivery_in_another_unit_is_flagged_alone(spark, medium_root):
    rows = read_feed(spark, medium_root, "u2_circuits")
    wrong = F.col("ingestion_date") == "2025-09-01"
    rows = rows.withColumn("feeder_max_hc", F.col("feeder_max_hc") * F.when(wrong, 1000).otherwise(1))
    flagged = shifts.distribution_shifts(shifts.delivery_sketches(rows, "u2_circuits")).filter("shifted")
    assert [(r.column, str(r.ingestion_date)) for r in flagged.collect()] == [("feeder_max_hc", "2025-09-01")]
