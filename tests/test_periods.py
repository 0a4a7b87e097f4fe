"""Distinct ids of a period, merged from sketches, against exact counts."""

import pytest

from feederline.plans import periods
from feederline.sources.feeds import FEEDS
from tests.conftest import duckdb_rows


@pytest.mark.parametrize("scale", ["medium_root", "odd_root"])
def test_years_are_within_the_error_bound(spark, request, scale):
    root = request.getfixturevalue(scale)
    exact = " UNION ALL ".join(f"""
        SELECT '{name}', year(ingestion_date), count(DISTINCT ingestion_date),
               count(DISTINCT nullif(upper(trim({feed.id_column}, chr(9) || ' ')), '')) FROM {name} GROUP BY ALL"""
                               for name, feed in FEEDS.items())
    expected = {row[:2]: row[2:] for row in duckdb_rows(root, exact)[1]}
    found = periods.distinct_ids_by_year(spark, root).collect()
    assert {(r.feed, r.period): r.deliveries for r in found} == {key: value[0] for key, value in expected.items()}
    for r in found:
        assert r.distinct_ids == pytest.approx(expected[r.feed, r.period][1], rel=0.03, abs=1)


def test_a_period_counts_ids_of_several_deliveries_once(spark):
    rows = spark.createDataFrame([("a", "2025-01-01"), ("a ", "2025-02-01"), ("A\t", "2025-02-01"), ("b", "2025-02-01"),
                                  ("c", "2025-03-01"), (None, "2025-02-01"), (" ", "2025-02-01")],
                                 "Master_CDF string, day string").selectExpr("Master_CDF", "date(day) AS ingestion_date")
    sketches = periods.id_sketches({"u2_circuits": rows})
    found = periods.distinct_ids_between(sketches, "2025-01-01", "2025-02-28").collect()
    assert [(r.deliveries, r.distinct_ids) for r in found] == [(2, 2)]
    assert periods.distinct_ids_between(sketches, "2020-01-01", "2020-02-01").isEmpty()
