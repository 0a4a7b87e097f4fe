"""Operators on small rows built here; all rows are made up for the test."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from feederline.functions.columns import (
    days_from,
    der_category,
    pack_technology_json,
    parse_iso_date,
    parse_iso_date_prefix,
    parse_offset_stamp,
    parse_us_date,
    parse_us_timestamp,
    standardize_technology,
    sum_null_as_zero,
    utc_date,
)
from feederline.operators.aggregates import (
    capacity_by_group,
    distinct_values,
    duplicate_keys,
    segment_load_profile,
    utilization_percent,
)
from feederline.operators.dedup import descending, latest_per_key, newest_loads
from feederline.operators.quality import (
    clean_key,
    drop_blank,
    expect_or_drop,
    filter_bounds,
    filter_future,
    filter_horizon,
    filter_status,
    flag_quality,
    parse_positive,
)
from feederline.operators.unions import union_sources, union_tagged


def column(spark, kind, *values):
    return spark.createDataFrame([(v,) for v in values], f"x {kind}")


def values(df, expression):
    return [r[0] for r in df.select(expression).collect()]


def test_segments_add_up_per_circuit_and_null_measures_are_left_out(spark):
    rows = [("north", "a", 4.0, 0.5, 8.0, 2.0), ("north", "b", 4.0, 0.25, 4.0, None), ("south", "a", 13.0, None, 0.0, 1.0)]
    segments = spark.createDataFrame(rows, "circuit_id string, segment_id string, voltage_kv double, "
                                           "length_km double, capacity_mva double, load_mva double")
    profile = segment_load_profile(segments)
    north, south = sorted(profile.collect(), key=lambda r: r.circuit_id)
    assert (north.total_length_km, north.total_capacity_mva, north.avg_load_mva, north.segment_count) == (0.75, 12.0, 2.0, 2)
    assert (south.total_length_km, south.segment_count) == (None, 1)
    shares = {r.circuit_id: r.utilization_pct for r in utilization_percent(profile).collect()}
    assert shares["north"] == pytest.approx(100 / 6) and shares["south"] is None


def test_unions_keep_repeated_rows_and_their_keys_are_reported(spark):
    left = spark.createDataFrame([("p", 7), ("q", 8), (None, 9)], "id string, n int")
    right = spark.createDataFrame([(70, "p"), (90, None)], "n int, id string")
    both = union_sources(left, right)
    assert sorted(r.n for r in both.collect()) == [7, 8, 9, 70, 90]
    assert "p" in {r.id for r in duplicate_keys(both, ["id"]).collect()}
    assert duplicate_keys(left, ["id"]).count() == 0


def test_tagged_union_fills_missing_columns(spark):
    paid = spark.createDataFrame([("k1", 12.5)], "id string, paid double")
    due = spark.createDataFrame([("k2", "soon")], "id string, due string")
    rows = {r.id: (r.paid, r.due, r.side) for r in union_tagged({"L": paid, "R": due}, "side").collect()}
    assert rows == {"k1": (12.5, None, "L"), "k2": (None, "soon", "R")}


def test_blank_ids_go_and_others_keep_their_spaces(spark):
    ids = column(spark, "string", "  north", "north\t", "     ", "", None)
    assert values(drop_blank(ids, "x"), "x") == ["  north", "north\t"]
    assert values(clean_key(ids, "x", "key"), "key") == ["north", "north\t"]


def test_bounds_can_include_their_limit(spark):
    numbers = column(spark, "double", -0.5, 0.0, 0.5, None)
    assert values(filter_bounds(numbers, {"x": (">", 0.0)}), "x") == [0.5]
    assert values(filter_bounds(numbers, {"x": (">=", 0.0)}), "x") == [0.0, 0.5]
    pairs = spark.createDataFrame([(1.0, 1.0), (1.0, -1.0), (-1.0, 1.0)], "a double, b double")
    assert filter_bounds(pairs, {"a": (">", 0.0), "b": (">", 0.0)}).count() == 1


def test_only_positive_numbers_are_parsed(spark):
    texts = column(spark, "string", "0.125", "1e2", "-7", "0", "seven", "", None)
    assert values(parse_positive(texts, "x", "n"), "n") == [0.125, 100.0]


def test_iso_dates_are_strict(spark):
    texts = column(spark, "string", "2031-07-04", "2032-02-29", "2031-02-29", "2031-7-4", "04.07.2031", None)
    assert values(texts, parse_iso_date("x")) == [dt.date(2031, 7, 4), dt.date(2032, 2, 29), None, None, None, None]


def test_only_a_time_may_follow_a_date(spark):
    good = column(spark, "string", "2031-07-04", "2031-07-04 23:59", "2031-07-04T01:02:03.5Z", "2031-07-04 00:00:00+02")
    assert set(values(good, parse_iso_date_prefix("x"))) == {dt.date(2031, 7, 4)}
    bad = column(spark, "string", "2031-07-04 or later", "2031-07-04 ", "2031-07-04x", "2031-07", "2031-06-31 10:00", "none")
    assert set(values(bad, parse_iso_date_prefix("x"))) == {None}


def test_us_dates_need_two_digits_and_times_no_seconds(spark):
    assert values(column(spark, "string", "11/09/2031", "11/9/2031", "31/12/2031"), parse_us_date("x")) == [
        dt.date(2031, 11, 9), None, None]
    assert values(column(spark, "string", "11/09/2031 18:45", "11/09/2031 18:45:01", "11/09/2031"), parse_us_timestamp("x")) == [
        dt.datetime(2031, 11, 9, 18, 45), None, None]


def test_offsets_move_stamps_to_their_utc_date(spark):
    stamps = column(spark, "string", "2031/05/01 01:30:00Z", "2031/05/01 01:30:00+02", "2031/05/01 22:30:00-0330")
    assert values(stamps, utc_date(parse_offset_stamp("x"))) == [dt.date(2031, 5, 1), dt.date(2031, 4, 30), dt.date(2031, 5, 2)]
    other = column(spark, "string", "2031/05/01 01:30:00z", "2031/05/01 01:30:00", "2031/05/01 01:30:00+02:00", "2031/05/01", None)
    assert set(values(other, utc_date(parse_offset_stamp("x")))) == {None}


def test_utc_date_ignores_the_session_zone(spark):
    stamps = spark.range(1).select(F.timestamp_seconds(F.lit(86_400 * 100 - 60)).alias("x"))
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        found = set()
        for other in ("UTC", "Asia/Tokyo", "America/Lima"):
            spark.conf.set("spark.sql.session.timeZone", other)
            found |= set(values(stamps, utc_date("x")))
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert found == {dt.date(1970, 4, 10)}


def test_technology_names_group_and_unknown_ones_stay(spark):
    names = column(spark, "string", "pv", "PV", "solar", "bess", "WIND", "tidal", " pv", None)
    groups = names.select(standardize_technology("x").alias("t"))
    assert {r.t for r in distinct_values(groups, ["t"]).collect()} >= {"Solar", "Battery", "Wind", "tidal", " pv"}
    assert groups.filter("t = 'Solar'").count() == 3


def test_capacity_per_group(spark):
    rows = [("hydro", 3.0), ("hydro", 5.0), ("tidal", 0.5), ("hydro", None)]
    found = {r.kind: r for r in capacity_by_group(spark.createDataFrame(rows, "kind string, mw double"), ["kind"], "mw").collect()}
    assert (found["hydro"].total_capacity, found["hydro"].mean_capacity) == (8.0, 4.0)
    assert (found["tidal"].total_capacity, found["tidal"].group_rows) == (0.5, 1)


def test_horizon_and_future_around_a_day(spark):
    day = dt.date(2031, 3, 10)
    days = column(spark, "date", *(day + dt.timedelta(n) for n in (-400, -1, 1, 30, 31)), None)
    assert values(days, days_from("x", "2031-03-10")) == [-400, -1, 1, 30, 31, None]
    assert values(filter_horizon(days, "x", "2031-03-10", 30), days_from("x", "2031-03-10")) == [-400, -1, 1, 30]
    assert values(filter_future(days, "x", "2031-03-10"), days_from("x", "2031-03-10")) == [1, 30, 31]


def test_statuses_match_exactly(spark):
    statuses = column(spark, "string", "Approved", "approved", "Approved ", "Planned", "Withdrawn", None)
    assert sorted(values(filter_status(statuses, "x"), "x")) == ["Approved", "Planned"]


def test_newest_row_and_newest_loads_per_key(spark):
    rows = [("k", 5, "old"), ("k", 9, "tie b"), ("k", 9, "tie a"), ("m", None, "only")]
    df = spark.createDataFrame(rows, "k string, load int, v string")
    assert sorted(values(newest_loads(df, ["k"], ["load"]), "v")) == ["only", "tie a", "tie b"]
    assert sorted(values(latest_per_key(df, ["k"], descending(["load", "v"])), "v")) == ["only", "tie b"]


def test_expectations_drop_rows_and_count_each_failure(spark):
    from pyspark.sql import Observation

    seen = Observation("checks")
    rows = spark.createDataFrame([(1, 1), (1, None), (None, 5), (None, None), (2, 9)], "a int, b int")
    kept = expect_or_drop(rows, {"has_a": "a IS NOT NULL", "small_b": "b < 8"}, seen).collect()
    assert [tuple(r) for r in kept] == [(1, 1)]
    assert seen.get == {"checked": 5, "has_a": 2, "small_b": 3}


def test_an_unknown_condition_is_invalid(spark):
    numbers = column(spark, "int", 4, -4, None)
    assert values(numbers, flag_quality(F.col("x") > 0)) == ["VALID", "INVALID", "INVALID"]


def test_sums_and_json_of_missing_values(spark):
    costs = spark.createDataFrame([(None, None), (40.0, None), (1.0, 2.0)], "a double, b double")
    assert values(costs, sum_null_as_zero("a", "b")) == [0.0, 40.0, 3.0]
    assert values(costs, pack_technology_json([("a", "first"), ("b", "second")])) == [
        "{}", '{"first":40.0}', '{"first":1.0,"second":2.0}']


def test_categories_of_projects(spark):
    rows = spark.createDataFrame([("INSTALLED", "Cancelled"), ("PLANNED", "IN_PROGRESS"), ("PLANNED", "in_progress")],
                                 "side string, status string")
    assert values(rows, der_category("side", "status")) == ["OPERATIONAL", "PIPELINE", "FUTURE"]
