"""Edge cases of the published semantics, on raw feed rows built here (values made up for the test)."""

import datetime as dt

from feederline.plans.analytics import KEYS
from feederline.plans.circuits import circuits_from_segments_df, current_circuits_df, silver_circuits_df
from feederline.plans.gold import gold_circuit_der_df, gold_circuit_df
from feederline.plans.history import change_history_df, circuit_deliveries
from feederline.plans.projects import rejected_planned_df, silver_installed_df, silver_planned_df
from feederline.sources.feeds import FEEDS

D1, D2 = dt.date(2026, 1, 1), dt.date(2026, 2, 1)


def at(day, hour):
    return dt.datetime(day.year, day.month, day.day, hour, 0)


def feed(spark, name, rows):
    """A feed table from partial rows; unspecified columns are NULL."""
    schema = FEEDS[name].schema
    full = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(full, schema)


def empty(spark, name):
    return feed(spark, name, [])


def installed_u1(pid, circuit, rating, day, hour=8, **kw):
    return dict(ProjectID=pid, ProjectCircuitID=circuit, NamePlateRating=rating, ingestion_date=day,
                ingestion_timestamp=at(day, hour), **kw)


def planned_u1(pid, circuit, rating, day, hour=8, **kw):
    return dict(ProjectID=pid, ProjectCircuitID=circuit, NamePlateRating=rating, ingestion_date=day,
                ingestion_timestamp=at(day, hour), **kw)


def segment(feeder, section, length, cap, day, hour=8):
    return dict(NYHCPV_csv_NFEEDER=feeder, NYHCPV_csv_NSECTION=section, Shape_Length=length,
                NYHCPV_csv_FMAXHC=cap, ingestion_date=day, ingestion_timestamp=at(day, hour))


def test_same_day_reload_later_stamp_wins_in_any_order(spark):
    for rows in ([installed_u1("P1", "F1", 1.0, D1, 10), installed_u1("P1", "F1", 2.0, D1, 12)],
                 [installed_u1("P1", "F1", 2.0, D1, 12), installed_u1("P1", "F1", 1.0, D1, 10)]):
        got = silver_installed_df(feed(spark, "u1_installed_der", rows), empty(spark, "u2_installed_der")).collect()
        assert [r.nameplate_rating_mw for r in got] == [2.0]


def test_reload_doubles_length_not_segments_and_partial_load_replaces(spark):
    rows = [segment("F1", "a", 1.0, 5.0, D1, 8), segment("F1", "b", 2.0, 5.0, D1, 8),
            segment("F1", "a", 1.0, 5.0, D1, 12), segment("F1", "b", 2.0, 5.0, D1, 12),
            segment("F1", "a", 1.0, 5.0, D2, 8)]
    segs = feed(spark, "u1_circuit_segments", rows)
    by_day = {r.ingestion_date: r for r in circuits_from_segments_df(segs).collect()}
    assert (by_day[D1].shape_length, by_day[D1].num_segments) == (6.0, 2)
    current = current_circuits_df(silver_circuits_df(segs, empty(spark, "u2_circuits"))).collect()
    assert [(r.shape_length, r.num_segments) for r in current] == [(1.0, 1)]


def test_null_capacity_newest_row(spark):
    u2 = feed(spark, "u2_circuits", [
        dict(Master_CDF="C9", feeder_max_hc=5.0, ingestion_date=D1, ingestion_timestamp=at(D1, 8)),
        dict(Master_CDF="C9", feeder_max_hc=None, ingestion_date=D2, ingestion_timestamp=at(D2, 8))])
    u1 = feed(spark, "u1_circuit_segments", [segment("F1", "a", 1.0, 5.0, D1), segment("F1", "a", 1.0, None, D2)])
    silver = silver_circuits_df(u1, u2).collect()
    assert [(r.circuit_id, r.ingestion_date) for r in silver] == [("F1", D1)]
    assert {r.data_quality_flag for r in silver} == {"VALID"}

    class _Layers:
        def feed(self, name):
            return {"u1_circuit_segments": u1, "u2_circuits": u2}[name]

    history = change_history_df(circuit_deliveries(_Layers())).collect()
    assert {(r.circuit_id, r.valid_from, r.max_hosting_capacity_mw) for r in history} == {("F1", D1, 5.0),
                                                                                         ("C9", D1, 5.0)}


def test_padded_circuit_ids_and_null_counts(spark):
    segs = feed(spark, "u1_circuit_segments", [segment(" F1 ", "a", 1.0, 5.0, D1), segment("F2", "a", 1.0, 5.0, D1)])
    current = current_circuits_df(silver_circuits_df(segs, empty(spark, "u2_circuits")))
    installed = silver_installed_df(feed(spark, "u1_installed_der", [
        installed_u1("P1", "F1", 1.0, D1), installed_u1("P2", " F1", 1.0, D1)]), empty(spark, "u2_installed_der"))
    planned = silver_planned_df(empty(spark, "u1_planned_der"), empty(spark, "u2_planned_der"))
    gold = {r.circuit_id: r for r in gold_circuit_df(current, installed, planned).collect()}
    assert gold["F1"].installed_der_count == 1 and gold["F1"].planned_der_count is None
    assert gold["F2"].installed_der_count is None


def test_planned_null_ids_are_rejected_and_blank_ids_kept(spark):
    rows = [planned_u1(None, "F1", 1.0, D1), planned_u1("  ", "F1", 1.0, D1)]
    u1, u2 = feed(spark, "u1_planned_der", rows), empty(spark, "u2_planned_der")
    current = silver_planned_df(u1, u2).collect()
    assert [(r.project_id, r.data_quality_flag) for r in current] == [("  ", "VALID")]
    assert [r.reason for r in rejected_planned_df(u1, u2).collect()] == ["null_project_id"]


def test_installed_wins_same_day_and_later_planned_wins(spark):
    inst = feed(spark, "u1_installed_der", [installed_u1("P1", "F1", 1.0, D1)])
    for planned_day, status in ((D1, "INSTALLED"), (D2, "PLANNED")):
        plan = feed(spark, "u1_planned_der", [planned_u1("P1", "F1", 1.0, planned_day, ProjectStatus="APPROVED")])
        der = gold_circuit_der_df(silver_installed_df(inst, empty(spark, "u2_installed_der")),
                                  silver_planned_df(plan, empty(spark, "u2_planned_der"))).collect()
        assert [r.der_status for r in der] == [status]


def test_category_is_case_sensitive(spark):
    rows = [planned_u1(f"P{i}", "F1", 1.0, D1, ProjectStatus=s)
            for i, s in enumerate(["APPROVED", "IN_PROGRESS", "Approved", None, "Cancelled"])]
    der = gold_circuit_der_df(silver_installed_df(empty(spark, "u1_installed_der"), empty(spark, "u2_installed_der")),
                              silver_planned_df(feed(spark, "u1_planned_der", rows), empty(spark, "u2_planned_der")))
    got = {r.project_id: r.der_category for r in der.collect()}
    assert got == {"P0": "PIPELINE", "P1": "PIPELINE", "P2": "FUTURE", "P3": "FUTURE", "P4": "FUTURE"}


def test_unknown_costs_and_nan_ratings(spark):
    u1 = feed(spark, "u1_installed_der", [installed_u1("P1", "F1", float("nan"), D1)])
    u2 = feed(spark, "u2_installed_der", [dict(DER_ID="D1", DER_NAMEPLATE_RATING=0.0, ingestion_date=D1,
                                               ingestion_timestamp=at(D1, 8))])
    got = {r.utility_id: r for r in silver_installed_df(u1, u2).collect()}
    assert got["1"].interconnection_cost == 0.0 and got["2"].interconnection_cost is None
    assert got["1"].data_quality_flag == "VALID" and got["2"].data_quality_flag == "INVALID"


def test_keys_never_deleted_and_newer_row_replaces_nulls(spark):
    rows = [installed_u1("P1", "F1", 1.0, D1, ProjectType="Solar"), installed_u1("P2", "F1", 1.0, D1, ProjectType="PV"),
            installed_u1("P2", "F1", 1.0, D2, ProjectType=None)]
    got = {r.project_id: r for r in silver_installed_df(feed(spark, "u1_installed_der", rows),
                                                         empty(spark, "u2_installed_der")).collect()}
    assert set(got) == {"P1", "P2"}
    assert got["P1"].ingestion_date == D1 and got["P2"].project_type is None


def test_exact_circuit_keys_in_counts(spark):
    segs = feed(spark, "u1_circuit_segments", [segment("F1", "a", 1.0, 5.0, D1)])
    current = current_circuits_df(silver_circuits_df(segs, empty(spark, "u2_circuits")))
    installed = silver_installed_df(feed(spark, "u1_installed_der", [
        installed_u1("P1", "f1", 1.0, D1), installed_u1("P2", "F1\t", 1.0, D1), installed_u1("P3", "   ", 1.0, D1)]),
        empty(spark, "u2_installed_der"))
    planned = silver_planned_df(empty(spark, "u1_planned_der"), empty(spark, "u2_planned_der"))
    gold = gold_circuit_df(current, installed, planned).select(*KEYS, "installed_der_count").collect()
    assert [(r.circuit_id, r.installed_der_count) for r in gold] == [("F1", None)]
