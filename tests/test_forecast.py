"""The forecast of installed capacity: what it learns from made-up installations, and its error on a known year."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest

from feederline.plans import forecast

INSTALLED = ("utility_id string, project_id string, circuit_id string, nameplate_rating_mw double, "
             "ingestion_date date, ingestion_timestamp timestamp")


def month(number: int) -> dt.date:
    return dt.date(2024 + number // 12, number % 12 + 1, 1)


def installed(spark, projects):
    """Rows of (circuit, month, MW), each project delivered once."""
    rows = [("1", f"p{i}", circuit, mw, month(m), dt.datetime.combine(month(m), dt.time(8)))
            for i, (circuit, m, mw) in enumerate(projects)]
    return spark.createDataFrame(rows, INSTALLED)


def circuits(spark, names):
    return spark.createDataFrame([("1", name, 9.0) for name in names],
                                 "utility_id string, circuit_id string, max_hosting_capacity_mw double")


def yearly(spark, projects, names):
    rows = forecast.adoption_forecast_df(installed(spark, projects), circuits(spark, names)).collect()
    assert len(rows) == 12 * len(names)
    last = max(row.month for row in rows)
    return {row.circuit_id: row for row in rows if row.month == last}


def test_busy_circuits_keep_their_rate_and_sparse_ones_lean_on_others(spark):
    names = [f"c{i}" for i in range(40)]
    projects = [("busy", m, 0.5) for m in range(1, 25) for _ in range(10)] + [("busy", 0, 3000.0)]
    projects += [(name, 1 + i * 7 % 24, 0.5) for i, name in enumerate(names[:20])]
    found = yearly(spark, projects, ["busy", *names])
    assert found["busy"].new_projects == pytest.approx(120, rel=0.1)
    assert found["busy"].installed_mw == pytest.approx(123)  # the first one was sent in kW
    assert found["busy"].headroom_mw == pytest.approx(9 - found["busy"].forecast_mw)
    # One project and none in two years are chance: half of these circuits had one.
    assert found["c0"].new_projects == pytest.approx(0.25, rel=0.05)
    assert found["c39"].new_projects == pytest.approx(0.25, rel=0.05)
    assert found["c0"].new_mw == pytest.approx(found["c0"].new_projects * 0.5)


def test_growth_is_carried_on(spark):
    rising = [("rising", m, 0.1) for m in range(1, 25) for _ in range(m)]
    falling = [("falling", m, 0.1) for m in range(1, 25) for _ in range(25 - m)]
    found = yearly(spark, rising + falling, ["rising", "falling"])
    assert found["rising"].new_projects > 300 > 100 > found["falling"].new_projects >= 0


def test_odd_input(spark):
    rows = [("1", None, "a", 1.0, month(0), None), ("1", " ", "a", 1.0, month(1), None),
            ("1", "p", None, None, month(1), None), ("1", "q", "a", float("nan"), month(1), None),
            ("1", "q", "a", -1.0, month(2), None)]
    one = circuits(spark, ["a"])
    last = forecast.adoption_forecast_df(spark.createDataFrame(rows, INSTALLED), one).orderBy("month").collect()[-1]
    assert (last.installed_mw, last.new_mw, last.forecast_mw) == (0, 0, 0) and last.new_projects > 0
    assert forecast.adoption_forecast_df(installed(spark, [("a", 0, 1.0)]), one).isEmpty()
    assert forecast.adoption_forecast_df(installed(spark, []), one.limit(0)).isEmpty()


def test_expected_counts_recover_a_mix_of_two_rates():
    rng = np.random.default_rng(3)
    seen = rng.poisson(np.where(rng.random(20000) < 0.8, 0.5, 20))
    counts = pd.Series(seen).value_counts().rename_axis("seen").reset_index(name="circuits").assign(utility_id="1")
    expected = forecast.expected_counts(counts).set_index("seen")["expected"]
    assert expected[0] == pytest.approx(0.5, abs=0.05) and expected[20] == pytest.approx(20, abs=0.8)


def test_forecast_of_the_last_year_beats_expecting_no_change(spark, medium_root):
    rows = forecast.der_adoption_backtest(spark, medium_root).collect()
    assert {row.utility_id for row in rows} == {"1", "2"}
    for row in rows:
        assert row.projects_error < 0.8 * row.projects_error_no_change
        assert row.mw_error < row.mw_error_no_change
        assert row.expected_projects == pytest.approx(row.new_projects, rel=0.15)


def test_whole_years_are_forecast_for_every_circuit(spark, odd_root):
    rows = forecast.der_adoption_forecast(spark, odd_root)
    assert not rows.isEmpty() and rows.filter("new_mw < 0 or isnan(forecast_mw) or forecast_mw is null").isEmpty()
