"""Deliveries taken back from a store. All rows are made up."""

import datetime as dt
from feederline.streaming import retraction
from feederline.streaming.refresh_sql import RETRACT_DELIVERY_SQL

from tests.conftest import assert_matches_sql

FIRST, SECOND = dt.date(2030, 1, 1), dt.date(2030, 2, 1)


def _delivery(day, capacity, new):
    """A delivery in which circuit ``a`` has the given capacity and circuit ``new`` is named too."""
    return {
        "u1_circuit_segments": [{"NYHCPV_csv_NFEEDER": c, "NYHCPV_csv_FMAXHC": capacity} for c in ("a ", new)],
        "u2_circuits": [{"Master_CDF": "z", "feeder_max_hc": capacity}],
        "u1_installed_der": [{"ProjectID": "p", "ProjectCircuitID": new, "NamePlateRating": capacity}],
        "u1_planned_der": [{"ProjectID": p, "ProjectCircuitID": "a", "NamePlateRating": 1.0} for p in (None, f"q-{new}")],
        "u2_installed_der": [], "u2_planned_der": [],
    }


def test_retraction_equals_never_loading(spark, small_root):
    assert_matches_sql(retraction.retract_delivery(spark, small_root), small_root, RETRACT_DELIVERY_SQL)
