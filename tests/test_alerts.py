"""Capacity alerts raised while deliveries arrive equal those found over all deliveries together."""

import pytest

from feederline.plans.history_sql import CAPACITY_DROP_ALERTS_SQL
from feederline.streaming import alerts
from tests.conftest import assert_matches_sql


@pytest.mark.parametrize("scale", ["medium_root", "odd_root"])
def test_matches_reference_sql(spark, request, scale):
    root = request.getfixturevalue(scale)
    assert_matches_sql(alerts.arriving_capacity_alerts(spark, root), root, CAPACITY_DROP_ALERTS_SQL)
