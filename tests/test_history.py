"""History, monitoring and allocation jobs against reference SQL or brute force."""

from collections import Counter

import pyarrow.parquet as pq
import pytest

from feederline.plans import allocation, history, monitoring
from feederline.plans import history_sql as S
from feederline.sources.feeds import feed_path
from tests.conftest import assert_matches_sql

CASES = [
    (history.circuit_change_history, S.CIRCUIT_CHANGE_HISTORY_SQL),
    (history.circuits_as_of, S.CIRCUITS_AS_OF_SQL),
    (history.hosting_capacity_trend, S.HOSTING_CAPACITY_TREND_SQL),
    (history.capacity_drop_alerts, S.CAPACITY_DROP_ALERTS_SQL),
    (history.new_circuits_per_delivery, S.NEW_CIRCUITS_PER_DELIVERY_SQL),
    (history.same_day_reloads, S.SAME_DAY_RELOADS_SQL),
    (history.feeder_section_changes, S.FEEDER_SECTION_CHANGES_SQL),
    (history.status_transitions, S.STATUS_TRANSITIONS_SQL),
    (history.rating_revisions, S.RATING_REVISIONS_SQL),
    (history.project_graduation, S.PROJECT_GRADUATION_SQL),
    (history.time_to_installation, S.TIME_TO_INSTALLATION_SQL),
    (history.project_change_history, S.PROJECT_CHANGE_HISTORY_SQL),
    (history.project_capacity_history, S.PROJECT_CAPACITY_HISTORY_SQL),
    (history.der_penetration_trend, S.DER_PENETRATION_TREND_SQL),
    (history.interconnection_queue_aging, S.INTERCONNECTION_QUEUE_AGING_SQL),
    (history.vanished_projects, S.VANISHED_PROJECTS_SQL),
    (history.projects_as_of, S.PROJECTS_AS_OF_SQL),
    (monitoring.feed_null_profile, S.FEED_NULL_PROFILE_SQL),
    (monitoring.duplicate_feed_keys, S.DUPLICATE_FEED_KEYS_SQL),
    (monitoring.exact_duplicate_rows, S.EXACT_DUPLICATE_ROWS_SQL),
    (allocation.queue_headroom_allocation, S.QUEUE_HEADROOM_ALLOCATION_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["medium_root", "odd_root"])
def test_matches_reference_sql(spark, request, scale, job, sql):
    root = request.getfixturevalue(scale)
    assert_matches_sql(job(spark, root), root, sql)


def _late_rows_by_scan(root):
    """Walk each feed file in stored order, remembering the newest date per key."""
    keys = {"u1_installed_der": "ProjectID", "u2_installed_der": "DER_ID", "u1_planned_der": "ProjectID",
            "u2_planned_der": "INTERCONNECTION_QUEUE_REQUEST_ID", "u2_circuits": "Master_CDF"}
    counts = Counter()
    for feed, col in keys.items():
        table = pq.read_table(feed_path(root, feed), columns=[col, "ingestion_date"]).to_pylist()
        newest = {}
        for row in table:
            key = row[col]
            if key is None:
                continue
            if feed == "u2_circuits":
                key = key.strip(" ")
            day = row["ingestion_date"]
            if key in newest and newest[key] > day:
                counts[(feed, day)] += 1
            newest[key] = max(newest.get(key, day), day)
    return counts


@pytest.mark.parametrize("scale", ["medium_root", "odd_root"])
def test_late_rows_match_ordered_scan(spark, request, scale):
    root = request.getfixturevalue(scale)
    got = {(r.feed, r.ingestion_date): r.late_rows for r in history.late_rows(spark, root).collect()}
    assert got == dict(_late_rows_by_scan(root))
    assert got, "the feeds are documented to contain late rows"
