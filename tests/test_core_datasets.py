"""The circuit, project and published datasets against their reference SQL."""

import pytest

from feederline.plans import circuits, circuits_sql, gold, gold_sql, projects, projects_sql
from tests.conftest import assert_matches_sql

CASES = [
    (circuits.circuits_from_segments, circuits_sql.CIRCUITS_FROM_SEGMENTS_SQL),
    (circuits.circuits_from_feeders, circuits_sql.CIRCUITS_FROM_FEEDERS_SQL),
    (circuits.silver_circuits, circuits_sql.SILVER_CIRCUITS_SQL),
    (circuits.current_circuits, circuits_sql.CURRENT_CIRCUITS_SQL),
    (circuits.circuit_drop_counts, circuits_sql.CIRCUIT_DROP_COUNTS_SQL),
    (projects.silver_installed, projects_sql.SILVER_INSTALLED_DER_SQL),
    (projects.silver_planned, projects_sql.SILVER_PLANNED_DER_SQL),
    (projects.rejected_planned_rows, projects_sql.REJECTED_PLANNED_ROWS_SQL),
    (gold.gold_circuit, gold_sql.GOLD_CIRCUIT_SQL),
    (gold.gold_circuit_der, gold_sql.GOLD_CIRCUIT_DER_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["medium_root", "odd_root"])
def test_matches_reference_sql(spark, request, scale, job, sql):
    root = request.getfixturevalue(scale)
    assert_matches_sql(job(spark, root), root, sql)
