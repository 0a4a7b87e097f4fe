"""Analytics jobs against their reference SQL, and approximate jobs against exact counts."""

import math

import pytest

from feederline.plans import analytics as A
from feederline.plans import analytics_sql as S
from tests.conftest import assert_matches_sql, duckdb_rows

CASES = [
    (A.segment_profile, S.SEGMENT_PROFILE_SQL),
    (A.circuit_utilization, S.CIRCUIT_UTILIZATION_SQL),
    (A.der_counts_per_circuit, S.DER_COUNTS_PER_CIRCUIT_SQL),
    (A.der_capacity_by_circuit, S.DER_CAPACITY_BY_CIRCUIT_SQL),
    (A.capacity_by_technology, S.CAPACITY_BY_TECHNOLOGY_SQL),
    (A.der_penetration, S.DER_PENETRATION_SQL),
    (A.planned_vs_installed, S.PLANNED_VS_INSTALLED_SQL),
    (A.hosting_headroom, S.HOSTING_HEADROOM_SQL),
    (A.circuit_hosting_forecast, S.CIRCUIT_HOSTING_FORECAST_SQL),
    (A.technology_mix, S.TECHNOLOGY_MIX_SQL),
    (A.der_by_location, S.DER_BY_LOCATION_SQL),
    (A.orphan_projects, S.ORPHAN_PROJECTS_SQL),
    (A.orphan_circuit_matches, S.ORPHAN_CIRCUIT_MATCHES_SQL),
    (A.utility_capacity_summary, S.UTILITY_CAPACITY_SUMMARY_SQL),
    (A.top_circuits_by_installed, S.TOP_CIRCUITS_BY_INSTALLED_SQL),
    (A.queue_backlog_by_month, S.QUEUE_BACKLOG_BY_MONTH_SQL),
    (A.planned_capacity_by_year, S.PLANNED_CAPACITY_BY_YEAR_SQL),
    (A.interconnection_cost_per_mw, S.INTERCONNECTION_COST_PER_MW_SQL),
    (A.upgrade_cost_by_circuit, S.UPGRADE_COST_BY_CIRCUIT_SQL),
    (A.hybrid_share, S.HYBRID_SHARE_SQL),
    (A.der_category_summary, S.DER_CATEGORY_SUMMARY_SQL),
    (A.circuits_in_bounds, S.CIRCUITS_IN_BOUNDS_SQL),
    (A.positive_ratings, S.POSITIVE_RATINGS_SQL),
    (A.active_planned_projects, S.ACTIVE_PLANNED_PROJECTS_SQL),
    (A.planned_within_horizon, S.PLANNED_WITHIN_HORIZON_SQL),
    (A.validated_installed_projects, S.VALIDATED_INSTALLED_PROJECTS_SQL),
    (A.stale_hca_circuits, S.STALE_HCA_CIRCUITS_SQL),
    (A.technology_json, S.TECHNOLOGY_JSON_SQL),
    (A.refresh_date_parse, S.REFRESH_DATE_PARSE_SQL),
    (A.planned_date_parse, S.PLANNED_DATE_PARSE_SQL),
    (A.technology_aliases, S.TECHNOLOGY_ALIASES_SQL),
    (A.distinct_project_types, S.DISTINCT_PROJECT_TYPES_SQL),
    (A.circuit_id_variants, S.CIRCUIT_ID_VARIANTS_SQL),
    (A.quality_report, S.QUALITY_REPORT_SQL),
    (A.reconcile_layers, S.RECONCILE_LAYERS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["medium_root", "odd_root"])
def test_matches_reference_sql(spark, request, scale, job, sql):
    root = request.getfixturevalue(scale)
    assert_matches_sql(job(spark, root), root, sql)


def _within(approx, exact, rel=0.05):
    return abs(approx - exact) <= rel * exact if exact else approx == 0


def test_approx_distinct_sections_within_bounds(spark, medium_root):
    got = {r.ingestion_date: (r.approx_sections, r.rows) for r in A.approx_distinct_sections(spark, medium_root).collect()}
    _, exact = duckdb_rows(medium_root, """
        SELECT ingestion_date,
               count(DISTINCT (trim(NYHCPV_csv_NFEEDER, ' '), NYHCPV_csv_NSECTION)) FILTER (
                   WHERE trim(NYHCPV_csv_NFEEDER, ' ') <> '' AND NYHCPV_csv_NSECTION IS NOT NULL),
               count(*)
        FROM u1_circuit_segments GROUP BY 1""")
    assert len(got) == len(exact)
    for day, sections, rows in exact:
        approx, got_rows = got[day]
        assert got_rows == rows and _within(approx, sections)


def test_approx_active_projects_within_bounds(spark, medium_root):
    got = {(r.feed, r.ingestion_date): (r.approx_projects, r.rows)
           for r in A.approx_active_projects(spark, medium_root).collect()}
    sql = " UNION ALL ".join(
        f"SELECT '{feed}', ingestion_date, count(DISTINCT {col}), count(*) FROM {feed} GROUP BY 2"
        for feed, col in [("u1_installed_der", "ProjectID"), ("u2_installed_der", "DER_ID"),
                          ("u1_planned_der", "ProjectID"), ("u2_planned_der", "INTERCONNECTION_QUEUE_REQUEST_ID")])
    _, exact = duckdb_rows(medium_root, sql)
    assert len(got) == len(exact)
    for feed, day, distinct, rows in exact:
        approx, got_rows = got[(feed, day)]
        assert got_rows == rows and _within(approx, distinct)


def test_capacity_quantiles_rank_error(spark, medium_root):
    got = {r.utility_id: r for r in A.capacity_quantiles(spark, medium_root).collect()}
    _, values = duckdb_rows(medium_root, f"""
        SELECT utility_id, max_hosting_capacity_mw FROM ({S.CURRENT_CIRCUITS_SQL})
        WHERE NOT isnan(max_hosting_capacity_mw)""")
    by_utility = {}
    for u, v in values:
        by_utility.setdefault(u, []).append(v)
    assert set(got) == set(by_utility)
    for u, vals in by_utility.items():
        vals.sort()
        n = len(vals)
        assert got[u].circuits == n
        for q, v in [(0.25, got[u].p25), (0.5, got[u].p50), (0.75, got[u].p75)]:
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks, "quantile is not an input value"
            assert min(abs(r - target) for r in ranks) <= 0.01 * n + 1
