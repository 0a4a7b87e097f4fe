"""Reference SQL (DuckDB dialect) for the analytics jobs.

Over the raw feed tables registered as views under their own names.  The
approximate monitoring jobs have no entry here; their tests check the error
bounds against exact counts instead.
"""

from feederline.plans.circuits_sql import CURRENT_CIRCUITS_SQL, SILVER_CIRCUITS_SQL, refresh_date_sql
from feederline.plans.gold_sql import GOLD_CIRCUIT_DER_SQL, GOLD_CIRCUIT_SQL
from feederline.plans.projects_sql import (
    _TECH,
    _U1_DATE,
    _U2_DATE,
    _U2_QUEUE,
    SILVER_INSTALLED_DER_SQL,
    SILVER_PLANNED_DER_SQL,
    TECH_JSON_SQL,
)


def _positive(c: str) -> str:
    return f"({c} IS NOT NULL AND NOT isnan({c}) AND {c} > 0)"


def _non_blank(c: str) -> str:
    return f"({c} IS NOT NULL AND trim({c}, ' ') <> '')"


def _standard(c: str) -> str:
    return (f"CASE upper({c}) WHEN 'SOLAR' THEN 'Solar' WHEN 'PV' THEN 'Solar' WHEN 'WIND' THEN 'Wind' "
            f"WHEN 'BATTERY' THEN 'Battery' WHEN 'BESS' THEN 'Battery' ELSE {c} END")


_KINDS = f"""
SELECT 'installed' AS kind, * FROM ({SILVER_INSTALLED_DER_SQL})
UNION ALL BY NAME
SELECT 'planned' AS kind, * FROM ({SILVER_PLANNED_DER_SQL})
"""

SEGMENT_PROFILE_SQL = """
SELECT trim(NYHCPV_csv_NFEEDER, ' ') AS circuit_id, ingestion_date,
       avg(NYHCPV_csv_NVOLTAGE) AS mean_voltage_kv, sum(Shape_Length) AS total_length,
       sum(NYHCPV_csv_NMAXHC) AS total_capacity_mw, CAST(count(*) AS BIGINT) AS segment_rows
FROM u1_circuit_segments
WHERE trim(NYHCPV_csv_NFEEDER, ' ') <> ''
GROUP BY 1, 2
"""

CIRCUIT_UTILIZATION_SQL = f"""
WITH s AS (
  SELECT DISTINCT *, trim(circuit_id, ' ') AS cid FROM u1_segment_loads
  QUALIFY rank() OVER (PARTITION BY trim(circuit_id, ' ') ORDER BY ingestion_date DESC, ingestion_timestamp DESC) = 1
), f AS (
  SELECT DISTINCT *, trim(circuit_id, ' ') AS cid FROM u2_circuit_loads
  QUALIFY rank() OVER (PARTITION BY trim(circuit_id, ' ') ORDER BY ingestion_date DESC, ingestion_timestamp DESC) = 1
), r AS (
  SELECT '1' AS utility_id, cid AS circuit_id, max(ingestion_date) AS load_date, avg(load_mva) AS avg_load_mva,
         sum(capacity_mva) AS total_capacity_mva FROM s GROUP BY cid
  UNION ALL
  SELECT '2', cid, max(ingestion_date), avg(avg_load_mva), avg(total_capacity_mva) FROM f GROUP BY cid
)
SELECT c.utility_id, c.circuit_id, r.load_date, r.avg_load_mva, r.total_capacity_mva,
       CASE WHEN r.total_capacity_mva > 0 AND NOT isnan(r.total_capacity_mva) AND r.avg_load_mva >= 0
                 AND NOT isnan(r.avg_load_mva) THEN r.avg_load_mva / r.total_capacity_mva * 100 END AS utilization_pct
FROM ({CURRENT_CIRCUITS_SQL}) c LEFT JOIN r USING (utility_id, circuit_id)
"""

DER_COUNTS_PER_CIRCUIT_SQL = f"""
SELECT kind, utility_id, circuit_id, CAST(count(*) AS BIGINT) AS projects
FROM ({_KINDS}) WHERE {_non_blank('circuit_id')} GROUP BY ALL
"""

DER_CAPACITY_BY_CIRCUIT_SQL = f"""
SELECT kind, utility_id, circuit_id, sum(nameplate_rating_mw) AS total_mw, CAST(count(*) AS BIGINT) AS projects
FROM ({_KINDS}) WHERE {_non_blank('circuit_id')} AND {_positive('nameplate_rating_mw')} GROUP BY ALL
"""

CAPACITY_BY_TECHNOLOGY_SQL = f"""
SELECT kind, {_standard('project_type')} AS standard_type, sum(nameplate_rating_mw) AS total_mw,
       avg(nameplate_rating_mw) AS mean_mw, CAST(count(*) AS BIGINT) AS projects
FROM ({_KINDS}) WHERE {_positive('nameplate_rating_mw')} GROUP BY ALL
"""

DER_PENETRATION_SQL = f"""
WITH i AS (SELECT utility_id, circuit_id, sum(nameplate_rating_mw) AS mw FROM ({SILVER_INSTALLED_DER_SQL})
           WHERE {_non_blank('circuit_id')} AND {_positive('nameplate_rating_mw')} GROUP BY ALL)
SELECT c.utility_id, c.circuit_id, c.max_hosting_capacity_mw, COALESCE(i.mw, 0.0) AS installed_mw,
       CASE WHEN {_positive('c.max_hosting_capacity_mw')} THEN COALESCE(i.mw, 0.0) / c.max_hosting_capacity_mw END
         AS penetration
FROM ({CURRENT_CIRCUITS_SQL}) c LEFT JOIN i USING (utility_id, circuit_id)
"""

PLANNED_VS_INSTALLED_SQL = f"""
SELECT utility_id, circuit_id,
       COALESCE(sum(nameplate_rating_mw) FILTER (WHERE kind = 'installed'), 0.0) AS installed_mw,
       COALESCE(sum(nameplate_rating_mw) FILTER (WHERE kind = 'planned'), 0.0) AS planned_mw,
       CAST(count(*) FILTER (WHERE kind = 'installed') AS BIGINT) AS installed_projects,
       CAST(count(*) FILTER (WHERE kind = 'planned') AS BIGINT) AS planned_projects,
       planned_mw - installed_mw AS difference_mw
FROM ({_KINDS}) WHERE {_non_blank('circuit_id')} AND {_positive('nameplate_rating_mw')} GROUP BY ALL
"""

HOSTING_HEADROOM_SQL = f"""
WITH p AS (SELECT utility_id, circuit_id, sum(nameplate_rating_mw) AS mw FROM ({SILVER_PLANNED_DER_SQL})
           WHERE {_non_blank('circuit_id')} AND {_positive('nameplate_rating_mw')} GROUP BY ALL)
SELECT c.utility_id, c.circuit_id, c.max_hosting_capacity_mw, COALESCE(p.mw, 0.0) AS planned_mw,
       CASE WHEN c.max_hosting_capacity_mw IS NOT NULL AND NOT isnan(c.max_hosting_capacity_mw)
            THEN c.max_hosting_capacity_mw - COALESCE(p.mw, 0.0) END AS headroom_mw,
       headroom_mw < 0 AS oversubscribed
FROM ({CURRENT_CIRCUITS_SQL}) c LEFT JOIN p USING (utility_id, circuit_id)
"""

CIRCUIT_HOSTING_FORECAST_SQL = f"""
WITH m AS (
  SELECT utility_id, circuit_id, CAST(date_trunc('month', planned_installation_date) AS DATE) AS service_month,
         CAST(count(*) AS BIGINT) AS projects, sum(nameplate_rating_mw) AS planned_mw
  FROM ({SILVER_PLANNED_DER_SQL})
  WHERE {_non_blank('circuit_id')} AND {_positive('nameplate_rating_mw')} AND planned_installation_date IS NOT NULL
    AND COALESCE(replace(lower(trim(project_status, ' ')), '_', ' ')
                 NOT IN ('cancelled', 'canceled', 'withdrawn', 'completed', 'in service'), true)
  GROUP BY ALL
), j AS (
  SELECT m.*, c.max_hosting_capacity_mw,
         sum(m.planned_mw) OVER (PARTITION BY m.utility_id, m.circuit_id ORDER BY m.service_month
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_planned_mw
  FROM m JOIN ({CURRENT_CIRCUITS_SQL}) c USING (utility_id, circuit_id)
)
SELECT utility_id, circuit_id, service_month, projects, planned_mw, cumulative_planned_mw, max_hosting_capacity_mw,
       CASE WHEN max_hosting_capacity_mw IS NOT NULL AND NOT isnan(max_hosting_capacity_mw)
            THEN max_hosting_capacity_mw - cumulative_planned_mw END AS remaining_mw
FROM j
"""

_MIX_ROWS = " UNION ALL ".join(
    f"SELECT utility_id, circuit_id, der_status, '{key}' AS technology, "
    f"CAST(json_extract_string(technology_breakdown_json, '$.{key}') AS DOUBLE) AS mw FROM d WHERE has_mix"
    for _, key in _TECH)

TECHNOLOGY_MIX_SQL = f"""
WITH d AS (
  SELECT *, COALESCE(technology_breakdown_json IS NOT NULL AND technology_breakdown_json <> '{{}}', false) AS has_mix
  FROM ({GOLD_CIRCUIT_DER_SQL}) WHERE {_non_blank('circuit_id')}
), contrib AS (
  SELECT * FROM ({_MIX_ROWS}) WHERE mw > 0
  UNION ALL
  SELECT utility_id, circuit_id, der_status, COALESCE({_standard('project_type')}, 'Unknown'), nameplate_rating_mw
  FROM d WHERE NOT has_mix AND {_positive('nameplate_rating_mw')}
), agg AS (
  SELECT utility_id, circuit_id, der_status, technology, sum(mw) AS capacity_mw FROM contrib GROUP BY ALL
)
SELECT *, capacity_mw / sum(capacity_mw) OVER (PARTITION BY utility_id, circuit_id, der_status) AS share FROM agg
"""

DER_BY_LOCATION_SQL = f"""
SELECT location, CAST(count(*) AS BIGINT) AS projects,
       sum(nameplate_rating_mw) FILTER (WHERE nameplate_rating_mw IS NOT NULL AND NOT isnan(nameplate_rating_mw))
         AS total_mw
FROM (SELECT *, upper(regexp_replace(trim(service_address, ' '), ' +', ' ', 'g')) AS location
      FROM ({SILVER_INSTALLED_DER_SQL}) WHERE service_address IS NOT NULL)
WHERE location <> '' GROUP BY location
"""

ORPHAN_PROJECTS_SQL = f"""
WITH c AS (SELECT utility_id, circuit_id FROM ({CURRENT_CIRCUITS_SQL})),
     d AS (SELECT project_id, utility_id, circuit_id, der_status FROM ({GOLD_CIRCUIT_DER_SQL})
           WHERE {_non_blank('circuit_id')})
SELECT project_id, utility_id, circuit_id, der_status,
       CASE WHEN EXISTS (SELECT 1 FROM c WHERE c.utility_id = d.utility_id AND c.circuit_id = trim(d.circuit_id, ' '))
              THEN 'padded'
            WHEN EXISTS (SELECT 1 FROM c WHERE c.utility_id <> d.utility_id AND c.circuit_id = d.circuit_id)
              THEN 'other_utility'
            ELSE 'missing' END AS reason
FROM d
WHERE NOT EXISTS (SELECT 1 FROM c WHERE c.utility_id = d.utility_id AND c.circuit_id = d.circuit_id)
"""

ORPHAN_CIRCUIT_MATCHES_SQL = f"""
WITH o AS (SELECT utility_id, circuit_id, count(*) AS projects FROM ({ORPHAN_PROJECTS_SQL}) GROUP BY ALL),
     pairs AS (SELECT o.utility_id, o.circuit_id, c.circuit_id AS candidate_id, projects,
                      levenshtein(upper(trim(o.circuit_id, chr(9) || ' ')), upper(trim(c.circuit_id, chr(9) || ' ')))
                        AS edits
               FROM o JOIN ({CURRENT_CIRCUITS_SQL}) c USING (utility_id))
SELECT utility_id, circuit_id, candidate_id, CAST(edits AS INTEGER) AS edits, projects FROM pairs WHERE edits <= 2
"""

UTILITY_CAPACITY_SUMMARY_SQL = f"""
WITH c AS (SELECT utility_id, count(*) AS circuits,
                  sum(max_hosting_capacity_mw) FILTER (WHERE NOT isnan(max_hosting_capacity_mw)) AS total_hosting_mw
           FROM ({CURRENT_CIRCUITS_SQL}) GROUP BY ALL),
     p AS (SELECT utility_id,
                  count(*) FILTER (WHERE kind = 'installed') AS installed_projects,
                  count(*) FILTER (WHERE kind = 'planned') AS planned_projects,
                  COALESCE(sum(nameplate_rating_mw) FILTER (WHERE kind = 'installed'
                           AND {_positive('nameplate_rating_mw')}), 0.0) AS installed_mw,
                  COALESCE(sum(nameplate_rating_mw) FILTER (WHERE kind = 'planned'
                           AND {_positive('nameplate_rating_mw')}), 0.0) AS planned_mw,
                  count(*) FILTER (WHERE data_quality_flag = 'VALID') / count(*) AS valid_share
           FROM ({_KINDS}) GROUP BY ALL)
SELECT COALESCE(c.utility_id, p.utility_id) AS utility_id, CAST(COALESCE(circuits, 0) AS BIGINT) AS circuits,
       total_hosting_mw, CAST(COALESCE(installed_projects, 0) AS BIGINT) AS installed_projects,
       CAST(COALESCE(planned_projects, 0) AS BIGINT) AS planned_projects,
       COALESCE(installed_mw, 0.0) AS installed_mw, COALESCE(planned_mw, 0.0) AS planned_mw, valid_share
FROM c FULL JOIN p ON c.utility_id = p.utility_id
"""

TOP_CIRCUITS_BY_INSTALLED_SQL = f"""
SELECT utility_id, CAST(rank AS INTEGER) AS rank, circuit_id, total_mw, projects FROM (
  SELECT *, row_number() OVER (PARTITION BY utility_id ORDER BY total_mw DESC, circuit_id ASC) AS rank
  FROM ({DER_CAPACITY_BY_CIRCUIT_SQL}) WHERE kind = 'installed'
) WHERE rank <= 10
"""

QUEUE_BACKLOG_BY_MONTH_SQL = f"""
SELECT CAST(date_trunc('month', queue_position) AS DATE) AS queue_month, project_status,
       CAST(count(*) AS BIGINT) AS projects,
       COALESCE(sum(nameplate_rating_mw) FILTER (WHERE {_positive('nameplate_rating_mw')}), 0.0) AS total_mw
FROM ({SILVER_PLANNED_DER_SQL}) WHERE utility_id = '2' AND queue_position IS NOT NULL GROUP BY ALL
"""

PLANNED_CAPACITY_BY_YEAR_SQL = f"""
SELECT utility_id, CAST(year(planned_installation_date) AS INTEGER) AS service_year,
       {_standard('project_type')} AS standard_type, CAST(count(*) AS BIGINT) AS projects,
       sum(nameplate_rating_mw) AS total_mw
FROM ({SILVER_PLANNED_DER_SQL})
WHERE planned_installation_date IS NOT NULL AND {_positive('nameplate_rating_mw')} GROUP BY ALL
"""

INTERCONNECTION_COST_PER_MW_SQL = f"""
SELECT utility_id, {_standard('project_type')} AS standard_type, CAST(count(*) AS BIGINT) AS projects,
       sum(interconnection_cost) AS total_cost, sum(nameplate_rating_mw) AS total_mw,
       total_cost / total_mw AS cost_per_mw
FROM ({SILVER_INSTALLED_DER_SQL})
WHERE interconnection_cost IS NOT NULL AND {_positive('nameplate_rating_mw')} GROUP BY ALL
"""

UPGRADE_COST_BY_CIRCUIT_SQL = f"""
SELECT circuit_id, CAST(count(*) AS BIGINT) AS projects, sum(system_upgrade_estimate) AS upgrade_total,
       sum(cesir_estimate) AS cesir_total, CAST(count(system_upgrade_estimate) AS BIGINT) AS estimated_projects
FROM ({SILVER_INSTALLED_DER_SQL}) WHERE utility_id = '1' AND {_non_blank('circuit_id')} GROUP BY ALL
"""

HYBRID_SHARE_SQL = f"""
SELECT kind, CAST(count(*) AS BIGINT) AS projects,
       CAST(count(*) FILTER (WHERE upper(trim(is_hybrid, ' ')) IN ('Y', 'YES')) AS BIGINT) AS hybrid_projects,
       CAST(count(*) FILTER (WHERE is_hybrid IS NULL) AS BIGINT) AS unknown_projects,
       hybrid_projects / NULLIF(projects - unknown_projects, 0) AS hybrid_share
FROM ({_KINDS}) WHERE utility_id = '1' GROUP BY ALL
"""

DER_CATEGORY_SUMMARY_SQL = f"""
SELECT utility_id, der_category, data_quality_flag, CAST(count(*) AS BIGINT) AS projects,
       sum(total_capacity_mw) FILTER (WHERE total_capacity_mw IS NOT NULL AND NOT isnan(total_capacity_mw))
         AS total_mw
FROM ({GOLD_CIRCUIT_DER_SQL}) GROUP BY ALL
"""

CIRCUITS_IN_BOUNDS_SQL = f"""
SELECT circuit_id, utility_id, voltage_kv, max_hosting_capacity_mw, min_hosting_capacity_mw
FROM ({CURRENT_CIRCUITS_SQL})
WHERE voltage_kv > 0 AND max_hosting_capacity_mw > 0 AND min_hosting_capacity_mw >= 0
"""

POSITIVE_RATINGS_SQL = f"""
SELECT kind, project_id, utility_id, nameplate_rating_mw FROM ({_KINDS}) WHERE {_positive('nameplate_rating_mw')}
"""

ACTIVE_PLANNED_PROJECTS_SQL = f"""
SELECT project_id, utility_id, circuit_id, project_type, nameplate_rating_mw, project_status,
       planned_installation_date
FROM ({SILVER_PLANNED_DER_SQL})
WHERE project_status IN ('Planned', 'Approved') AND {_positive('nameplate_rating_mw')}
  AND {_non_blank('circuit_id')} AND planned_installation_date > DATE '2026-01-01'
"""

PLANNED_WITHIN_HORIZON_SQL = f"""
SELECT project_id, utility_id, planned_installation_date,
       CAST(date_diff('day', DATE '2026-01-01', planned_installation_date) AS INTEGER) AS days_from_as_of
FROM ({SILVER_PLANNED_DER_SQL})
WHERE planned_installation_date IS NOT NULL
  AND date_diff('day', DATE '2026-01-01', planned_installation_date) <= 730
"""

VALIDATED_INSTALLED_PROJECTS_SQL = f"""
SELECT project_id, utility_id, circuit_id, project_type, nameplate_rating_mw, interconnection_cost
FROM ({SILVER_INSTALLED_DER_SQL})
WHERE {_positive('nameplate_rating_mw')} AND {_non_blank('circuit_id')}
"""

STALE_HCA_CIRCUITS_SQL = f"""
SELECT circuit_id, utility_id, hca_refresh_date,
       CAST(date_diff('day', hca_refresh_date, DATE '2027-01-01') AS INTEGER) AS age_days
FROM ({CURRENT_CIRCUITS_SQL})
WHERE hca_refresh_date IS NULL OR date_diff('day', hca_refresh_date, DATE '2027-01-01') > 365
"""

TECHNOLOGY_JSON_SQL = f"""
SELECT '1' AS utility_id, 'install_der' AS feed, ProjectID AS project_id, ingestion_timestamp,
       {TECH_JSON_SQL} AS technology_breakdown_json FROM u1_installed_der
UNION ALL
SELECT '1', 'planned_der', ProjectID, ingestion_timestamp, {TECH_JSON_SQL} FROM u1_planned_der
"""

REFRESH_DATE_PARSE_SQL = f"""
SELECT hca_refresh_date AS raw, {refresh_date_sql('hca_refresh_date')} AS parsed, CAST(count(*) AS BIGINT) AS rows
FROM u2_circuits GROUP BY hca_refresh_date
"""

PLANNED_DATE_PARSE_SQL = f"""
SELECT '1' AS utility_id, InServiceDate AS raw_date, CAST(NULL AS VARCHAR) AS raw_queue,
       {_U1_DATE} AS parsed_date, CAST(NULL AS TIMESTAMP) AS parsed_queue, CAST(count(*) AS BIGINT) AS rows
FROM u1_planned_der GROUP BY InServiceDate
UNION ALL
SELECT '2', PLANNED_INSTALLATION_DATE, INTERCONNECTION_QUEUE_POSITION, {_U2_DATE}, {_U2_QUEUE},
       CAST(count(*) AS BIGINT)
FROM u2_planned_der GROUP BY PLANNED_INSTALLATION_DATE, INTERCONNECTION_QUEUE_POSITION
"""

TECHNOLOGY_ALIASES_SQL = f"""
SELECT project_type, {_standard('project_type')} AS standard_type, CAST(count(*) AS BIGINT) AS projects
FROM ({_KINDS}) GROUP BY project_type
"""

DISTINCT_PROJECT_TYPES_SQL = f"""
SELECT DISTINCT {_standard('project_type')} AS standard_type FROM ({_KINDS}) WHERE project_type IS NOT NULL
"""

CIRCUIT_ID_VARIANTS_SQL = r"""
WITH raw AS (
  SELECT NYHCPV_csv_NFEEDER AS raw FROM u1_circuit_segments
  UNION ALL SELECT Master_CDF FROM u2_circuits
  UNION ALL SELECT ProjectCircuitID FROM u1_installed_der
  UNION ALL SELECT ProjectCircuitID FROM u1_planned_der
  UNION ALL SELECT DER_INTERCONNECTION_LOCATION FROM u2_installed_der
  UNION ALL SELECT DER_INTERCONNECTION_LOCATION FROM u2_planned_der
), c AS (
  SELECT raw, upper(regexp_replace(raw, '^\s+|\s+$', '', 'g')) AS canonical FROM raw WHERE raw IS NOT NULL
)
SELECT canonical, CAST(count(DISTINCT raw) AS BIGINT) AS variants, CAST(count(*) AS BIGINT) AS rows
FROM c WHERE canonical <> '' GROUP BY canonical HAVING count(DISTINCT raw) > 1
"""


def _rules(entity: str, source: str, rules: list[tuple[str, str]]) -> str:
    parts = [f"SELECT '{entity}' AS entity, '{name}' AS rule, "
             f"CAST(count(*) FILTER (WHERE COALESCE({pred}, false)) AS BIGINT) AS passed, "
             f"CAST(count(*) FILTER (WHERE NOT COALESCE({pred}, false)) AS BIGINT) AS failed FROM ({source})"
             for name, pred in rules]
    return " UNION ALL ".join(parts)


QUALITY_REPORT_SQL = " UNION ALL ".join([
    _rules("circuits", CURRENT_CIRCUITS_SQL, [("circuit_id_not_null", "circuit_id IS NOT NULL"),
                                              ("voltage_positive", "voltage_kv > 0"),
                                              ("capacity_positive", "max_hosting_capacity_mw > 0")]),
    _rules("planned", SILVER_PLANNED_DER_SQL, [("project_id_not_null", "project_id IS NOT NULL"),
                                               ("capacity_positive", "nameplate_rating_mw > 0"),
                                               ("status_allowed", "project_status IN ('Planned', 'Approved')"),
                                               ("date_not_null", "planned_installation_date IS NOT NULL")]),
    _rules("installed", SILVER_INSTALLED_DER_SQL, [("project_id_not_null", "project_id IS NOT NULL"),
                                                   ("capacity_positive", "nameplate_rating_mw > 0"),
                                                   ("location_not_null", _non_blank("circuit_id"))]),
])

RECONCILE_LAYERS_SQL = f"""
WITH counts AS (
  SELECT 'bronze' AS layer, 'circuits' AS entity, '1' AS utility_id, count(*) AS rows FROM u1_circuit_segments
  UNION ALL SELECT 'bronze', 'circuits', '2', count(*) FROM u2_circuits
  UNION ALL SELECT 'bronze', 'install_der', '1', count(*) FROM u1_installed_der
  UNION ALL SELECT 'bronze', 'install_der', '2', count(*) FROM u2_installed_der
  UNION ALL SELECT 'bronze', 'planned_der', '1', count(*) FROM u1_planned_der
  UNION ALL SELECT 'bronze', 'planned_der', '2', count(*) FROM u2_planned_der
  UNION ALL SELECT 'silver', 'circuits', utility_id, count(*) FROM ({SILVER_CIRCUITS_SQL}) GROUP BY ALL
  UNION ALL SELECT 'silver', 'install_der', utility_id, count(*) FROM ({SILVER_INSTALLED_DER_SQL}) GROUP BY ALL
  UNION ALL SELECT 'silver', 'planned_der', utility_id, count(*) FROM ({SILVER_PLANNED_DER_SQL}) GROUP BY ALL
  UNION ALL SELECT 'current', 'circuits', utility_id, count(*) FROM ({CURRENT_CIRCUITS_SQL}) GROUP BY ALL
  UNION ALL SELECT 'gold', 'circuits', utility_id, count(*) FROM ({GOLD_CIRCUIT_SQL}) GROUP BY ALL
  UNION ALL SELECT 'gold', 'circuit_der', utility_id, count(*) FROM ({GOLD_CIRCUIT_DER_SQL}) GROUP BY ALL
), prev(layer, entity, prev_layer, prev_entity) AS (
  VALUES ('silver', 'circuits', 'bronze', 'circuits'), ('silver', 'install_der', 'bronze', 'install_der'),
         ('silver', 'planned_der', 'bronze', 'planned_der'), ('current', 'circuits', 'silver', 'circuits'),
         ('gold', 'circuits', 'current', 'circuits'), ('gold', 'circuit_der', 'silver', 'install_der'),
         ('gold', 'circuit_der', 'silver', 'planned_der')
), prev_rows AS (
  SELECT p.layer, p.entity, c.utility_id, sum(c.rows) AS prev_rows
  FROM prev p JOIN counts c ON c.layer = p.prev_layer AND c.entity = p.prev_entity GROUP BY ALL
)
SELECT c.layer, c.entity, c.utility_id, CAST(c.rows AS BIGINT) AS rows,
       CASE WHEN c.layer = 'bronze' THEN true ELSE COALESCE(c.rows <= p.prev_rows, false) END AS ok
FROM counts c LEFT JOIN prev_rows p USING (layer, entity, utility_id)
"""
