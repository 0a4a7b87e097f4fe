"""Reference SQL (DuckDB dialect) for the published tables."""

from feederline.plans.circuits_sql import CURRENT_CIRCUITS_SQL
from feederline.plans.projects_sql import SILVER_INSTALLED_DER_SQL, SILVER_PLANNED_DER_SQL

GOLD_CIRCUIT_SQL = f"""
WITH c AS ({CURRENT_CIRCUITS_SQL}),
     i AS (SELECT utility_id, circuit_id, count(*) AS n FROM ({SILVER_INSTALLED_DER_SQL})
           WHERE circuit_id IS NOT NULL AND trim(circuit_id, ' ') <> '' GROUP BY ALL),
     p AS (SELECT utility_id, circuit_id, count(*) AS n FROM ({SILVER_PLANNED_DER_SQL})
           WHERE circuit_id IS NOT NULL AND trim(circuit_id, ' ') <> '' GROUP BY ALL)
SELECT c.utility_id, c.circuit_id, c.voltage_kv, c.max_hosting_capacity_mw, c.min_hosting_capacity_mw,
       c.hca_refresh_date, c.data_source AS circuit_data_source, c.shape_length, c.num_segments,
       c.data_quality_flag, c.ingestion_date, CAST(i.n AS INTEGER) AS installed_der_count,
       CAST(p.n AS INTEGER) AS planned_der_count, CAST(now() AS TIMESTAMP) AS last_refreshed
FROM c
LEFT JOIN i ON i.utility_id = c.utility_id AND i.circuit_id = c.circuit_id
LEFT JOIN p ON p.utility_id = c.utility_id AND p.circuit_id = c.circuit_id
"""

GOLD_CIRCUIT_DER_SQL = f"""
WITH both_kinds AS (
  SELECT project_id, project_type, nameplate_rating_mw, circuit_id, utility_id, data_source, ingestion_date,
         interconnection_cost, cesir_estimate, system_upgrade_estimate, service_address,
         technology_breakdown_json, data_quality_flag, CAST(NULL AS VARCHAR) AS project_status,
         CAST(NULL AS DATE) AS planned_installation_date, CAST(NULL AS VARCHAR) AS completion_date,
         CAST(NULL AS TIMESTAMP) AS queue_position, CAST(NULL AS DOUBLE) AS inverter_nameplate_rating_mw,
         CAST(NULL AS DOUBLE) AS total_mw_for_substation, CAST(NULL AS VARCHAR) AS status_rationale,
         'INSTALLED' AS der_status
  FROM ({SILVER_INSTALLED_DER_SQL})
  UNION ALL
  SELECT project_id, project_type, nameplate_rating_mw, circuit_id, utility_id, data_source, ingestion_date,
         NULL, NULL, NULL, NULL, technology_breakdown_json, data_quality_flag, project_status,
         planned_installation_date, completion_date, queue_position, inverter_nameplate_rating_mw,
         total_mw_for_substation, status_rationale, 'PLANNED'
  FROM ({SILVER_PLANNED_DER_SQL})
)
SELECT * EXCLUDE (rn, der_status), der_status, CAST(now() AS TIMESTAMP) AS gold_transformation_timestamp,
       CASE WHEN der_status = 'INSTALLED' THEN 'OPERATIONAL'
            WHEN der_status = 'PLANNED' AND project_status IN ('APPROVED', 'IN_PROGRESS') THEN 'PIPELINE'
            ELSE 'FUTURE' END AS der_category,
       nameplate_rating_mw AS total_capacity_mw
FROM (
  SELECT *, row_number() OVER (PARTITION BY project_id, utility_id
                               ORDER BY ingestion_date DESC, der_status ASC) AS rn
  FROM both_kinds
) WHERE rn = 1
"""
