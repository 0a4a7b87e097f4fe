"""Reference SQL (DuckDB dialect) for the ingestion and refresh jobs.

Over the raw feed tables registered as views under their own names.
"""

from feederline.plans.circuits_sql import CIRCUITS_FROM_SEGMENTS_SQL, U2_RANKED_SQL
from feederline.plans.projects_sql import SILVER_INSTALLED_DER_SQL, SILVER_PLANNED_DER_SQL
from feederline.sources.feeds import FEEDS

INGEST_FEEDS_SQL = " UNION ALL ".join(
    f"""SELECT '{f.utility_id}' AS utility_id, '{f.data_type}' AS data_type, ingestion_timestamp, ingestion_date,
               CAST(count(*) AS BIGINT) AS rows
        FROM {name} GROUP BY ingestion_timestamp, ingestion_date"""
    for name, f in FEEDS.items())

# Current circuits after one refresh per delivery date: per circuit, the
# latest date whose row for that date has a capacity.
_REFRESHED_CIRCUITS = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY circuit_id, utility_id ORDER BY ingestion_date DESC) AS rn
  FROM (
    SELECT * FROM ({CIRCUITS_FROM_SEGMENTS_SQL})
    UNION ALL
    SELECT circuit_id, utility_id, voltage_kv, max_hosting_capacity_mw, min_hosting_capacity_mw, hca_refresh_date,
           data_source, shape_length, num_segments, ingestion_date,
           CAST(now() AS TIMESTAMP) AS silver_transformation_timestamp, 'VALID' AS data_quality_flag
    FROM ({U2_RANKED_SQL}) WHERE rn_day = 1
  ) WHERE max_hosting_capacity_mw IS NOT NULL
) WHERE rn = 1
"""

# Utility 1's delivery of 2026-06-01 is taken back.
_WITHOUT_DELIVERY = ", ".join(
    f"{name} AS (SELECT * FROM {name} WHERE ingestion_date <> DATE '2026-06-01')"
    for name, f in FEEDS.items() if f.utility_id == "1")

MONTHLY_REFRESH_SQL = f"""
WITH c AS ({_REFRESHED_CIRCUITS}),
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

RETRACT_DELIVERY_SQL = f"WITH {_WITHOUT_DELIVERY} SELECT * FROM ({MONTHLY_REFRESH_SQL})"
