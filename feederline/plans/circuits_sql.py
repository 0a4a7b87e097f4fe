"""Reference SQL (DuckDB dialect) for the circuit datasets.

Each constant states, over the raw feed tables registered as views under
their own names, what the matching job in ``circuits`` returns.  Tests run
both and compare.  Run-time audit columns are included for shape only.
"""

# Utility 2 refresh stamp -> UTC date: 'yyyy/MM/dd HH:mm:ss' + Z, ±HH or ±HHmm.
_REFRESH_DATE = r"""
CASE WHEN regexp_full_match({c}, '\d{{4}}/\d{{2}}/\d{{2}} \d{{2}}:\d{{2}}:\d{{2}}(Z|[+-]\d{{2}}|[+-]\d{{4}})')
THEN CAST(try_strptime(substr({c}, 1, 19), '%Y/%m/%d %H:%M:%S')
          - (CASE WHEN substr({c}, 20, 1) = 'Z' THEN 0
                  ELSE (CAST(substr({c}, 21, 2) AS INTEGER) * 60
                        + COALESCE(TRY_CAST(NULLIF(substr({c}, 23, 2), '') AS INTEGER), 0))
                       * (CASE WHEN substr({c}, 20, 1) = '-' THEN -1 ELSE 1 END) END) * INTERVAL 1 MINUTE
     AS DATE) END
"""


def refresh_date_sql(column: str) -> str:
    """DuckDB expression parsing a utility 2 refresh stamp to its UTC date."""
    return _REFRESH_DATE.format(c=column)


CIRCUITS_FROM_SEGMENTS_SQL = """
SELECT trim(NYHCPV_csv_NFEEDER, ' ') AS circuit_id, '1' AS utility_id,
       max(NYHCPV_csv_FVOLTAGE) AS voltage_kv,
       max(NYHCPV_csv_FMAXHC) AS max_hosting_capacity_mw,
       min(NYHCPV_csv_FMINHC) AS min_hosting_capacity_mw,
       CAST(timezone('UTC', max(NYHCPV_csv_FHCADATE)) AS DATE) AS hca_refresh_date,
       'Utility 1' AS data_source,
       sum(Shape_Length) AS shape_length,
       CAST(count(DISTINCT NYHCPV_csv_NSECTION) AS BIGINT) AS num_segments,
       ingestion_date,
       CAST(now() AS TIMESTAMP) AS silver_transformation_timestamp,
       CASE WHEN max(NYHCPV_csv_FMAXHC) IS NOT NULL THEN 'VALID' ELSE 'INVALID' END AS data_quality_flag
FROM u1_circuit_segments
WHERE trim(NYHCPV_csv_NFEEDER, ' ') <> ''
GROUP BY trim(NYHCPV_csv_NFEEDER, ' '), ingestion_date
"""

# Every conformed utility 2 row, with its rank among the same circuit's rows.
U2_RANKED_SQL = f"""
SELECT *,
       row_number() OVER (PARTITION BY circuit_id
                          ORDER BY ingestion_date DESC NULLS LAST, ingestion_timestamp DESC NULLS LAST,
                                   voltage_kv DESC NULLS LAST, max_hosting_capacity_mw DESC NULLS LAST,
                                   min_hosting_capacity_mw DESC NULLS LAST, hca_refresh_date DESC NULLS LAST,
                                   shape_length DESC NULLS LAST) AS rn,
       row_number() OVER (PARTITION BY circuit_id, ingestion_date
                          ORDER BY ingestion_timestamp DESC NULLS LAST,
                                   voltage_kv DESC NULLS LAST, max_hosting_capacity_mw DESC NULLS LAST,
                                   min_hosting_capacity_mw DESC NULLS LAST, hca_refresh_date DESC NULLS LAST,
                                   shape_length DESC NULLS LAST) AS rn_day
FROM (
  SELECT trim(Master_CDF, ' ') AS circuit_id, '2' AS utility_id,
         feeder_voltage AS voltage_kv, feeder_max_hc AS max_hosting_capacity_mw,
         feeder_min_hc AS min_hosting_capacity_mw,
         {refresh_date_sql('hca_refresh_date')} AS hca_refresh_date,
         'Utility 2' AS data_source, shape_length, CAST(1 AS BIGINT) AS num_segments,
         ingestion_date, ingestion_timestamp
  FROM u2_circuits
  WHERE trim(Master_CDF, ' ') <> ''
)
"""

CIRCUITS_FROM_FEEDERS_SQL = f"""
SELECT circuit_id, utility_id, voltage_kv, max_hosting_capacity_mw, min_hosting_capacity_mw,
       hca_refresh_date, data_source, shape_length, num_segments, ingestion_date,
       CAST(now() AS TIMESTAMP) AS silver_transformation_timestamp,
       CASE WHEN max_hosting_capacity_mw IS NOT NULL THEN 'VALID' ELSE 'INVALID' END AS data_quality_flag
FROM ({U2_RANKED_SQL}) WHERE rn = 1
"""

SILVER_CIRCUITS_SQL = f"""
SELECT * FROM (
  SELECT * FROM ({CIRCUITS_FROM_SEGMENTS_SQL})
  UNION ALL
  SELECT * FROM ({CIRCUITS_FROM_FEEDERS_SQL})
) WHERE circuit_id IS NOT NULL AND max_hosting_capacity_mw IS NOT NULL
"""

CURRENT_CIRCUITS_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY circuit_id, utility_id ORDER BY ingestion_date DESC) AS rn
  FROM ({SILVER_CIRCUITS_SQL})
) WHERE rn = 1
"""

CIRCUIT_DROP_COUNTS_SQL = f"""
WITH rows AS (
  SELECT * FROM ({CIRCUITS_FROM_SEGMENTS_SQL})
  UNION ALL
  SELECT * FROM ({CIRCUITS_FROM_FEEDERS_SQL})
)
SELECT 'valid_circuit_id' AS rule, CAST(count(*) FILTER (WHERE circuit_id IS NULL) AS BIGINT) AS failed,
       CAST(count(*) AS BIGINT) AS checked FROM rows
UNION ALL
SELECT 'valid_capacity', CAST(count(*) FILTER (WHERE max_hosting_capacity_mw IS NULL) AS BIGINT),
       CAST(count(*) AS BIGINT) FROM rows
"""
