"""Reference SQL (DuckDB dialect) for the project datasets.

Over the raw feed tables registered as views under their own names.
"""


def _json_field(src: str, key: str) -> str:
    return f"""CASE WHEN {src} IS NOT NULL THEN '"{key}":' || CAST({src} AS VARCHAR) END"""


# Utility 1 per-technology columns and their JSON keys, in publication order.
_TECH = [
    ("SolarPV", "solar_pv_mw"), ("EnergyStorageSystem", "energy_storage_mw"), ("Wind", "wind_mw"),
    ("MicroTurbine", "micro_turbine_mw"), ("SynchronousGenerator", "synchronous_gen_mw"),
    ("InductionGenerator", "induction_gen_mw"), ("FarmWaste", "farm_waste_mw"), ("FuelCell", "fuel_cell_mw"),
    ("CombinedHeatandPower", "chp_mw"), ("GasTurbine", "gas_turbine_mw"), ("Hydro", "hydro_mw"),
    ("InternalCombustionEngine", "ice_mw"), ("SteamTurbine", "steam_turbine_mw"), ("Other", "other_mw"),
]

TECH_JSON_SQL = "'{' || concat_ws(',', " + ", ".join(_json_field(s, k) for s, k in _TECH) + ") || '}'"

_FLAG = "CASE WHEN nameplate_rating_mw IS NOT NULL AND nameplate_rating_mw > 0 THEN 'VALID' ELSE 'INVALID' END"

INSTALLED_CONFORMED_SQL = f"""
SELECT project_id, project_type, nameplate_rating_mw, circuit_id, interconnection_cost, cesir_estimate,
       system_upgrade_estimate, service_address, is_hybrid, technology_breakdown_json, data_source, utility_id,
       ingestion_date, CAST(now() AS TIMESTAMP) AS silver_transformation_timestamp, {_FLAG} AS data_quality_flag,
       ingestion_timestamp
FROM (
  SELECT ProjectID AS project_id, ProjectType AS project_type, NamePlateRating AS nameplate_rating_mw,
         ProjectCircuitID AS circuit_id,
         COALESCE(TotalChargesCESIR, 0.0) + COALESCE(TotalChargesConstruction, 0.0) AS interconnection_cost,
         CESIR_EST AS cesir_estimate, SystemUpgrade_EST AS system_upgrade_estimate,
         CAST(NULL AS VARCHAR) AS service_address, Hybrid AS is_hybrid,
         {TECH_JSON_SQL} AS technology_breakdown_json,
         'Utility 1' AS data_source, '1' AS utility_id, ingestion_date, ingestion_timestamp
  FROM u1_installed_der
  UNION ALL
  SELECT DER_ID, DER_TYPE, DER_NAMEPLATE_RATING, DER_INTERCONNECTION_LOCATION, INTERCONNECTION_COST,
         CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), SERVICE_STREET_ADDRESS, CAST(NULL AS VARCHAR),
         CAST(NULL AS VARCHAR), 'Utility 2', '2', ingestion_date, ingestion_timestamp
  FROM u2_installed_der
)
"""

INSTALLED_ROWS_SQL = f"""
SELECT * FROM ({INSTALLED_CONFORMED_SQL}) WHERE project_id IS NOT NULL AND trim(project_id, ' ') <> ''
"""

_U1_DATE = (r"CASE WHEN regexp_full_match(InServiceDate, '\d{4}-\d{2}-\d{2}([ T]\d{1,2}:\d{2}(:\d{2}([.]\d+)?)?(Z|[+-]\d{2}(:?\d{2})?)?)?') "
            r"THEN CAST(try_strptime(substr(InServiceDate, 1, 10), '%Y-%m-%d') AS DATE) END")
_U2_DATE = (r"CASE WHEN regexp_full_match(PLANNED_INSTALLATION_DATE, '\d{2}/\d{2}/\d{4}') "
            r"THEN CAST(try_strptime(PLANNED_INSTALLATION_DATE, '%m/%d/%Y') AS DATE) END")
_U2_QUEUE = (r"CASE WHEN regexp_full_match(INTERCONNECTION_QUEUE_POSITION, '\d{2}/\d{2}/\d{4} \d{2}:\d{2}') "
             r"THEN try_strptime(INTERCONNECTION_QUEUE_POSITION, '%m/%d/%Y %H:%M') END")

PLANNED_ROWS_SQL = f"""
SELECT project_id, project_type, nameplate_rating_mw, circuit_id, project_status, planned_installation_date,
       completion_date, is_hybrid, technology_breakdown_json, queue_position, inverter_nameplate_rating_mw,
       total_mw_for_substation, status_rationale, data_source, utility_id, ingestion_date,
       CAST(now() AS TIMESTAMP) AS silver_transformation_timestamp, {_FLAG} AS data_quality_flag,
       ingestion_timestamp
FROM (
  SELECT ProjectID AS project_id, ProjectType AS project_type, NamePlateRating AS nameplate_rating_mw,
         ProjectCircuitID AS circuit_id, ProjectStatus AS project_status,
         {_U1_DATE} AS planned_installation_date, CompletionDate AS completion_date, Hybrid AS is_hybrid,
         {TECH_JSON_SQL} AS technology_breakdown_json, CAST(NULL AS TIMESTAMP) AS queue_position,
         CAST(NULL AS DOUBLE) AS inverter_nameplate_rating_mw, CAST(NULL AS DOUBLE) AS total_mw_for_substation,
         CAST(NULL AS VARCHAR) AS status_rationale, 'Utility 1' AS data_source, '1' AS utility_id,
         ingestion_date, ingestion_timestamp
  FROM u1_planned_der
  UNION ALL
  SELECT INTERCONNECTION_QUEUE_REQUEST_ID, DER_TYPE, DER_NAMEPLATE_RATING, DER_INTERCONNECTION_LOCATION,
         DER_STATUS, {_U2_DATE}, CAST(NULL AS VARCHAR), CAST(NULL AS VARCHAR), CAST(NULL AS VARCHAR),
         {_U2_QUEUE}, INVERTER_NAMEPLATE_RATING, TOTAL_MW_FOR_SUBSTATION, DER_STATUS_RATIONALE,
         'Utility 2', '2', ingestion_date, ingestion_timestamp
  FROM u2_planned_der
)
"""

SILVER_INSTALLED_DER_SQL = f"""
SELECT * EXCLUDE (rn, ingestion_timestamp) FROM (
  SELECT *, row_number() OVER (
    PARTITION BY project_id, utility_id
    ORDER BY ingestion_date DESC NULLS LAST, ingestion_timestamp DESC NULLS LAST,
             project_type DESC NULLS LAST, nameplate_rating_mw DESC NULLS LAST, circuit_id DESC NULLS LAST,
             interconnection_cost DESC NULLS LAST, cesir_estimate DESC NULLS LAST,
             system_upgrade_estimate DESC NULLS LAST, service_address DESC NULLS LAST, is_hybrid DESC NULLS LAST,
             technology_breakdown_json DESC NULLS LAST, data_source DESC NULLS LAST,
             data_quality_flag DESC NULLS LAST) AS rn
  FROM ({INSTALLED_ROWS_SQL})
) WHERE rn = 1
"""

SILVER_PLANNED_DER_SQL = f"""
SELECT * EXCLUDE (rn, ingestion_timestamp) FROM (
  SELECT *, row_number() OVER (
    PARTITION BY project_id, utility_id
    ORDER BY ingestion_date DESC NULLS LAST, ingestion_timestamp DESC NULLS LAST,
             project_type DESC NULLS LAST, nameplate_rating_mw DESC NULLS LAST, circuit_id DESC NULLS LAST,
             project_status DESC NULLS LAST, planned_installation_date DESC NULLS LAST,
             completion_date DESC NULLS LAST, is_hybrid DESC NULLS LAST, technology_breakdown_json DESC NULLS LAST,
             queue_position DESC NULLS LAST, inverter_nameplate_rating_mw DESC NULLS LAST,
             total_mw_for_substation DESC NULLS LAST, status_rationale DESC NULLS LAST,
             data_source DESC NULLS LAST, data_quality_flag DESC NULLS LAST) AS rn
  FROM ({PLANNED_ROWS_SQL})
  WHERE project_id IS NOT NULL
) WHERE rn = 1
"""

REJECTED_PLANNED_ROWS_SQL = f"""
SELECT utility_id, ingestion_timestamp, ingestion_date, circuit_id, nameplate_rating_mw,
       'null_project_id' AS reason
FROM ({PLANNED_ROWS_SQL}) WHERE project_id IS NULL
"""

PLAN_FULFILMENT_SQL = f"""
SELECT i.utility_id, i.project_id, p.nameplate_rating_mw AS planned_mw, i.nameplate_rating_mw AS installed_mw,
       i.nameplate_rating_mw - p.nameplate_rating_mw AS change_mw,
       i.circuit_id IS DISTINCT FROM p.circuit_id AS circuit_changed, p.planned_installation_date, first_installed,
       CAST(date_diff('day', p.planned_installation_date, first_installed) AS INTEGER) AS days_late
FROM ({SILVER_INSTALLED_DER_SQL}) i
JOIN ({SILVER_PLANNED_DER_SQL}) p USING (utility_id, project_id)
JOIN (SELECT utility_id, project_id, min(ingestion_date) AS first_installed
      FROM ({INSTALLED_ROWS_SQL}) GROUP BY ALL) f USING (utility_id, project_id)
"""
