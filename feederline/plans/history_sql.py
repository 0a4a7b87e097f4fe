"""Reference SQL (DuckDB dialect) for the history, monitoring and allocation jobs.

Over the raw feed tables registered as views under their own names.  The
late-row job depends on stored row order, which a plain view does not
expose; its test compares it with a brute-force scan instead.
"""

from feederline.plans.circuits_sql import CIRCUITS_FROM_SEGMENTS_SQL, CURRENT_CIRCUITS_SQL, U2_RANKED_SQL
from feederline.plans.gold_sql import GOLD_CIRCUIT_DER_SQL
from feederline.plans.projects_sql import (
    INSTALLED_CONFORMED_SQL,
    INSTALLED_ROWS_SQL,
    PLANNED_ROWS_SQL,
    SILVER_PLANNED_DER_SQL,
)
from feederline.sources.feeds import FEEDS

_MEASURES = "voltage_kv, max_hosting_capacity_mw, min_hosting_capacity_mw, shape_length, num_segments"

CIRCUIT_DELIVERIES_SQL = f"""
SELECT circuit_id, utility_id, ingestion_date, hca_refresh_date, {_MEASURES} FROM ({CIRCUITS_FROM_SEGMENTS_SQL})
UNION ALL
SELECT circuit_id, utility_id, ingestion_date, hca_refresh_date, {_MEASURES} FROM ({U2_RANKED_SQL}) WHERE rn_day = 1
"""

CIRCUIT_CHANGE_HISTORY_SQL = f"""
SELECT circuit_id, utility_id, valid_from, valid_to, valid_to IS NULL AS is_current, {_MEASURES} FROM (
  SELECT *, ingestion_date AS valid_from,
         lead(ingestion_date) OVER (PARTITION BY circuit_id, utility_id ORDER BY ingestion_date) AS valid_to
  FROM ({CIRCUIT_DELIVERIES_SQL}) WHERE max_hosting_capacity_mw IS NOT NULL
)
"""

CIRCUITS_AS_OF_SQL = f"""
SELECT circuit_id, utility_id, ingestion_date AS valid_from, {_MEASURES} FROM (
  SELECT *, row_number() OVER (PARTITION BY circuit_id, utility_id ORDER BY ingestion_date DESC) AS rn
  FROM ({CIRCUIT_DELIVERIES_SQL})
  WHERE max_hosting_capacity_mw IS NOT NULL AND ingestion_date <= DATE '2025-06-01'
) WHERE rn = 1
"""

HOSTING_CAPACITY_TREND_SQL = f"""
SELECT circuit_id, utility_id, ingestion_date, max_hosting_capacity_mw, previous_mw,
       max_hosting_capacity_mw - previous_mw AS change_mw FROM (
  SELECT *, lag(max_hosting_capacity_mw) OVER (PARTITION BY circuit_id, utility_id ORDER BY ingestion_date)
            AS previous_mw
  FROM ({CIRCUIT_DELIVERIES_SQL})
)
"""

CAPACITY_DROP_ALERTS_SQL = f"""
SELECT circuit_id, utility_id, ingestion_date, previous_mw, max_hosting_capacity_mw,
       (previous_mw - max_hosting_capacity_mw) / previous_mw AS drop_ratio
FROM ({HOSTING_CAPACITY_TREND_SQL})
WHERE previous_mw IS NOT NULL AND NOT isnan(previous_mw) AND previous_mw > 0
  AND max_hosting_capacity_mw IS NOT NULL AND NOT isnan(max_hosting_capacity_mw)
  AND (previous_mw - max_hosting_capacity_mw) / previous_mw >= 0.25
"""

NEW_CIRCUITS_PER_DELIVERY_SQL = """
SELECT utility_id, circuit_id, min(ingestion_date) AS first_seen,
       CAST(count(DISTINCT ingestion_date) AS BIGINT) AS deliveries
FROM (SELECT '1' AS utility_id, trim(NYHCPV_csv_NFEEDER, ' ') AS circuit_id, ingestion_date FROM u1_circuit_segments
      UNION ALL
      SELECT '2', trim(Master_CDF, ' '), ingestion_date FROM u2_circuits)
WHERE circuit_id <> '' GROUP BY ALL
"""

SAME_DAY_RELOADS_SQL = """
SELECT trim(NYHCPV_csv_NFEEDER, ' ') AS circuit_id, ingestion_date,
       CAST(count(DISTINCT ingestion_timestamp) AS BIGINT) AS loads, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(DISTINCT NYHCPV_csv_NSECTION) AS BIGINT) AS distinct_sections
FROM u1_circuit_segments WHERE trim(NYHCPV_csv_NFEEDER, ' ') <> ''
GROUP BY 1, 2 HAVING count(DISTINCT ingestion_timestamp) > 1
"""

FEEDER_SECTION_CHANGES_SQL = """
WITH r AS (SELECT trim(NYHCPV_csv_NFEEDER, ' ') AS c, ingestion_date AS d, NYHCPV_csv_NSECTION AS s
           FROM u1_circuit_segments WHERE trim(NYHCPV_csv_NFEEDER, ' ') <> ''),
     days AS (SELECT c, d, lag(d) OVER (PARTITION BY c ORDER BY d) AS p FROM (SELECT DISTINCT c, d FROM r)),
     sec AS (SELECT DISTINCT c, d, s FROM r WHERE s IS NOT NULL),
     now_s AS (SELECT sec.c, sec.d, sec.s FROM sec JOIN days USING (c, d) WHERE days.p IS NOT NULL),
     prev_s AS (SELECT days.c, days.d, sec.s FROM days JOIN sec ON sec.c = days.c AND sec.d = days.p),
     paired AS (SELECT COALESCE(n.c, b.c) AS c, COALESCE(n.d, b.d) AS d, n.s IS NOT NULL AS in_now,
                       b.s IS NOT NULL AS in_prev
                FROM now_s n FULL JOIN prev_s b ON n.c = b.c AND n.d = b.d AND n.s = b.s)
SELECT days.c AS circuit_id, days.d AS ingestion_date, days.p AS previous_date,
       CAST(count(*) FILTER (WHERE in_now AND NOT in_prev) AS BIGINT) AS added,
       CAST(count(*) FILTER (WHERE in_prev AND NOT in_now) AS BIGINT) AS removed,
       CAST(count(*) FILTER (WHERE in_now AND in_prev) AS BIGINT) AS kept
FROM days LEFT JOIN paired ON paired.c = days.c AND paired.d = days.d
WHERE days.p IS NOT NULL GROUP BY ALL
"""

_PLANNED_ORDER = """ingestion_timestamp DESC NULLS LAST, project_type DESC NULLS LAST,
    nameplate_rating_mw DESC NULLS LAST, circuit_id DESC NULLS LAST, project_status DESC NULLS LAST,
    planned_installation_date DESC NULLS LAST, completion_date DESC NULLS LAST, is_hybrid DESC NULLS LAST,
    technology_breakdown_json DESC NULLS LAST, queue_position DESC NULLS LAST,
    inverter_nameplate_rating_mw DESC NULLS LAST, total_mw_for_substation DESC NULLS LAST,
    status_rationale DESC NULLS LAST, data_source DESC NULLS LAST"""

_INSTALLED_ORDER = """ingestion_timestamp DESC NULLS LAST, project_type DESC NULLS LAST,
    nameplate_rating_mw DESC NULLS LAST, circuit_id DESC NULLS LAST, interconnection_cost DESC NULLS LAST,
    cesir_estimate DESC NULLS LAST, system_upgrade_estimate DESC NULLS LAST, service_address DESC NULLS LAST,
    is_hybrid DESC NULLS LAST, technology_breakdown_json DESC NULLS LAST, data_source DESC NULLS LAST"""

_PLANNED_DAYS = f"""
SELECT 'u' || utility_id || '_planned_der' AS feed, utility_id, project_id, ingestion_date, circuit_id,
       nameplate_rating_mw, project_status FROM (
  SELECT *, row_number() OVER (PARTITION BY utility_id, project_id, ingestion_date ORDER BY {_PLANNED_ORDER}) AS rn
  FROM ({PLANNED_ROWS_SQL}) WHERE project_id IS NOT NULL
) WHERE rn = 1
"""

_INSTALLED_DAYS = f"""
SELECT 'u' || utility_id || '_installed_der' AS feed, utility_id, project_id, ingestion_date, circuit_id,
       nameplate_rating_mw, CAST(NULL AS VARCHAR) AS project_status FROM (
  SELECT *, row_number() OVER (PARTITION BY utility_id, project_id, ingestion_date ORDER BY {_INSTALLED_ORDER}) AS rn
  FROM ({INSTALLED_CONFORMED_SQL}) WHERE project_id IS NOT NULL
) WHERE rn = 1
"""

STATUS_TRANSITIONS_SQL = f"""
SELECT utility_id, from_status, to_status, CAST(count(*) AS BIGINT) AS transitions FROM (
  SELECT utility_id, project_status AS to_status,
         lag(project_status) OVER (PARTITION BY utility_id, project_id ORDER BY ingestion_date) AS from_status,
         lag(ingestion_date) OVER (PARTITION BY utility_id, project_id ORDER BY ingestion_date) AS prev
  FROM ({_PLANNED_DAYS})
) WHERE prev IS NOT NULL AND from_status IS DISTINCT FROM to_status GROUP BY ALL
"""

RATING_REVISIONS_SQL = f"""
SELECT feed, project_id, ingestion_date, previous_date, previous_mw, rating_mw FROM (
  SELECT feed, project_id, ingestion_date, nameplate_rating_mw AS rating_mw,
         lag(ingestion_date) OVER (PARTITION BY feed, project_id ORDER BY ingestion_date) AS previous_date,
         lag(nameplate_rating_mw) OVER (PARTITION BY feed, project_id ORDER BY ingestion_date) AS previous_mw
  FROM ({_PLANNED_DAYS} UNION ALL {_INSTALLED_DAYS})
) WHERE previous_date IS NOT NULL
  AND NOT (previous_mw IS NOT DISTINCT FROM rating_mw OR (isnan(previous_mw) AND isnan(rating_mw)))
"""

PROJECT_CHANGE_HISTORY_SQL = f"""
SELECT feed, project_id, valid_from, valid_to, valid_to IS NULL AS is_current, circuit_id, nameplate_rating_mw,
       project_status FROM (
  SELECT feed, project_id, ingestion_date AS valid_from, circuit_id, nameplate_rating_mw, project_status,
         lead(ingestion_date) OVER (PARTITION BY feed, project_id ORDER BY ingestion_date) AS valid_to
  FROM ({_PLANNED_DAYS} UNION ALL {_INSTALLED_DAYS}) WHERE feed LIKE '%planned_der' OR trim(project_id, ' ') <> ''
)
"""

PROJECT_CAPACITY_HISTORY_SQL = f"""
WITH versions AS (
  SELECT *, row_number() OVER (
    PARTITION BY der_status, utility_id, project_id, ingestion_date
    ORDER BY ingestion_timestamp DESC, project_type DESC NULLS LAST, nameplate_rating_mw DESC NULLS LAST,
             circuit_id DESC NULLS LAST) AS rn
  FROM (SELECT 'INSTALLED' AS der_status, utility_id, project_id, ingestion_date, ingestion_timestamp, project_type,
               circuit_id, nameplate_rating_mw FROM ({INSTALLED_ROWS_SQL})
        UNION ALL
        SELECT 'PLANNED', utility_id, project_id, ingestion_date, ingestion_timestamp, project_type,
               circuit_id, nameplate_rating_mw FROM ({PLANNED_ROWS_SQL}) WHERE project_id IS NOT NULL))
SELECT der_status, v.utility_id, project_id, ingestion_date, v.circuit_id, nameplate_rating_mw,
       valid_from AS capacity_date, max_hosting_capacity_mw
FROM (SELECT * FROM versions WHERE rn = 1) v
ASOF LEFT JOIN ({CIRCUIT_CHANGE_HISTORY_SQL}) c
  ON v.utility_id = c.utility_id AND v.circuit_id = c.circuit_id AND v.ingestion_date >= c.valid_from
"""

DER_PENETRATION_TREND_SQL = f"""
WITH v AS (
  SELECT utility_id, project_id, circuit_id, ingestion_date AS valid_from,
         lead(ingestion_date) OVER (PARTITION BY utility_id, project_id ORDER BY ingestion_date) AS valid_to,
         CASE WHEN nameplate_rating_mw IS NOT NULL AND NOT isnan(nameplate_rating_mw) AND nameplate_rating_mw > 0
              THEN nameplate_rating_mw ELSE 0.0 END AS mw
  FROM ({_INSTALLED_DAYS}) WHERE trim(project_id, ' ') <> ''
), d AS (SELECT utility_id, circuit_id, ingestion_date, max_hosting_capacity_mw FROM ({CIRCUIT_DELIVERIES_SQL}))
SELECT utility_id, circuit_id, ingestion_date, max_hosting_capacity_mw, installed_mw,
       CASE WHEN max_hosting_capacity_mw IS NOT NULL AND NOT isnan(max_hosting_capacity_mw)
                 AND max_hosting_capacity_mw > 0 THEN installed_mw / max_hosting_capacity_mw END AS penetration
FROM (
  SELECT d.*, COALESCE((SELECT sum(mw) FROM v WHERE v.utility_id = d.utility_id AND v.circuit_id = d.circuit_id
                        AND v.valid_from <= d.ingestion_date
                        AND (v.valid_to IS NULL OR v.valid_to > d.ingestion_date)), 0.0) AS installed_mw
  FROM d
)
"""

INTERCONNECTION_QUEUE_AGING_SQL = f"""
SELECT project_id, ingestion_date, project_status,
       lag(project_status) OVER (PARTITION BY project_id ORDER BY ingestion_date) AS previous_status,
       queue_position,
       CAST(date_diff('day', CAST(queue_position AS DATE), ingestion_date) AS INTEGER) AS age_days,
       NOT COALESCE(upper(trim(project_status, ' ')) IN ('IN_SERVICE', 'WITHDRAWN'), false) AS open
FROM (
  SELECT *, row_number() OVER (PARTITION BY utility_id, project_id, ingestion_date ORDER BY {_PLANNED_ORDER}) AS rn
  FROM ({PLANNED_ROWS_SQL}) WHERE project_id IS NOT NULL AND utility_id = '2'
) WHERE rn = 1
"""

PROJECT_GRADUATION_SQL = """
WITH p AS (SELECT '1' AS utility_id, ProjectID AS project_id, ingestion_date FROM u1_planned_der
           UNION ALL SELECT '2', INTERCONNECTION_QUEUE_REQUEST_ID, ingestion_date FROM u2_planned_der),
     i AS (SELECT '1' AS utility_id, ProjectID AS project_id, ingestion_date FROM u1_installed_der
           UNION ALL SELECT '2', DER_ID, ingestion_date FROM u2_installed_der),
     fp AS (SELECT utility_id, project_id, min(ingestion_date) AS first_planned FROM p
            WHERE project_id IS NOT NULL AND trim(project_id, ' ') <> '' GROUP BY ALL),
     fi AS (SELECT utility_id, project_id, min(ingestion_date) AS first_installed FROM i
            WHERE project_id IS NOT NULL AND trim(project_id, ' ') <> '' GROUP BY ALL)
SELECT utility_id, project_id, first_planned, first_installed,
       CAST(date_diff('day', first_planned, first_installed) AS INTEGER) AS days_to_install
FROM fp JOIN fi USING (utility_id, project_id)
"""

TIME_TO_INSTALLATION_SQL = """
WITH p AS (SELECT '1' AS utility_id, ProjectID AS project_id, ingestion_date FROM u1_planned_der
           UNION ALL SELECT '2', INTERCONNECTION_QUEUE_REQUEST_ID, ingestion_date FROM u2_planned_der),
     i AS (SELECT '1' AS utility_id, ProjectID AS project_id, ingestion_date FROM u1_installed_der
           UNION ALL SELECT '2', DER_ID, ingestion_date FROM u2_installed_der),
     fp AS (SELECT utility_id, project_id, min(ingestion_date) AS planned FROM p
            WHERE trim(project_id, ' ') <> '' GROUP BY ALL),
     fi AS (SELECT utility_id, project_id, min(ingestion_date) AS installed FROM i GROUP BY ALL),
     last AS (SELECT utility_id, max(ingestion_date) AS day FROM i GROUP BY ALL),
     waits AS (SELECT utility_id, fi.installed IS NOT NULL AS done,
                      date_diff('day', planned, coalesce(fi.installed, last.day)) AS days
               FROM fp LEFT JOIN fi USING (utility_id, project_id) JOIN last USING (utility_id)
               WHERE fi.installed IS NULL OR fi.installed > planned),
     steps AS (SELECT utility_id, days, count(*) AS installed,
                      (SELECT count(*) FROM waits w WHERE w.utility_id = d.utility_id AND w.days >= d.days) AS at_risk
               FROM waits d WHERE done GROUP BY utility_id, days)
SELECT utility_id, CAST(days AS INTEGER) AS days, at_risk, installed,
       (SELECT product(1 - s.installed / s.at_risk) FROM steps s
        WHERE s.utility_id = steps.utility_id AND s.days <= steps.days) AS share_not_installed
FROM steps
"""

VANISHED_PROJECTS_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS feed, {FEEDS[name].id_column} AS project_id, max(ingestion_date) AS last_seen,
               (SELECT max(ingestion_date) FROM {name}) AS feed_latest
        FROM {name} WHERE {FEEDS[name].id_column} IS NOT NULL AND trim({FEEDS[name].id_column}, ' ') <> ''
        GROUP BY 2 HAVING max(ingestion_date) < (SELECT max(ingestion_date) FROM {name})"""
    for name in ["u1_installed_der", "u2_installed_der", "u1_planned_der", "u2_planned_der"])


def _upto(sql: str, as_of: str) -> str:
    for name in ["u1_installed_der", "u2_installed_der", "u1_planned_der", "u2_planned_der"]:
        sql = sql.replace(f"FROM {name}\n", f"FROM (SELECT * FROM {name} WHERE ingestion_date <= DATE '{as_of}')\n")
    return sql


PROJECTS_AS_OF_SQL = f"""
SELECT project_id, utility_id, der_status, der_category, circuit_id, nameplate_rating_mw, ingestion_date
FROM ({_upto(GOLD_CIRCUIT_DER_SQL, '2025-06-01')})
"""


def _profile(name: str) -> str:
    parts = []
    for field in FEEDS[name].delivery_schema.fields:
        c = field.name
        if field.dataType.typeName() == "string":
            text = (f"count(*) FILTER (WHERE {c} = ''), count(*) FILTER (WHERE {c} <> '' AND trim({c}, ' ') = ''), "
                    f"count(*) FILTER (WHERE ({c} LIKE ' %' OR {c} LIKE '% ') AND trim({c}, ' ') <> '')")
        else:
            text = "0, 0, 0"
        parts.append(f"SELECT '{name}' AS feed, '{c}' AS \"column\", ingestion_date, count(*) AS rows, "
                     f"count(*) FILTER (WHERE {c} IS NULL) AS nulls, {text} FROM {name} GROUP BY ingestion_date")
    return " UNION ALL ".join(parts)


def _profile_query() -> str:
    cols = 'feed, "column", ingestion_date, rows, nulls, empties, blanks, padded'
    body = " UNION ALL ".join(f"SELECT * FROM ({_profile(n)})" for n in FEEDS)
    return (f"SELECT feed, \"column\", ingestion_date, CAST(rows AS BIGINT) AS rows, CAST(nulls AS BIGINT) AS nulls, "
            f"CAST(empties AS BIGINT) AS empties, CAST(blanks AS BIGINT) AS blanks, CAST(padded AS BIGINT) AS padded "
            f"FROM ({body}) AS t({cols})")


FEED_NULL_PROFILE_SQL = _profile_query()


def _key_sql(name: str) -> str:
    f = FEEDS[name]
    if name == "u1_circuit_segments":
        return f"trim({f.id_column}, ' ') || '|' || NYHCPV_csv_NSECTION"
    if f.data_type == "circuits":
        return f"trim({f.id_column}, ' ')"
    return f.id_column


def _row_sql(name: str) -> str:
    return "(" + ", ".join(field.name for field in FEEDS[name].schema.fields) + ")"


DUPLICATE_FEED_KEYS_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS feed, ingestion_timestamp, {_key_sql(name)} AS key_value,
               CAST(count(*) AS BIGINT) AS occurrences,
               CAST(count(*) - count(DISTINCT {_row_sql(name)}) AS BIGINT) AS exact_copies
        FROM {name} WHERE {_key_sql(name)} IS NOT NULL GROUP BY 2, 3 HAVING count(*) >= 2"""
    for name in FEEDS)

EXACT_DUPLICATE_ROWS_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS feed, ingestion_timestamp, CAST(count(*) AS BIGINT) AS rows,
               CAST(count(DISTINCT {_row_sql(name)}) AS BIGINT) AS distinct_rows,
               CAST(count(*) - count(DISTINCT {_row_sql(name)}) AS BIGINT) AS extra_copies
        FROM {name} GROUP BY 2 HAVING count(*) > count(DISTINCT {_row_sql(name)})"""
    for name in FEEDS)

QUEUE_HEADROOM_ALLOCATION_SQL = f"""
WITH RECURSIVE q AS (
  SELECT p.utility_id, p.circuit_id, p.project_id, p.nameplate_rating_mw AS rating, c.max_hosting_capacity_mw AS cap,
         row_number() OVER (PARTITION BY p.utility_id, p.circuit_id
                            ORDER BY p.queue_position ASC NULLS LAST, p.planned_installation_date ASC NULLS LAST,
                                     p.project_id ASC) AS queue_order
  FROM ({SILVER_PLANNED_DER_SQL}) p
  JOIN ({CURRENT_CIRCUITS_SQL}) c ON c.utility_id = p.utility_id AND c.circuit_id = p.circuit_id
  WHERE NOT isnan(c.max_hosting_capacity_mw) AND c.max_hosting_capacity_mw > 0
    AND p.nameplate_rating_mw IS NOT NULL AND NOT isnan(p.nameplate_rating_mw) AND p.nameplate_rating_mw > 0
), r AS (
  SELECT utility_id, circuit_id, project_id, queue_order, rating <= cap AS admitted,
         CASE WHEN rating <= cap THEN cap - rating ELSE cap END AS remaining_after
  FROM q WHERE queue_order = 1
  UNION ALL
  SELECT q.utility_id, q.circuit_id, q.project_id, q.queue_order, q.rating <= r.remaining_after,
         CASE WHEN q.rating <= r.remaining_after THEN r.remaining_after - q.rating ELSE r.remaining_after END
  FROM r JOIN q ON q.utility_id = r.utility_id AND q.circuit_id = r.circuit_id AND q.queue_order = r.queue_order + 1
)
SELECT utility_id, circuit_id, project_id, CAST(queue_order AS INTEGER) AS queue_order, admitted, remaining_after
FROM r
"""
