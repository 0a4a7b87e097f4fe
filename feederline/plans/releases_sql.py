"""Reference SQL (DuckDB dialect) for the release jobs, over the raw feed tables as views."""

from feederline.plans.gold import GOLD_CIRCUIT_COLUMNS, GOLD_CIRCUIT_DER_COLUMNS
from feederline.plans.gold_sql import GOLD_CIRCUIT_DER_SQL, GOLD_CIRCUIT_SQL
from feederline.sources.feeds import FEEDS
from feederline.streaming.refresh_sql import MONTHLY_REFRESH_SQL

CIRCUIT_DOCUMENTS_SQL = f"""
WITH c AS ({GOLD_CIRCUIT_SQL}), d AS ({GOLD_CIRCUIT_DER_SQL})
SELECT utility_id, circuit_id, voltage_kv, max_hosting_capacity_mw, hca_refresh_date, coalesce((
  SELECT list({{'project_id': project_id, 'der_status': der_status, 'der_category': der_category,
               'project_type': project_type, 'nameplate_rating_mw': nameplate_rating_mw,
               'planned_installation_date': planned_installation_date}} ORDER BY project_id)
  FROM d WHERE d.utility_id = c.utility_id AND d.circuit_id = c.circuit_id), []) AS projects
FROM c
"""

_DOUBLES = ("_mw", "_kv", "_length", "_cost", "_estimate", "_substation")


def _upto(sql: str, nth: int) -> str:
    """The query over rows delivered up to the nth latest delivery date."""
    day = f"(SELECT ingestion_date FROM days ORDER BY 1 DESC LIMIT 1 OFFSET {nth})"
    feeds = ", ".join(f"{name} AS (SELECT * FROM main.{name} WHERE ingestion_date <= {day})" for name in FEEDS)
    return f"(WITH {feeds} SELECT * FROM ({sql}))"


def _changes(sql: str, entity: str, key: str, columns: list[str]) -> str:
    tests = []
    for c in columns:
        if c not in ("utility_id", key, "ingestion_date", "last_refreshed", "gold_transformation_timestamp"):
            near = (f" AND NOT coalesce(abs(n.{c} - o.{c}) < 1e-9 * greatest(abs(n.{c}), abs(o.{c})), false)"
                    if c.endswith(_DOUBLES) else "")
            tests.append(f"CASE WHEN n.{c} IS DISTINCT FROM o.{c}{near} THEN '{c}' END")
    return f"""
SELECT '{entity}' AS entity, n.utility_id, n.{key} AS id,
       CASE WHEN o.utility_id IS NULL THEN 'added' ELSE 'changed' END AS change,
       CASE WHEN o.utility_id IS NOT NULL THEN [x FOR x IN [{", ".join(tests)}] IF x IS NOT NULL] END AS changed_columns
FROM {_upto(sql, 0)} n LEFT JOIN {_upto(sql, 1)} o ON o.utility_id = n.utility_id AND o.{key} = n.{key}
"""


RELEASE_CHANGES_SQL = f"""
WITH days AS ({" UNION ".join(f"SELECT ingestion_date FROM main.{name}" for name in FEEDS)})
SELECT * FROM ({_changes(MONTHLY_REFRESH_SQL, "circuit", "circuit_id", GOLD_CIRCUIT_COLUMNS)}
UNION ALL {_changes(GOLD_CIRCUIT_DER_SQL, "project", "project_id", GOLD_CIRCUIT_DER_COLUMNS)})
WHERE change = 'added' OR len(changed_columns) > 0
"""
