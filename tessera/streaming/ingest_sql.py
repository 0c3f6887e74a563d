"""Reference SQL (DuckDB dialect) for the streaming queries' final results, used to test them."""

from __future__ import annotations

from tessera.plans.identity_sql import ENTRIES_CTE

LINK_STREAM_INGEST_SQL = f"""WITH {ENTRIES_CTE}
SELECT ehb_id, external_system_id, external_id, organization_id, organization_subject_id, dob, created, payload_id
FROM crosswalk"""

SPECIMEN_ARRIVALS_STREAM_SQL = """SELECT CAST(received_on AS DATE) AS day, unit_id, count(*) AS n_arrivals,
  count(*) FILTER (WHERE location_id = 426) AS n_at_disposal,
  count(*) FILTER (WHERE status IS NULL OR status IN ('X', 'U', 'S')) AS n_excluded
FROM lab_aliquot GROUP BY ALL"""

OVERDUE_SPECIMENS_STREAM_SQL = """WITH due AS (
  SELECT sample_id, sdg_id, received_on, received_on + INTERVAL 30 DAY AS due_at FROM lab_sample WHERE received_on IS NOT NULL)
SELECT * FROM due
WHERE due_at < (SELECT max(received_on) FROM (SELECT received_on FROM lab_sample UNION ALL SELECT received_on FROM lab_aliquot))
  AND NOT EXISTS (SELECT 1 FROM lab_aliquot a WHERE a.sample_id = due.sample_id AND a.received_on <= due.due_at)"""


def streaming_oracle_sql() -> dict[str, str]:
    return {"link_stream_ingest": LINK_STREAM_INGEST_SQL, "specimen_arrivals_stream": SPECIMEN_ARRIVALS_STREAM_SQL,
            "overdue_specimens_stream": OVERDUE_SPECIMENS_STREAM_SQL}
