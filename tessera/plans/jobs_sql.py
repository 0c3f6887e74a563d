"""Reference SQL (DuckDB dialect) for the entry-point jobs, used to test them.

A job returns one summary row per table it leaves published; the SQL states
those counts from the same building blocks as the table queries.
"""

from __future__ import annotations

from tessera.plans import lab as LB
from tessera.plans.forms_sql import BASE, PARSED_CTE
from tessera.plans.identity_sql import RAW_LINK_CTE
from tessera.plans.lab_sql import COHORT_CTE, SPECIMENS_CTE, SUBJECTS_CTE, VISITS_CTE
from tessera.sources.tables import LAB_TABLES

_FORM_COUNTS = """SELECT 'portal_subject' AS table_name, CAST(count(DISTINCT ehb_id) AS BIGINT) AS n_rows FROM raw_link
UNION ALL SELECT 'ehb_link', count(*) FROM final_link
UNION ALL SELECT 'subject', count(*) FROM subject
UNION ALL SELECT 'meal', count(*) FROM meal
UNION ALL SELECT 'visit', count(*) FROM visit
UNION ALL SELECT 'visit_medications', count(*) FROM visit_medications"""


def _etl(log_rows: int) -> str:
    return f"WITH {BASE}\n{_FORM_COUNTS}\nUNION ALL SELECT 'etl_stats', CAST({log_rows} AS BIGINT)"


RUN_ETL_SQL = _etl(1)
# The restart query stops the first run after the log step, so two runs log.
RUN_ETL_RESTART_SQL = _etl(2)

RUN_TRANSFORM_SQL = f"""WITH {BASE}
SELECT 'ehb_link_md5' AS table_name, count(*) AS n_rows FROM raw_link
UNION ALL {_FORM_COUNTS.replace("SELECT 'portal_subject' AS table_name, ", "SELECT 'portal_subject', ")
            .replace(" AS n_rows FROM raw_link", " FROM raw_link")}
UNION ALL SELECT 'etl_stats', CAST(1 AS BIGINT)"""

RUN_STAGING_SQL = f"""WITH {RAW_LINK_CTE}, {PARSED_CTE}
SELECT 'ehb_link_raw' AS table_name, count(*) AS n_rows FROM raw_link
UNION ALL
SELECT l.form_name, count(p.export_id)
FROM layout l LEFT JOIN parsed p
  ON p.project = l.project AND p.form_name = l.form_name AND NOT contains(l.form_name, 'old')
GROUP BY l.form_name"""

RUN_CLEANUP_SQL = """SELECT 'ehb_link_md5' AS table_name, true AS dropped
UNION ALL SELECT 'ehb_link_raw', true"""

# Cohort, decoded types and specimens, then subjects and visits over the same cohort.
LAB_STAGING_CTES = f"{SPECIMENS_CTE}, {SUBJECTS_CTE.removeprefix(COHORT_CTE + ',').lstrip()}, {VISITS_CTE}"

RUN_LAB_STAGING_SQL = f"""WITH {LAB_STAGING_CTES}
SELECT '{LB.SUBJECT_TABLE}' AS table_name, count(*) AS n_rows FROM subjects
UNION ALL SELECT '{LB.VISIT_TABLE}', count(*) FROM visits
UNION ALL SELECT '{LB.SPECIMEN_TABLE}', count(*) FROM specimens
UNION ALL SELECT '{LB.CBIO_TABLE}', CAST(0 AS BIGINT)"""

EXTRACT_LAB_TABLES_SQL = "\nUNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS n_rows FROM {t}" for t in LAB_TABLES)

INCREMENTAL_LINK_REFRESH_SQL = f"WITH {RAW_LINK_CTE} SELECT * FROM raw_link"

SPECIMEN_INVENTORY_MERGE_SQL = f"WITH {SPECIMENS_CTE} SELECT * FROM specimens"


def _rule_selects(table: str, source: str, rules) -> list[str]:
    out = [f"SELECT '{table}' AS table_name, 'not_null:{c}' AS rule, count(*) FILTER (WHERE {c} IS NULL) AS violations "
           f"FROM {source}" for c in rules.not_null]
    out += [f"SELECT '{table}', 'max_length:{c}', count(*) FILTER (WHERE length({c}) > {n}) FROM {source}"
            for c, n in rules.max_length.items()]
    out += [f"SELECT '{table}', 'unique:{c}', count(*) FROM (SELECT {c} FROM {source} WHERE {c} IS NOT NULL "
            f"GROUP BY {c} HAVING count(*) > 1)" for c in rules.unique]
    return out


LAB_CONSTRAINT_REPORT_SQL = f"WITH {LAB_STAGING_CTES}\n" + "\nUNION ALL ".join(
    _rule_selects(LB.SUBJECT_TABLE, "subjects", LB.SUBJECT_RULES)
    + _rule_selects(LB.VISIT_TABLE, "visits", LB.VISIT_RULES)
    + _rule_selects(LB.SPECIMEN_TABLE, "specimens", LB.SPECIMEN_RULES))


def jobs_oracle_sql() -> dict[str, str]:
    return {
        "run_etl": RUN_ETL_SQL,
        "run_etl_restart": RUN_ETL_RESTART_SQL,
        "run_transform": RUN_TRANSFORM_SQL,
        "run_staging": RUN_STAGING_SQL,
        "run_cleanup": RUN_CLEANUP_SQL,
        "run_lab_staging": RUN_LAB_STAGING_SQL,
        "extract_lab_tables": EXTRACT_LAB_TABLES_SQL,
        "incremental_link_refresh": INCREMENTAL_LINK_REFRESH_SQL,
        "specimen_inventory_merge": SPECIMEN_INVENTORY_MERGE_SQL,
        "lab_constraint_report": LAB_CONSTRAINT_REPORT_SQL,
    }
