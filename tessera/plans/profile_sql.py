"""Reference SQL (DuckDB dialect) for the subject profile, used to test the Spark plan."""

from __future__ import annotations

from tessera.plans.forms_sql import BASE
from tessera.plans.lab_sql import SPECIMENS_CTE, VISITS_CTE

LAB_VISIT_ROWS_CTE = VISITS_CTE.replace("visits AS (", "lab_visit_rows AS (", 1)

SUBJECT_PROFILE_SQL = f"""WITH {BASE}, {SPECIMENS_CTE}, {LAB_VISIT_ROWS_CTE},
portal AS (SELECT DISTINCT md5(CAST(ehb_id AS VARCHAR)) AS ehb_id,
             'Z' || CAST(CAST(ehb_id AS BIGINT) * 177 AS VARCHAR) AS research_id FROM raw_link),
study_ids AS (SELECT ehb_id, count(DISTINCT external_id) AS n FROM final_link WHERE external_system_id = 1
              GROUP BY ehb_id),
form_visits AS (SELECT ehb_id, count(DISTINCT visit_id || chr(1) || visit_type) AS n FROM visit GROUP BY ehb_id),
med_types AS (SELECT ehb_id, count(DISTINCT med_type) AS n FROM visit_medications GROUP BY ehb_id),
meal_rows AS (SELECT ehb_id, count(*) AS n FROM meal GROUP BY ehb_id),
names AS (SELECT DISTINCT ehb_id, external_id AS name FROM final_link WHERE external_system_id = 2),
visits_per_name AS (SELECT sample_subject_id AS name, count(*) AS v FROM lab_visit_rows GROUP BY 1),
specimens_per_name AS (SELECT sample_subject_name AS name, count(DISTINCT aliquot_id) AS s FROM specimens
                       WHERE available_flag = 'Y' GROUP BY 1),
lab AS (SELECT n.ehb_id, sum(v.v) AS n_lab_visits, sum(s.s) AS n_available_specimens
        FROM names n LEFT JOIN visits_per_name v ON v.name = n.name LEFT JOIN specimens_per_name s ON s.name = n.name
        GROUP BY n.ehb_id)
SELECT p.ehb_id, p.research_id, coalesce(si.n, 0) AS n_study_ids, coalesce(fv.n, 0) AS n_form_visits,
  coalesce(mt.n, 0) AS n_medications, coalesce(mr.n, 0) AS n_meals,
  CAST(coalesce(l.n_lab_visits, 0) AS BIGINT) AS n_lab_visits,
  CAST(coalesce(l.n_available_specimens, 0) AS BIGINT) AS n_available_specimens
FROM portal p
LEFT JOIN study_ids si ON si.ehb_id = p.ehb_id
LEFT JOIN form_visits fv ON fv.ehb_id = p.ehb_id
LEFT JOIN med_types mt ON mt.ehb_id = p.ehb_id
LEFT JOIN meal_rows mr ON mr.ehb_id = p.ehb_id
LEFT JOIN lab l ON l.ehb_id = p.ehb_id"""


def profile_oracle_sql() -> dict[str, str]:
    return {"subject_profile": SUBJECT_PROFILE_SQL}
