"""Reference SQL (DuckDB dialect) for the research products, used to test the Spark plans."""

from __future__ import annotations

from tessera.plans.forms_sql import BASE
from tessera.plans.lab_sql import SPECIMENS_CTE
from tessera.plans.profile_sql import LAB_VISIT_ROWS_CTE

CATALOG_CTE = f"""{BASE}, {SPECIMENS_CTE},
catalog AS (
  SELECT DISTINCT s.aliquot_name, 'Z' || CAST(CAST(l.ehb_id_int AS BIGINT) * 177 AS VARCHAR) AS research_id,
    s.sample_type, s.secondary_sample_type, s.volume_remaining, s.vol_units, s.collection_event_name, d.sex, d.race,
    v.height, v.weight, v.ibd_flag
  FROM specimens s
  LEFT JOIN final_link l ON l.external_system_id = 2 AND l.external_id = s.sample_subject_name
  LEFT JOIN subject d ON d.ehb_id = l.ehb_id
  LEFT JOIN visit v ON v.ehb_id = l.ehb_id AND v.visit_type = s.collection_event_name
  WHERE s.available_flag = 'Y')"""

SPECIMEN_CATALOG_SQL = f"WITH {CATALOG_CTE} SELECT * FROM catalog"

COHORT_FEASIBILITY_SQL = f"""WITH {CATALOG_CTE}
SELECT concat_ws(',', CASE WHEN grouping(sex) = 0 THEN 'sex' END, CASE WHEN grouping(ibd_flag) = 0 THEN 'ibd_flag' END,
    CASE WHEN grouping(sample_type) = 0 THEN 'sample_type' END,
    CASE WHEN grouping(collection_event_name) = 0 THEN 'collection_event_name' END) AS filters,
  sex, ibd_flag, sample_type, collection_event_name, count(DISTINCT research_id) AS n_subjects,
  count(DISTINCT aliquot_name) AS n_specimens
FROM catalog GROUP BY CUBE (sex, ibd_flag, sample_type, collection_event_name)"""

SUBJECT_TIMELINE_SQL = f"""WITH {BASE}, {SPECIMENS_CTE}, {LAB_VISIT_ROWS_CTE},
names AS (SELECT DISTINCT ehb_id, external_id AS name FROM final_link WHERE external_system_id = 2),
dated AS (
  SELECT ehb_id, CAST(date_enrolled AS DATE) AS event_date, 'enrolled' AS event_type, study_id AS item FROM subject
  UNION ALL SELECT ehb_id, CAST(created AS DATE), 'linked', external_system_id || ':' || external_id FROM final_link
  UNION ALL SELECT n.ehb_id, v.visit_time_date, 'lab_visit', CAST(v.visit_id AS VARCHAR)
    FROM lab_visit_rows v JOIN names n ON n.name = v.sample_subject_id
  UNION ALL SELECT n.ehb_id, s.collect_date_time, 'collected', s.aliquot_name
    FROM specimens s JOIN names n ON n.name = s.sample_subject_name),
days AS (SELECT ehb_id, event_date, lag(event_date) OVER (PARTITION BY ehb_id ORDER BY event_date) AS before
         FROM (SELECT DISTINCT ehb_id, event_date FROM dated WHERE event_date IS NOT NULL))
SELECT d.ehb_id, d.event_date, d.event_type, count(DISTINCT d.item) AS n_events,
  CAST(any_value(d.event_date - y.before) AS INTEGER) AS days_since_previous
FROM dated d JOIN days y ON y.ehb_id = d.ehb_id AND y.event_date = d.event_date GROUP BY 1, 2, 3"""

SOURCE_RECONCILIATION_SQL = f"""WITH {BASE},
known AS (SELECT DISTINCT 1 AS system, study_id AS id FROM staged WHERE study_id IS NOT NULL
            UNION SELECT 2, name FROM lab_sdg),
links AS (SELECT external_system_id AS system, external_id AS id, count(DISTINCT ehb_id) AS n FROM final_link
          WHERE external_system_id IN (1, 2) GROUP BY 1, 2)
SELECT system AS external_system_id, id AS external_id, 'unlinked' AS issue, CAST(0 AS BIGINT) AS n_subjects
  FROM known ANTI JOIN links USING (system, id)
UNION ALL SELECT system, id, 'unknown_record', n FROM links ANTI JOIN known USING (system, id)
UNION ALL SELECT system, id, 'shared', n FROM links WHERE n > 1 AND id <> ''"""


TIME_TO_FIRST_SPECIMEN_SQL = f"""WITH {BASE}, {SPECIMENS_CTE},
cases AS (SELECT ehb_id, sex, min(CAST(date_enrolled AS DATE)) AS start FROM subject GROUP BY ehb_id, sex
          HAVING min(CAST(date_enrolled AS DATE)) IS NOT NULL),
days AS (SELECT DISTINCT l.ehb_id, s.collect_date_time AS day FROM specimens s
         JOIN final_link l ON l.external_system_id = 2 AND l.external_id = s.sample_subject_name),
firsts AS (SELECT c.ehb_id, c.sex, c.start, min(d.day) AS first FROM cases c
           LEFT JOIN days d ON d.ehb_id = c.ehb_id AND d.day >= c.start GROUP BY ALL),
waits AS (SELECT sex, first IS NOT NULL AS ended,
            coalesce(first, (SELECT max(collect_date_time) FROM specimens)) - start AS days FROM firsts),
ends AS (SELECT sex, days, count(*) AS n_ended FROM waits WHERE ended GROUP BY sex, days),
risk AS (SELECT e.sex, e.days, e.n_ended, count(*) AS n_at_risk FROM ends e
         JOIN waits w ON w.sex IS NOT DISTINCT FROM e.sex AND w.days >= e.days GROUP BY ALL)
SELECT sex, CAST(days AS INTEGER) AS days, n_at_risk, n_ended,
  product(1 - n_ended / n_at_risk) OVER (PARTITION BY sex ORDER BY days) AS share_waiting FROM risk"""

ANONYMOUS_COHORT_RELEASE_SQL = f"""WITH {BASE},
people AS (
  SELECT ehb_id, min(race) AS race, min(ethnicity) AS ethnicity, min(sex) AS sex,
    (SELECT year(min(dob)) FROM final_link l WHERE l.ehb_id = s.ehb_id) AS year FROM subject s GROUP BY ehb_id),
ways AS (
  SELECT * FROM (VALUES (0), (1), (2)) b(birth), (VALUES (0), (1)) r(no_race), (VALUES (0), (1)) e(no_ethnicity),
    (VALUES (0), (1)) s(no_sex)),
groups AS (
  SELECT birth, no_race, no_ethnicity, no_sex,
    CAST(CASE birth WHEN 0 THEN year WHEN 1 THEN year // 10 * 10 END AS INTEGER) AS birth_year,
    if(no_race = 1, '*', race) AS race, if(no_ethnicity = 1, '*', ethnicity) AS ethnicity, if(no_sex = 1, '*', sex) AS sex,
    count(*) AS n_subjects
  FROM people, ways GROUP BY ALL),
best AS (
  SELECT birth, no_race, no_ethnicity, no_sex FROM groups GROUP BY birth, no_race, no_ethnicity, no_sex
  HAVING coalesce(sum(n_subjects) FILTER (WHERE n_subjects < 5), 0) <= 0.01 * sum(n_subjects)
  ORDER BY CAST(birth = 2 AS INTEGER) + no_race + no_ethnicity + no_sex, birth,
    coalesce(sum(n_subjects) FILTER (WHERE n_subjects < 5), 0), no_race, no_ethnicity LIMIT 1)
SELECT birth_year, race, ethnicity, sex, n_subjects FROM groups JOIN best USING (birth, no_race, no_ethnicity, no_sex)
WHERE n_subjects >= 5"""

_VISIT_NUMBERS = "\n".join(
    f"  UNION SELECT ehb_id, NULL, visit_type, '{c}', CAST({c} AS DOUBLE), NULL FROM visit WHERE {c} IS NOT NULL"
    for c in ("height", "weight", "prealbumin", "creatine", "total_chol", "transferrin"))
_SUBJECT_TEXTS = "\n".join(
    f"  UNION SELECT ehb_id, NULL, NULL, '{c}', NULL, {c} FROM subject WHERE {c} IS NOT NULL"
    for c in ("sex", "race", "ethnicity", "given_birth", "num_children"))

RESEARCH_RELEASE_SQL = f"""WITH {BASE}, {SPECIMENS_CTE}, {LAB_VISIT_ROWS_CTE},
names AS (
  SELECT DISTINCT ehb_id, external_id AS name,
    (SELECT min(CAST(date_enrolled AS DATE)) FROM subject s WHERE s.ehb_id = l.ehb_id) AS start
  FROM final_link l WHERE external_system_id = 2),
facts(ehb_id, day, event, concept, value_number, value_text) AS (
  SELECT ehb_id, NULL, visit_type, 'ibd_flag', CAST(NULL AS DOUBLE), CAST(ibd_flag AS VARCHAR) FROM visit
  UNION SELECT ehb_id, NULL, visit_type, 'med_type', NULL, med_type FROM visit_medications
  UNION SELECT ehb_id, NULL, meal_type, 'healthy', NULL, healthy FROM meal WHERE healthy IS NOT NULL
{_VISIT_NUMBERS}
{_SUBJECT_TEXTS}
  UNION SELECT n.ehb_id, v.visit_time_date - n.start, v.visit_name, 'sd_group_name', NULL, v.sd_group_name
    FROM lab_visit_rows v JOIN names n ON n.name = v.sample_subject_id WHERE v.sd_group_name IS NOT NULL
  UNION SELECT n.ehb_id, s.collect_date_time - n.start, s.collection_event_name, 'sample_type',
      count(DISTINCT s.aliquot_name), s.sample_type
    FROM specimens s JOIN names n ON n.name = s.sample_subject_name GROUP BY ALL)
SELECT 'Z' || CAST(CAST(p.ehb_id_int AS BIGINT) * 177 AS VARCHAR) AS research_id, CAST(day AS INTEGER) AS day, event, concept,
  value_number, value_text
FROM facts JOIN (SELECT DISTINCT ehb_id, ehb_id_int FROM final_link) p USING (ehb_id)"""


def research_oracle_sql() -> dict[str, str]:
    return {"specimen_catalog": SPECIMEN_CATALOG_SQL, "cohort_feasibility": COHORT_FEASIBILITY_SQL,
            "subject_timeline": SUBJECT_TIMELINE_SQL, "source_reconciliation": SOURCE_RECONCILIATION_SQL,
            "time_to_first_specimen": TIME_TO_FIRST_SPECIMEN_SQL, "anonymous_cohort_release": ANONYMOUS_COHORT_RELEASE_SQL,
            "research_release": RESEARCH_RELEASE_SQL}
