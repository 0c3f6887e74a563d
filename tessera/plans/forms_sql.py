"""Reference SQL (DuckDB dialect) for the form queries, used to test the Spark plans.

CSV pages are split with the same record and field expressions as
``tessera.sources.form_csv`` (in RE2 syntax), and columns bind by the
positions the dictionary gives them.  The crosswalk comes from
``tessera.plans.identity_sql``; row ids follow the Spark numbering order.
"""

from __future__ import annotations

from tessera.operators.row_ids import row_id_order_sql
from tessera.plans.identity_sql import RAW_LINK_CTE

_QUOTED = r'"(?:[^"]|"")*"'
_BARE = r'[^,"\r\n]*'
RECORD_RE = rf'(?:{_QUOTED}|{_BARE})(?:,(?:{_QUOTED}|{_BARE}))*(?:\r\n|\n|$)'
FIELD_RE = rf',({_QUOTED}|{_BARE})'
# White space as Unicode defines it (the same class the Spark plan uses).
BLANK_RE = r"^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$"

PARSED_CTE = f"""page_lines AS (
  SELECT export_id, project, form_name,
    list_filter(list_transform(list_filter(regexp_extract_all(body, '{RECORD_RE}'), lambda r: r <> ''),
                               lambda r: regexp_replace(r, '(\\r\\n|\\n)$', '')), lambda r: r <> '') AS lines
  FROM form_exports),
line_rows AS (
  SELECT export_id, project, form_name, unnest(lines) AS line,
    CAST(generate_subscripts(lines, 1) - 1 AS INTEGER) AS record_no
  FROM page_lines),
parsed AS (
  SELECT export_id, project, form_name, record_no,
    list_transform(regexp_extract_all(',' || line, '{FIELD_RE}', 1),
      lambda f: nullif(CASE WHEN starts_with(f, '"') THEN replace(substring(f, 2, length(f) - 2), '""', '"')
                            ELSE f END, '')) AS vals
  FROM line_rows WHERE record_no > 0),
dict AS (SELECT DISTINCT project, form_name, field_name, position, n_options FROM form_dictionary),
dict_fields AS (
  SELECT *, 2 + coalesce(sum(greatest(coalesce(n_options, 1), 1)) OVER (
      PARTITION BY project, form_name ORDER BY position, field_name
      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS base
  FROM dict),
cols AS (
  SELECT project, form_name,
    CASE WHEN n_options IS NULL THEN field_name ELSE field_name || '___' || CAST(k AS VARCHAR) END AS column_name,
    CAST(base + k AS INTEGER) AS position
  FROM (SELECT *, unnest(range(1, greatest(coalesce(n_options, 1), 1) + 1)) AS k FROM dict_fields)
  UNION ALL SELECT DISTINCT project, form_name, 'study_id', 1 FROM dict
  UNION ALL SELECT DISTINCT project, form_name, 'redcap_event_name', 2 FROM dict
  UNION ALL SELECT project, form_name, 'form_status', CAST(3 + sum(greatest(coalesce(n_options, 1), 1)) AS INTEGER)
    FROM dict GROUP BY project, form_name),
layout AS (
  SELECT project, form_name, list(column_name ORDER BY position) AS names FROM cols GROUP BY project, form_name),
staged AS (
  SELECT p.project, p.form_name, p.export_id, p.record_no, p.vals[1] AS study_id, p.vals[2] AS redcap_event_name,
    p.vals[len(p.vals)] AS form_status,
    map(l.names[3:len(l.names) - 1], p.vals[3:len(p.vals) - 1]) AS fields
  FROM parsed p JOIN layout l ON l.project = p.project AND l.form_name = p.form_name
  WHERE NOT contains(p.form_name, 'old'))"""

DEMOGRAPHICS_COLUMNS = ("study_id", "redcap_event_name", "date_enrolled", "ethnicity", "race", "sex",
                        "given_birth", "num_children", "form_status")
MEAL_COLUMNS = ("study_id", "redcap_event_name", "meal_description", "healthy", "form_status")
VISIT_COLUMNS = ("study_id", "redcap_event_name", "height", "weight", "prealb_b", "creat_b", "chol_b",
                 "transferrin_b", "ibd_flag", "form_status")


def form_cte(alias: str, form: str, columns: tuple[str, ...]) -> str:
    """Records of one form with its columns bound by dictionary position."""
    picks = ", ".join(
        f"vals[(SELECT position FROM cols WHERE form_name = '{form}' AND column_name = '{c}')] AS {c}"
        for c in columns)
    return f"{alias} AS (SELECT export_id, record_no, {picks} FROM parsed WHERE form_name = '{form}')"


BASE = f"""{RAW_LINK_CTE},
{PARSED_CTE},
{form_cte('demo', 'demographics', DEMOGRAPHICS_COLUMNS)},
{form_cte('meals', 'meal_description_form', MEAL_COLUMNS)},
{form_cte('visits', 'baseline_visit_data', VISIT_COLUMNS)},
subject AS (
  SELECT CAST(row_number() OVER (ORDER BY {row_id_order_sql(['d.export_id', 'd.record_no', 'l.id'])}) AS INTEGER) AS id,
    d.study_id, d.date_enrolled, d.ethnicity, d.race, d.sex, d.given_birth, d.num_children, l.ehb_id, l.ehb_id_int
  FROM demo d JOIN final_link l ON l.external_id = d.study_id WHERE d.form_status IS NOT NULL),
meal AS (
  SELECT CAST(row_number() OVER (ORDER BY {row_id_order_sql(['m.export_id', 'm.record_no', 'l.id'])}) AS INTEGER) AS id,
    m.study_id AS visit_id, m.redcap_event_name AS meal_type, m.meal_description, m.healthy, l.ehb_id
  FROM meals m JOIN final_link l ON l.external_id = m.study_id WHERE m.form_status IS NOT NULL),
visit AS (
  SELECT CAST(row_number() OVER (ORDER BY {row_id_order_sql(['v.export_id', 'v.record_no', 'l.id'])}) AS INTEGER) AS id,
    v.study_id AS visit_id, v.redcap_event_name AS visit_type, CAST(v.height AS INTEGER) AS height,
    CAST(v.weight AS INTEGER) AS weight, CAST(v.prealb_b AS DOUBLE) AS prealbumin, CAST(v.creat_b AS DOUBLE) AS creatine,
    CAST(v.chol_b AS DOUBLE) AS total_chol, CAST(v.transferrin_b AS DOUBLE) AS transferrin,
    v.ibd_flag IS NOT DISTINCT FROM 'No' AS ibd_flag, l.ehb_id
  FROM visits v JOIN final_link l ON l.external_id = v.study_id WHERE v.form_status IS NOT NULL),
meds AS (
  SELECT p.export_id, p.record_no, p.vals[1] AS study_id, p.vals[2] AS redcap_event_name,
    CAST(split_part(c.column_name, '___', 2) AS INTEGER) AS opt, p.vals[c.position] AS med_type
  FROM parsed p JOIN cols c ON c.form_name = p.form_name AND starts_with(c.column_name, 'meds___')
  WHERE p.form_name = 'baseline_visit_data'),
visit_medications AS (
  SELECT CAST(row_number() OVER (
      ORDER BY {row_id_order_sql(['m.export_id', 'm.record_no', 'm.opt', 'l.id'])}) AS INTEGER) AS id,
    m.study_id AS visit_id, m.redcap_event_name AS visit_type, m.med_type, l.ehb_id
  FROM meds m JOIN final_link l ON l.external_id = m.study_id WHERE m.med_type IS NOT NULL)"""

READ_FORM_CSV_SQL = f"""WITH {PARSED_CTE} SELECT export_id, record_no, vals AS "values" FROM parsed"""

FORM_SCHEMAS_SQL = f"""WITH {PARSED_CTE}
SELECT project, form_name, position, column_name, NOT contains(form_name, 'old') AS loaded FROM cols"""

STAGE_FORMS_SQL = f"""WITH {PARSED_CTE}
SELECT project, form_name, study_id, redcap_event_name, form_status, fields FROM staged"""

SUBJECT_SQL = f"WITH {BASE} SELECT * FROM subject"
MEAL_SQL = f"WITH {BASE} SELECT * FROM meal"
VISIT_SQL = f"WITH {BASE} SELECT * FROM visit"
VISIT_MEDICATIONS_SQL = f"WITH {BASE} SELECT * FROM visit_medications"

ENROLLMENT_TREND_SQL = f"""WITH {BASE}
SELECT CAST(date_trunc('month', CAST(date_enrolled AS DATE)) AS DATE) AS month, sex,
  count(DISTINCT ehb_id) AS n_subjects, count(*) AS n_rows
FROM subject GROUP BY ALL"""

COHORT_DEMOGRAPHICS_SQL = f"""WITH {BASE}
SELECT sex, ethnicity, race, count(DISTINCT ehb_id) AS n_subjects FROM subject GROUP BY ALL"""

_MEASURES = ("height", "weight", "prealbumin", "creatine", "total_chol", "transferrin")
_LONG = " UNION ALL ".join(
    f"SELECT visit_type, '{m}' AS measure, CAST({m} AS DOUBLE) AS value, ehb_id FROM visit" for m in _MEASURES)

VISIT_MEASURE_STATS_SQL = f"""WITH {BASE}, long AS ({_LONG})
SELECT visit_type, measure, count(value) AS n, avg(value) AS mean, stddev_samp(value) AS stddev,
  min(value) AS min, max(value) AS max, count(DISTINCT CASE WHEN value IS NOT NULL THEN ehb_id END) AS n_subjects
FROM long GROUP BY visit_type, measure"""

MEDICATION_PREVALENCE_SQL = f"""WITH {BASE},
per_med AS (SELECT visit_type, med_type, count(*) AS n_rows, count(DISTINCT ehb_id) AS n_subjects
            FROM visit_medications GROUP BY ALL),
per_type AS (SELECT visit_type, count(DISTINCT ehb_id) AS den FROM visit_medications GROUP BY ALL)
SELECT m.visit_type, m.med_type, m.n_rows, m.n_subjects, m.n_subjects / t.den AS share
FROM per_med m JOIN per_type t ON t.visit_type IS NOT DISTINCT FROM m.visit_type"""

MEDICATION_COOCCURRENCE_SQL = f"""WITH {BASE},
vm AS (SELECT DISTINCT visit_id, visit_type, ehb_id, med_type FROM visit_medications)
SELECT a.med_type AS med_a, b.med_type AS med_b, count(*) AS n_visits, count(DISTINCT a.ehb_id) AS n_subjects
FROM vm a JOIN vm b ON a.visit_id IS NOT DISTINCT FROM b.visit_id AND a.visit_type IS NOT DISTINCT FROM b.visit_type
  AND a.ehb_id = b.ehb_id AND a.med_type < b.med_type
GROUP BY ALL"""

MEAL_HEALTHY_SHARE_SQL = f"""WITH {BASE}
SELECT meal_type, count(*) AS n_meals, count(*) FILTER (WHERE healthy = 'Yes') AS n_yes,
  count(*) FILTER (WHERE healthy = 'No') AS n_no,
  count(*) - count(*) FILTER (WHERE healthy = 'Yes') - count(*) FILTER (WHERE healthy = 'No') AS n_other,
  count(DISTINCT ehb_id) AS n_subjects
FROM meal GROUP BY meal_type"""

MEAL_TEXT_TERMS_SQL = f"""WITH {BASE},
w AS (SELECT id, unnest(regexp_extract_all(lower(nfc_normalize(meal_description)), '[\\p{{L}}\\p{{M}}\\p{{Nd}}]+')) AS word
      FROM meal WHERE meal_description IS NOT NULL),
per_word AS (SELECT word, count(*) AS n_occurrences, count(DISTINCT id) AS n_meals FROM w GROUP BY word),
ranked AS (SELECT CAST(row_number() OVER (ORDER BY n_occurrences DESC, word ASC) AS INTEGER) AS rank, *
           FROM per_word)
SELECT rank, word, n_occurrences, n_meals FROM ranked WHERE rank <= 100"""

FORM_COMPLETENESS_SQL = f"""WITH {PARSED_CTE}
SELECT project, form_name, redcap_event_name, form_status, count(*) AS n_records,
  count(DISTINCT study_id) AS n_studies
FROM staged GROUP BY ALL"""

EXPORT_AUDIT_SQL = f"""WITH {RAW_LINK_CTE}, {PARSED_CTE},
pages_per_form AS (SELECT project, form_name, count(*) AS n_pages FROM form_exports GROUP BY ALL),
recs AS (
  SELECT project, form_name, count(*) AS n_records, count(DISTINCT vals) AS n_distinct_records,
    count(*) FILTER (WHERE NOT coalesce(vals[1] IN (SELECT external_id FROM final_link), false)) AS n_unlinked
  FROM parsed GROUP BY ALL)
SELECT p.project, p.form_name, p.n_pages, coalesce(r.n_records, 0) AS n_records,
  coalesce(r.n_distinct_records, 0) AS n_distinct_records, coalesce(r.n_unlinked, 0) AS n_unlinked
FROM pages_per_form p LEFT JOIN recs r ON r.project = p.project AND r.form_name = p.form_name"""

FORM_FIELD_PROFILE_SQL = f"""WITH {PARSED_CTE},
vals AS (
  SELECT c.form_name, c.column_name, p.vals[c.position] AS v
  FROM cols c LEFT JOIN parsed p ON p.project = c.project AND p.form_name = c.form_name
  WHERE NOT contains(c.form_name, 'old'))
SELECT form_name, column_name, count(v) AS n_values, count(DISTINCT v) AS n_distinct,
  CAST(max(length(v)) AS INTEGER) AS max_length,
  count(*) FILTER (WHERE regexp_matches(v, '{BLANK_RE}')) AS n_blank,
  count(*) FILTER (WHERE v = 'NULL') AS n_null_text
FROM vals GROUP BY form_name, column_name"""

STUDY_FORM_COVERAGE_SQL = f"""WITH {RAW_LINK_CTE}, {PARSED_CTE},
s AS (SELECT * FROM staged WHERE form_name IN ('demographics', 'meal_description_form', 'baseline_visit_data')),
per_study AS (
  SELECT study_id,
    coalesce(bool_or(form_name = 'demographics' AND form_status IS NOT NULL), false) AS has_demographics,
    count(*) FILTER (WHERE form_name = 'meal_description_form' AND form_status IS NOT NULL) AS n_meals,
    count(DISTINCT CASE WHEN form_name = 'baseline_visit_data' AND form_status IS NOT NULL
                        THEN redcap_event_name END) AS n_visit_events
  FROM s GROUP BY study_id),
links AS (SELECT external_id, count(*) AS n FROM final_link GROUP BY external_id)
SELECT p.study_id, p.has_demographics, p.n_meals, p.n_visit_events, coalesce(l.n, 0) AS n_links
FROM per_study p LEFT JOIN links l ON l.external_id = p.study_id"""

AGE_AT_ENROLLMENT_SQL = f"""WITH {BASE},
pairs AS (
  SELECT DISTINCT d.study_id, l.ehb_id, l.dob, CAST(d.date_enrolled AS DATE) AS date_enrolled
  FROM demo d JOIN final_link l ON l.external_id = d.study_id
  WHERE d.form_status IS NOT NULL AND l.dob IS NOT NULL AND d.date_enrolled IS NOT NULL),
adj AS (
  SELECT *, year(date_enrolled) AS oy,
    (month(dob) = 2 AND day(dob) = 29 AND NOT ((year(date_enrolled) % 4 = 0 AND year(date_enrolled) % 100 <> 0)
      OR year(date_enrolled) % 400 = 0)) AS feb29
  FROM pairs)
SELECT study_id, ehb_id, dob, date_enrolled,
  CAST(oy - year(dob) - CASE WHEN (month(date_enrolled), day(date_enrolled))
      < (CASE WHEN feb29 THEN 3 ELSE month(dob) END, CASE WHEN feb29 THEN 1 ELSE day(dob) END)
    THEN 1 ELSE 0 END AS INTEGER) AS age_years
FROM adj"""


def forms_oracle_sql() -> dict[str, str]:
    return {
        "read_form_csv": READ_FORM_CSV_SQL,
        "form_schemas": FORM_SCHEMAS_SQL,
        "stage_forms": STAGE_FORMS_SQL,
        "subject": SUBJECT_SQL,
        "meal": MEAL_SQL,
        "visit": VISIT_SQL,
        "visit_medications": VISIT_MEDICATIONS_SQL,
        "enrollment_trend": ENROLLMENT_TREND_SQL,
        "cohort_demographics": COHORT_DEMOGRAPHICS_SQL,
        "visit_measure_stats": VISIT_MEASURE_STATS_SQL,
        "medication_prevalence": MEDICATION_PREVALENCE_SQL,
        "medication_cooccurrence": MEDICATION_COOCCURRENCE_SQL,
        "meal_healthy_share": MEAL_HEALTHY_SHARE_SQL,
        "meal_text_terms": MEAL_TEXT_TERMS_SQL,
        "form_completeness": FORM_COMPLETENESS_SQL,
        "export_audit": EXPORT_AUDIT_SQL,
        "form_field_profile": FORM_FIELD_PROFILE_SQL,
        "study_form_coverage": STUDY_FORM_COVERAGE_SQL,
        "age_at_enrollment": AGE_AT_ENROLLMENT_SQL,
    }
