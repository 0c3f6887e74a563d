"""Reference SQL (DuckDB dialect) for the lab queries, used to test the Spark plans.

Each constant computes the same rows as the Spark function of the same name
in ``tessera.plans.lab``, over the raw lab tables registered as views.  The
SQL shares its building blocks (cohort, decoded types, specimen rows) through
the CTE fragments below.
"""

from __future__ import annotations

# Cohort subjects: study 7316, status present and not excluded.
COHORT_CTE = """cohort AS (
  SELECT g.sdg_id, g.name, g.external_reference, u.u_collection_site
  FROM lab_sdg g JOIN lab_sdg_user u ON u.sdg_id = g.sdg_id
  WHERE u.u_sd_study_name = '7316' AND g.status IS NOT NULL AND g.status NOT IN ('X', 'U', 'S'))"""

TYPES_CTE = """phrase AS (SELECT DISTINCT phrase_name, phrase_description FROM lab_phrase_entry),
types AS (
  SELECT au.*, p.phrase_description AS sample_type, p1.phrase_description AS secondary_sample_type,
         coalesce(p.phrase_description, '') || ' ' || coalesce(p1.phrase_description, '') AS full_sample_type_desc
  FROM lab_aliquot_user au
  LEFT JOIN phrase p ON p.phrase_name = au.u_sample_type
  LEFT JOIN phrase p1 ON p1.phrase_name = au.u_secondary_sample_type
  WHERE p.phrase_description IS NOT NULL AND p.phrase_description NOT IN ('TISS', 'CELN', 'CSF', 'BLD')
    AND strpos(p.phrase_description, 'PENN') = 0
    AND (p1.phrase_description IS NULL
         OR (p1.phrase_description NOT IN ('Frozen Media', 'FFRZ', 'FFZM')
             AND NOT starts_with(p1.phrase_description, 'EDTA P')
             AND strpos(p1.phrase_description, 'PENN') = 0)))"""


def rr_date_sql(text: str) -> str:
    """Day-month-year text to a date; two-digit years slide around the current year."""
    pat = r"'^(\d{1,2})-([A-Za-z]{3})-(\d{2}|\d{4})$'"
    day = f"CAST(regexp_extract({text}, {pat}, 1) AS INTEGER)"
    mon = (f"((strpos('JANFEBMARAPRMAYJUNJULAUGSEPOCTNOVDEC', upper(regexp_extract({text}, {pat}, 2))) - 1)"
           " // 3 + 1)")
    y = f"regexp_extract({text}, {pat}, 3)"
    yy = f"CAST({y} AS INTEGER)"
    asof = "year(current_date)"
    c = f"({asof} // 100 * 100)"
    r = f"({asof} % 100)"
    year = (f"CASE WHEN length({y}) = 4 THEN {yy} WHEN {r} < 50 THEN "
            f"CASE WHEN {yy} < 50 THEN {c} + {yy} ELSE {c} - 100 + {yy} END "
            f"ELSE CASE WHEN {yy} >= 50 THEN {c} + {yy} ELSE {c} + 100 + {yy} END END")
    return f"CASE WHEN {text} IS NULL THEN NULL ELSE make_date({year}, {mon}, {day}) END"


SPECIMENS_CTE = f"""{COHORT_CTE},
{TYPES_CTE},
specimens AS (
  SELECT c.sdg_id, c.name AS sample_subject_name, c.u_collection_site AS collection_site,
    CASE WHEN c.external_reference = '0' THEN c.name ELSE lpad(c.external_reference, 16, ' ') END
      AS potential_universal_id,
    su.u_sd_visit_name AS visit_name, a.aliquot_id, a.name AS aliquot_name, f.parent_aliquot_id,
    a.sample_id AS visit_id, a.received_on, t.u_sample_type AS sample_type_code,
    t.u_secondary_sample_type AS secondary_sample_code, t.sample_type, t.secondary_sample_type,
    t.full_sample_type_desc, t.u_sd_collect_event_name AS collection_event_name, t.u_drw_alq_note AS draw_note,
    t.u_tissue_type AS tissue_type, t.u_specimen_category AS specimen_category,
    t.u_collect_method AS collect_method, t.u_received_date_time AS received_date_time,
    CAST(t.u_volume_received AS DOUBLE) AS volume_received, CAST(t.u_vol_remain AS DOUBLE) AS volume_remaining,
    un.name AS vol_units, CAST(t.u_conc AS DOUBLE) AS concentration, t.u_units AS conc_units, a.unit_id,
    CASE WHEN a.location_id = 426 THEN 'Y' END AS disposed_flag,
    CASE WHEN t.u_alq_status IS NULL AND (a.location_id IS NULL OR a.location_id <> 426) THEN 'Y' END
      AS available_flag,
    t.u_disposed AS disposed, a.location_id, {rr_date_sql('t.u_collect_date_time')} AS collect_date_time
  FROM lab_aliquot a
  JOIN types t ON t.aliquot_id = a.aliquot_id
  JOIN lab_sample s ON s.sample_id = a.sample_id
  JOIN lab_sample_user su ON su.sample_id = s.sample_id
  JOIN cohort c ON c.sdg_id = s.sdg_id
  LEFT JOIN lab_aliquot_formulation f ON f.child_aliquot_id = a.aliquot_id
  LEFT JOIN lab_unit un ON un.unit_id = a.unit_id
  WHERE a.status IS NOT NULL AND a.status NOT IN ('X', 'U', 'S'))"""

SUBJECTS_CTE = f"""{COHORT_CTE},
subjects AS (
  SELECT sdg_id, name AS sample_subject_id, external_reference, u_collection_site AS collection_site,
    CASE WHEN external_reference = '0' THEN name ELSE lpad(external_reference, 16, ' ') END
      AS potential_universal_id
  FROM cohort WHERE external_reference IS NOT NULL AND external_reference NOT IN ('0', '00'))"""

VISITS_CTE = """visits AS (
  SELECT s.sample_id AS visit_id, c.name AS sample_subject_id, s.sdg_id, CAST(s.received_on AS DATE) AS received_on,
    su.u_sd_group_name AS sd_group_name, su.u_sd_visit_name AS visit_name, s.description AS visit_description,
    CAST(su.u_visit_time_date AS DATE) AS visit_time_date
  FROM lab_sample s JOIN lab_sample_user su ON su.sample_id = s.sample_id JOIN cohort c ON c.sdg_id = s.sdg_id
  WHERE s.status IS NOT NULL AND s.status NOT IN ('X', 'U', 'S'))"""

LAB_SUBJECTS_SQL = f"WITH {SUBJECTS_CTE} SELECT * FROM subjects"

LAB_VISITS_SQL = f"WITH {COHORT_CTE}, {VISITS_CTE} SELECT * FROM visits"

SPECIMEN_TYPES_SQL = f"""WITH {TYPES_CTE}
SELECT aliquot_id, u_sample_type AS sample_type_code, u_secondary_sample_type AS secondary_sample_code,
  sample_type, secondary_sample_type, full_sample_type_desc FROM types"""

COLLECT_DATE_PARSE_SQL = f"""SELECT aliquot_id, u_collect_date_time AS collect_text,
  {rr_date_sql('u_collect_date_time')} AS collect_date FROM lab_aliquot_user"""

LAB_SPECIMENS_SQL = f"WITH {SPECIMENS_CTE} SELECT * FROM specimens ORDER BY aliquot_id, received_on NULLS LAST"

LAB_ORPHANS_SQL = f"""WITH {SPECIMENS_CTE}, {VISITS_CTE},
subj AS (SELECT sdg_id FROM cohort WHERE external_reference IS NOT NULL AND external_reference NOT IN ('0', '00')),
keys AS (SELECT DISTINCT aliquot_id, sdg_id, visit_id FROM specimens)
SELECT k.aliquot_id, k.sdg_id, k.visit_id,
  k.sdg_id IN (SELECT sdg_id FROM subj) AS subject_staged,
  k.visit_id IN (SELECT visit_id FROM visits) AS visit_staged
FROM keys k
WHERE k.sdg_id NOT IN (SELECT sdg_id FROM subj) OR k.visit_id NOT IN (SELECT visit_id FROM visits)"""

LATE_SPECIMEN_RECEIPTS_SQL = """SELECT * FROM (
  SELECT a.aliquot_id, a.sample_id, a.received_on AS aliquot_received, s.received_on AS visit_received,
    (epoch_us(a.received_on) - epoch_us(s.received_on)) / 3600000000.0 AS lag_hours
  FROM lab_aliquot a JOIN lab_sample s ON s.sample_id = a.sample_id) t
WHERE lag_hours < 0 OR lag_hours > 8760"""

INVENTORY_BY_SUBJECT_TYPE_SQL = f"""WITH {SPECIMENS_CTE}
SELECT sdg_id, sample_type, count(DISTINCT aliquot_id) AS n_available, sum(volume_remaining) AS volume_remaining,
  CASE WHEN count(DISTINCT vol_units) = 1 THEN min(vol_units) END AS vol_units
FROM specimens WHERE available_flag = 'Y' GROUP BY sdg_id, sample_type"""

TOP_SUBJECTS_BY_SPECIMENS_SQL = f"""WITH {SPECIMENS_CTE},
counts AS (SELECT sdg_id, min(sample_subject_name) AS sample_subject_name, count(DISTINCT aliquot_id) AS n_specimens
           FROM specimens GROUP BY sdg_id),
ranked AS (SELECT *, CAST(rank() OVER (ORDER BY n_specimens DESC) AS INTEGER) AS rank FROM counts)
SELECT rank, sdg_id, sample_subject_name, n_specimens FROM ranked WHERE rank <= 20"""

SUBJECT_SPECIMEN_COUNTS_SQL = """WITH per_visit AS (
  SELECT sample_id, count(*) AS n,
    count(*) FILTER (WHERE status IS NULL OR status IN ('X', 'U', 'S')) AS x, max(received_on) AS last
  FROM lab_aliquot GROUP BY sample_id),
per_subject AS (
  SELECT s.sdg_id, count(*) AS n_visits, sum(p.n) AS n_specimens, sum(p.x) AS n_excluded, max(p.last) AS last_received
  FROM lab_sample s LEFT JOIN per_visit p ON p.sample_id = s.sample_id GROUP BY s.sdg_id)
SELECT g.sdg_id, coalesce(p.n_visits, 0) AS n_visits, coalesce(p.n_specimens, 0) AS n_specimens,
  coalesce(p.n_excluded, 0) AS n_excluded, p.last_received
FROM lab_sdg g LEFT JOIN per_subject p ON p.sdg_id = g.sdg_id"""

LAB_VISITS_BY_MONTH_SQL = f"""WITH {COHORT_CTE}, {VISITS_CTE}
SELECT CAST(date_trunc('month', visit_time_date) AS DATE) AS month, sd_group_name, count(*) AS n_visits,
  count(DISTINCT sdg_id) AS n_subjects
FROM visits GROUP BY ALL"""

SPECIMEN_MATRIX_SQL = f"""WITH {SPECIMENS_CTE}
SELECT visit_name, sample_type, count(DISTINCT aliquot_id) AS n_specimens, count(DISTINCT sdg_id) AS n_subjects,
  count(DISTINCT CASE WHEN available_flag = 'Y' THEN aliquot_id END) AS n_available
FROM specimens GROUP BY visit_name, sample_type"""

DISPOSAL_AUDIT_SQL = """SELECT * FROM (
  SELECT a.aliquot_id, a.location_id, u.u_disposed AS disposed,
    CASE WHEN a.location_id IS NOT DISTINCT FROM 426 AND u.u_disposed IS DISTINCT FROM 'T'
           THEN 'at_disposal_not_marked'
         WHEN u.u_disposed IS NOT DISTINCT FROM 'T' AND a.location_id IS DISTINCT FROM 426
           THEN 'marked_not_at_disposal' END AS issue
  FROM lab_aliquot a JOIN lab_aliquot_user u ON u.aliquot_id = a.aliquot_id) t
WHERE issue IS NOT NULL"""

VISITS_WITHOUT_SPECIMENS_SQL = f"""WITH {SPECIMENS_CTE}, {VISITS_CTE}
SELECT visit_id, sdg_id, visit_name, visit_time_date FROM visits
WHERE visit_id NOT IN (SELECT visit_id FROM specimens)"""

LINEAGE_AUDIT_SQL = """WITH f AS (SELECT DISTINCT parent_aliquot_id, child_aliquot_id FROM lab_aliquot_formulation),
np AS (SELECT child_aliquot_id, count(DISTINCT parent_aliquot_id) AS n_parents FROM f GROUP BY 1),
j AS (
  SELECT f.parent_aliquot_id, f.child_aliquot_id, p.sample_id AS ps, c.sample_id AS cs,
    p.aliquot_id IS NULL AS no_parent, c.aliquot_id IS NULL AS no_child
  FROM f LEFT JOIN lab_aliquot p ON p.aliquot_id = f.parent_aliquot_id
         LEFT JOIN lab_aliquot c ON c.aliquot_id = f.child_aliquot_id),
i AS (
  SELECT parent_aliquot_id, child_aliquot_id,
    CASE WHEN parent_aliquot_id = child_aliquot_id THEN 'self' WHEN no_parent THEN 'unknown_parent'
         WHEN no_child THEN 'unknown_child' WHEN ps <> cs THEN 'cross_visit' END AS issue
  FROM j)
SELECT i.parent_aliquot_id, i.child_aliquot_id, i.issue, np.n_parents
FROM i JOIN np ON np.child_aliquot_id = i.child_aliquot_id WHERE i.issue IS NOT NULL"""

_NUM = r"'^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$'"

VOLUME_AUDIT_SQL = f"""WITH v AS (
  SELECT aliquot_id, u_volume_received AS r, u_vol_remain AS m, u_conc AS c,
    CASE WHEN regexp_matches(u_volume_received, {_NUM}) THEN CAST(u_volume_received AS DOUBLE) END AS rn,
    CASE WHEN regexp_matches(u_vol_remain, {_NUM}) THEN CAST(u_vol_remain AS DOUBLE) END AS mn,
    CASE WHEN regexp_matches(u_conc, {_NUM}) THEN CAST(u_conc AS DOUBLE) END AS cn
  FROM lab_aliquot_user)
SELECT aliquot_id, 'not_numeric' AS issue FROM v
  WHERE (r IS NOT NULL AND rn IS NULL) OR (m IS NOT NULL AND mn IS NULL) OR (c IS NOT NULL AND cn IS NULL)
UNION ALL SELECT aliquot_id, 'negative' FROM v WHERE rn < 0 OR mn < 0 OR cn < 0
UNION ALL SELECT aliquot_id, 'remain_exceeds_received' FROM v WHERE mn > rn"""


def lab_oracle_sql() -> dict[str, str]:
    return {
        "lab_subjects": LAB_SUBJECTS_SQL,
        "lab_visits": LAB_VISITS_SQL,
        "specimen_types": SPECIMEN_TYPES_SQL,
        "collect_date_parse": COLLECT_DATE_PARSE_SQL,
        "lab_specimens": LAB_SPECIMENS_SQL,
        "lab_orphans": LAB_ORPHANS_SQL,
        "late_specimen_receipts": LATE_SPECIMEN_RECEIPTS_SQL,
        "inventory_by_subject_type": INVENTORY_BY_SUBJECT_TYPE_SQL,
        "top_subjects_by_specimens": TOP_SUBJECTS_BY_SPECIMENS_SQL,
        "subject_specimen_counts": SUBJECT_SPECIMEN_COUNTS_SQL,
        "lab_visits_by_month": LAB_VISITS_BY_MONTH_SQL,
        "specimen_matrix": SPECIMEN_MATRIX_SQL,
        "disposal_audit": DISPOSAL_AUDIT_SQL,
        "visits_without_specimens": VISITS_WITHOUT_SPECIMENS_SQL,
        "lineage_audit": LINEAGE_AUDIT_SQL,
        "volume_audit": VOLUME_AUDIT_SQL,
    }
