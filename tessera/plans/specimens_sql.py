"""Reference SQL (DuckDB dialect) for the specimen products, used to test the Spark plans."""

from __future__ import annotations

from tessera.plans.lab_sql import SPECIMENS_CTE
from tessera.plans.profile_sql import LAB_VISIT_ROWS_CTE

SPECIMEN_NEAREST_VISIT_SQL = f"""WITH {SPECIMENS_CTE}, {LAB_VISIT_ROWS_CTE},
own AS (SELECT DISTINCT aliquot_id, visit_id, sdg_id, collect_date_time FROM specimens),
ranked AS (
  SELECT o.*, v.visit_id AS nearest_visit_id, v.visit_time_date AS nearest_visit_date,
    row_number() OVER (PARTITION BY o.aliquot_id ORDER BY v.visit_time_date DESC NULLS LAST, v.visit_id DESC) AS rn
  FROM own o LEFT JOIN lab_visit_rows v ON v.sdg_id = o.sdg_id AND v.visit_time_date <= o.collect_date_time)
SELECT aliquot_id, visit_id, collect_date_time, nearest_visit_id, nearest_visit_date,
  CAST(collect_date_time - nearest_visit_date AS INTEGER) AS days_since_visit FROM ranked WHERE rn = 1"""

SPECIMEN_PULL_LIST_SQL = f"""WITH {SPECIMENS_CTE},
stock AS (SELECT DISTINCT sdg_id, sample_type, vol_units, aliquot_name, volume_remaining FROM specimens
          WHERE available_flag = 'Y' AND volume_remaining > 0 AND isfinite(volume_remaining)),
summed AS (
  SELECT *, row_number() OVER w AS pick, sum(volume_remaining) OVER w - volume_remaining AS before,
    sum(volume_remaining) OVER (PARTITION BY sdg_id, sample_type, vol_units) AS total
  FROM stock WINDOW w AS (PARTITION BY sdg_id, sample_type, vol_units ORDER BY volume_remaining DESC, aliquot_name
                          ROWS UNBOUNDED PRECEDING))
SELECT sdg_id, sample_type, vol_units, CAST(pick AS INTEGER) AS pick, aliquot_name,
  least(volume_remaining, 5 - before) AS volume_taken
FROM summed WHERE total >= 5 - 1e-6 AND before < 5 - 1e-6"""

SPECIMEN_LINEAGE_VOLUMES_SQL = """WITH RECURSIVE
links AS (SELECT DISTINCT parent_aliquot_id AS p, child_aliquot_id AS c FROM lab_aliquot_formulation
          WHERE parent_aliquot_id <> child_aliquot_id),
reached AS (SELECT p, c FROM links UNION SELECT r.p, l.c FROM reached r JOIN links l ON l.p = r.c),
known AS (
  SELECT a.aliquot_id, a.unit_id,
    CASE WHEN regexp_full_match(u_volume_received, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?')
      THEN CAST(u_volume_received AS DOUBLE) END AS received,
    CASE WHEN regexp_full_match(u_vol_remain, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?')
      THEN CAST(u_vol_remain AS DOUBLE) END AS remaining
  FROM lab_aliquot a LEFT JOIN lab_aliquot_user u ON u.aliquot_id = a.aliquot_id),
pairs AS (
  SELECT r.p, r.c, x.unit_id IS NOT DISTINCT FROM y.unit_id AS same, l.p IS NOT NULL AS direct, y.received, y.remaining
  FROM reached r LEFT JOIN known x ON x.aliquot_id = r.p LEFT JOIN known y ON y.aliquot_id = r.c
  LEFT JOIN links l ON l.p = r.p AND l.c = r.c WHERE r.p <> r.c),
sums AS (
  SELECT p, count(*) AS n_descendants, count(*) FILTER (WHERE NOT same) AS n_other_unit,
    coalesce(sum(received) FILTER (WHERE same AND direct), 0) AS passed,
    coalesce(sum(remaining) FILTER (WHERE same), 0) AS left_over FROM pairs GROUP BY p)
SELECT s.p AS aliquot_id, n_descendants, n_other_unit, round(passed, 6) AS volume_passed,
  round(coalesce(remaining, 0) + left_over, 6) AS volume_left, round(received - remaining - passed, 6) AS volume_missing
FROM sums s LEFT JOIN known k ON k.aliquot_id = s.p"""


def specimens_oracle_sql() -> dict[str, str]:
    return {
            }
