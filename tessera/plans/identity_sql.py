"""Reference SQL (DuckDB dialect) for the identity crosswalk queries, used to test the Spark plans.

Keys of JSON objects are matched in any letter case by listing an object's
keys and taking the last one whose lower-case form equals the wanted key.
Positions of subject entries and records come from ``generate_subscripts``.
The crosswalk ids follow the same order as the Spark numbering
(``tessera.operators.row_ids``).
"""

from __future__ import annotations

from tessera.operators.row_ids import row_id_order_sql


def jfield(obj: str, key: str) -> str:
    """Text of ``key`` in JSON object ``obj``, the key matched in any letter case."""
    found = f"list_filter(json_keys({obj}), lambda x: lower(x) = '{key}')[-1]"
    return f"""json_extract_string({obj}, '$."' || coalesce({found}, '{key}') || '"')"""


def jarray(obj: str, key: str) -> str:
    found = f"list_filter(json_keys({obj}), lambda x: lower(x) = '{key}')[-1]"
    return f"""CAST(json_extract({obj}, '$."' || coalesce({found}, '{key}') || '"') AS JSON[])"""


ENTRIES_CTE = f"""pages AS (
  SELECT payload_id, data_source_id, fetched_at, CAST(body AS JSON) AS j FROM link_payloads),
lists AS (
  SELECT payload_id, data_source_id, {jarray('j', 'subjects')} AS subs,
    coalesce(CAST({jfield('j', 'count')} AS BIGINT), 0) AS declared_count
  FROM pages),
entries AS (
  SELECT payload_id, data_source_id, declared_count, unnest(subs) AS s,
    CAST(generate_subscripts(subs, 1) AS INTEGER) AS entry
  FROM lists),
decoded AS (
  SELECT payload_id, data_source_id, entry,
    coalesce(CAST({jfield('s', 'id')} AS BIGINT), 0) AS subject_id,
    coalesce({jfield('s', 'first_name')}, '') AS first_name,
    coalesce({jfield('s', 'last_name')}, '') AS last_name,
    coalesce(CAST({jfield('s', 'organization_id')} AS BIGINT), 0) AS organization_id,
    coalesce({jfield('s', 'organization_subject_id')}, '') AS organization_subject_id,
    coalesce({jfield('s', 'dob')}, '') AS dob,
    CAST(coalesce(len({jarray('s', 'external_records')}), 0) AS INTEGER) AS n_records,
    declared_count,
    {jarray('s', 'external_records')} AS recs
  FROM entries),
records AS (
  SELECT payload_id, entry, subject_id, organization_id, organization_subject_id, dob,
    unnest(recs) AS r, CAST(generate_subscripts(recs, 1) AS INTEGER) AS record_no
  FROM decoded),
crosswalk AS (
  SELECT payload_id, entry, record_no, CAST(subject_id AS INTEGER) AS ehb_id,
    CAST(coalesce(CAST({jfield('r', 'external_system_id')} AS BIGINT), 0) AS INTEGER) AS external_system_id,
    coalesce({jfield('r', 'record_id')}, '') AS external_id,
    CAST(organization_id AS VARCHAR) AS organization_id, organization_subject_id,
    CAST(dob AS DATE) AS dob, CAST({jfield('r', 'created')} AS TIMESTAMP) AS created
  FROM records)"""

RAW_LINK_CTE = f"""{ENTRIES_CTE},
raw_link AS (
  SELECT row_number() OVER (ORDER BY {row_id_order_sql(['payload_id', 'entry', 'record_no'])}) AS id,
    ehb_id, external_system_id, external_id, organization_id, organization_subject_id, dob, created
  FROM crosswalk),
final_link AS (
  SELECT id, md5(CAST(ehb_id AS VARCHAR)) AS ehb_id, ehb_id AS ehb_id_int, external_system_id, external_id,
    organization_id, organization_subject_id, created, dob
  FROM raw_link)"""

DECODE_PAYLOADS_SQL = f"""WITH {ENTRIES_CTE}
SELECT payload_id, data_source_id, entry, subject_id, first_name, last_name, organization_id,
  organization_subject_id, dob, n_records, declared_count FROM decoded"""

STAGE_LINK_SQL = f"WITH {RAW_LINK_CTE} SELECT * FROM raw_link"

HASHED_LINK_SQL = f"""WITH {RAW_LINK_CTE}
SELECT id, md5(CAST(ehb_id AS VARCHAR)) AS ehb_id_md5, ehb_id, external_system_id, external_id, organization_id,
  organization_subject_id, created, dob FROM raw_link"""

PORTAL_SUBJECT_SQL = f"""WITH {ENTRIES_CTE}
SELECT DISTINCT md5(CAST(ehb_id AS VARCHAR)) AS ehb_id, 'Z' || CAST(CAST(ehb_id AS BIGINT) * 177 AS VARCHAR) AS research_id
FROM crosswalk"""

FINAL_LINK_SQL = f"WITH {RAW_LINK_CTE} SELECT * FROM final_link"

DUPLICATE_LINKS_SQL = f"""WITH {ENTRIES_CTE}
SELECT external_system_id, external_id, count(*) AS n_links, count(DISTINCT ehb_id) AS n_subjects,
  min(created) AS first_created, max(created) AS last_created
FROM crosswalk GROUP BY external_system_id, external_id HAVING count(*) >= 2"""

LINK_COVERAGE_SQL = f"""WITH {ENTRIES_CTE}
SELECT external_system_id, count(*) AS n_links, count(DISTINCT external_id) AS n_records,
  count(DISTINCT ehb_id) AS n_subjects, count(*) FILTER (WHERE external_id = '') AS n_empty_ids
FROM crosswalk GROUP BY external_system_id"""

LATEST_RECORD_PER_SYSTEM_SQL = f"""WITH {ENTRIES_CTE},
ranked AS (
  SELECT ehb_id, external_system_id, external_id, created,
    row_number() OVER (PARTITION BY ehb_id, external_system_id ORDER BY created DESC, external_id ASC) AS rn
  FROM crosswalk),
counts AS (
  SELECT ehb_id, external_system_id, count(*) AS n_records, count(DISTINCT external_id) AS n_distinct_ids
  FROM crosswalk GROUP BY ehb_id, external_system_id)
SELECT r.ehb_id, r.external_system_id, r.external_id, r.created, c.n_records, c.n_distinct_ids
FROM ranked r JOIN counts c ON c.ehb_id = r.ehb_id AND c.external_system_id = r.external_system_id
WHERE r.rn = 1"""

LINK_ATTRIBUTE_CONFLICTS_SQL = f"""WITH {ENTRIES_CTE}
SELECT ehb_id, count(DISTINCT dob) AS n_dobs, count(DISTINCT organization_id) AS n_orgs,
  count(DISTINCT organization_subject_id) AS n_org_subject_ids
FROM crosswalk GROUP BY ehb_id
HAVING count(DISTINCT dob) > 1 OR count(DISTINCT organization_id) > 1 OR count(DISTINCT organization_subject_id) > 1"""

PAYLOAD_AUDIT_SQL = f"""WITH {ENTRIES_CTE},
p AS (SELECT data_source_id, count(*) AS n_pages, min(fetched_at) AS first_fetched, max(fetched_at) AS last_fetched
      FROM link_payloads GROUP BY data_source_id),
e AS (SELECT data_source_id, count(*) AS n_entries, count(DISTINCT subject_id) AS n_subjects,
        sum(n_records) AS n_records, count(*) FILTER (WHERE n_records = 0) AS n_without_records
      FROM decoded GROUP BY data_source_id)
SELECT p.data_source_id, p.n_pages, coalesce(e.n_entries, 0) AS n_entries, coalesce(e.n_subjects, 0) AS n_subjects,
  CAST(coalesce(e.n_records, 0) AS BIGINT) AS n_records, coalesce(e.n_without_records, 0) AS n_without_records,
  p.first_fetched, p.last_fetched
FROM p LEFT JOIN e ON e.data_source_id = p.data_source_id"""

PROBABLE_DUPLICATE_SUBJECTS_SQL = f"""WITH {ENTRIES_CTE},
people AS (
  SELECT DISTINCT subject_id,
    lower(regexp_replace(nfc_normalize(first_name), '^\\s+|\\s+$', '', 'g')) AS fn,
    lower(regexp_replace(nfc_normalize(last_name), '^\\s+|\\s+$', '', 'g')) AS ln, dob
  FROM decoded)
SELECT DISTINCT a.subject_id AS subject_a, b.subject_id AS subject_b, a.dob
FROM people a JOIN people b ON a.fn = b.fn AND a.ln = b.ln AND a.dob = b.dob AND a.subject_id < b.subject_id
WHERE a.fn <> '' AND a.ln <> '' AND a.dob <> ''"""


SUBJECT_ATTRIBUTE_HISTORY_SQL = f"""WITH {ENTRIES_CTE},
ranked AS (
  SELECT d.subject_id, p.fetched_at, d.dob, d.organization_id, d.organization_subject_id,
    row_number() OVER (PARTITION BY d.subject_id, p.fetched_at ORDER BY d.payload_id DESC, d.entry DESC) AS rn
  FROM decoded d JOIN link_payloads p USING (payload_id)),
marked AS (
  SELECT *, (dob, organization_id, organization_subject_id) IS DISTINCT FROM
    lag((dob, organization_id, organization_subject_id)) OVER (PARTITION BY subject_id ORDER BY fetched_at) AS new
  FROM ranked WHERE rn = 1),
periods AS (SELECT *, sum(CAST(new AS INTEGER)) OVER (PARTITION BY subject_id ORDER BY fetched_at) AS period FROM marked),
grouped AS (SELECT subject_id, period, min(fetched_at) AS valid_from, any_value(dob) AS dob,
    any_value(organization_id) AS organization_id, any_value(organization_subject_id) AS organization_subject_id,
    count(*) AS n_fetches FROM periods GROUP BY subject_id, period)
SELECT subject_id, valid_from, lead(valid_from) OVER (PARTITION BY subject_id ORDER BY period) AS valid_to, dob,
  organization_id, organization_subject_id, n_fetches FROM grouped"""

IDENTITY_FETCH_AUDIT_SQL = f"""WITH {ENTRIES_CTE},
listing AS (SELECT protocol_id, unnest(CAST(body AS JSON[])) AS s FROM protocol_listings),
listed AS (SELECT protocol_id, CAST({jfield('s', 'id')} AS BIGINT) AS data_source_id, {jfield('s', 'datasource')}::JSON AS d
           FROM listing),
systems AS (SELECT protocol_id, data_source_id, CAST({jfield('d', 'ehb_service_es_id')} AS INTEGER) AS external_system_id
            FROM listed),
landed AS (
  SELECT p.protocol_id, p.data_source_id, count(*) AS n_pages, max(p.page) + 1 - count(DISTINCT p.page) AS n_missing,
    max(l.declared_count) AS declared
  FROM link_payloads p JOIN lists l ON l.payload_id = p.payload_id GROUP BY 1, 2),
subjects AS (SELECT p.protocol_id, p.data_source_id, count(DISTINCT d.subject_id) AS n
             FROM decoded d JOIN link_payloads p ON p.payload_id = d.payload_id GROUP BY 1, 2),
strays AS (
  SELECT p.protocol_id, p.data_source_id, count(*) AS n
  FROM crosswalk c JOIN link_payloads p ON p.payload_id = c.payload_id
  JOIN systems y ON y.protocol_id = p.protocol_id AND y.data_source_id = p.data_source_id
  WHERE c.external_system_id <> y.external_system_id GROUP BY 1, 2)
SELECT protocol_id, data_source_id, y.protocol_id IS NOT NULL AS listed, y.external_system_id,
  coalesce(n_pages, 0) AS n_pages, CAST(coalesce(n_missing, 0) AS BIGINT) AS n_missing_pages,
  greatest(coalesce(declared, 0) - coalesce(s.n, 0), 0) AS n_missing_subjects,
  CASE WHEN y.protocol_id IS NOT NULL THEN coalesce(t.n, 0) END AS n_foreign_records
FROM systems y FULL JOIN landed USING (protocol_id, data_source_id)
LEFT JOIN subjects s USING (protocol_id, data_source_id) LEFT JOIN strays t USING (protocol_id, data_source_id)"""


def identity_oracle_sql() -> dict[str, str]:
    return {
        "identity_fetch_audit": IDENTITY_FETCH_AUDIT_SQL,
        "subject_attribute_history": SUBJECT_ATTRIBUTE_HISTORY_SQL,
        "decode_payloads": DECODE_PAYLOADS_SQL,
        "stage_link": STAGE_LINK_SQL,
        "hashed_link": HASHED_LINK_SQL,
        "portal_subject": PORTAL_SUBJECT_SQL,
        "final_link": FINAL_LINK_SQL,
        "duplicate_links": DUPLICATE_LINKS_SQL,
        "link_coverage": LINK_COVERAGE_SQL,
        "latest_record_per_system": LATEST_RECORD_PER_SYSTEM_SQL,
        "link_attribute_conflicts": LINK_ATTRIBUTE_CONFLICTS_SQL,
        "payload_audit": PAYLOAD_AUDIT_SQL,
        "probable_duplicate_subjects": PROBABLE_DUPLICATE_SUBJECTS_SQL,
    }
