"""DuckDB reference queries that tests use to verify the analytics results."""

from chartmill.functions.sql import parse_date_sql, count_where_sql
from chartmill.plans.sql import LAYER_CTES

DIAGNOSIS_MEMBERS_CTE = f"""{LAYER_CTES},
members AS (
    SELECT DISTINCT id, v.patient, organization, canonical_code AS code
    FROM visits v JOIN diagnoses ON encounter = id),
code_counts AS (SELECT code, count(*) AS n FROM members GROUP BY 1),
baskets AS (SELECT count(DISTINCT id) AS n FROM members)
"""

TOP_DIAGNOSES_BY_ORGANIZATION_SQL = f"""{DIAGNOSIS_MEMBERS_CTE}
SELECT organization,
       (row_number() OVER (PARTITION BY organization ORDER BY count(*) DESC, code))::INT
           AS code_rank,
       code AS canonical_code,
       (SELECT min(description) FROM diagnosis_codes d WHERE d.code = m.code) AS description,
       count(*) AS encounter_count, count(DISTINCT patient) AS patient_count
FROM members m GROUP BY organization, code QUALIFY code_rank <= 10
"""

DIAGNOSIS_PAIRS_SQL = f"""{DIAGNOSIS_MEMBERS_CTE},
pairs AS (
    SELECT a.code AS code_a, b.code AS code_b, count(*) AS pair_count
    FROM members a JOIN members b ON a.id = b.id AND a.code < b.code
    GROUP BY ALL HAVING count(*) >= 5)
SELECT pairs.*, a.n AS count_a, b.n AS count_b,
       pair_count * (SELECT n FROM baskets) / (a.n * b.n) AS lift
FROM pairs JOIN code_counts a ON a.code = code_a JOIN code_counts b ON b.code = code_b
"""

DIAGNOSIS_PROCEDURE_LINKS_SQL = f"""{DIAGNOSIS_MEMBERS_CTE},
done AS (SELECT encounter_id AS id, unnest(cpt_labels) AS code FROM labelled),
done_counts AS (SELECT code, count(*) AS n FROM done GROUP BY 1),
pairs AS (
    SELECT m.code AS diagnosis_code, d.code AS procedure_code, count(*) AS pair_count
    FROM members m JOIN done d USING (id) GROUP BY ALL HAVING count(*) >= 5)
SELECT pairs.*, a.n AS diagnosis_count, b.n AS procedure_count, pair_count / a.n AS confidence
FROM pairs JOIN code_counts a ON a.code = diagnosis_code
JOIN done_counts b ON b.code = procedure_code
"""

FREQUENT_DIAGNOSIS_SETS_SQL = f"""{DIAGNOSIS_MEMBERS_CTE},
occurrences(id, codes) AS (
    SELECT id, [code] FROM members
    UNION ALL
    SELECT id, list_append(codes, code) AS grown FROM occurrences JOIN members USING (id)
    WHERE code > codes[-1]
    QUALIFY count(*) OVER (PARTITION BY grown) >= greatest(5, (SELECT n / 1000 FROM baskets)))
SELECT codes, len(codes)::INT AS set_size, count(*) AS encounter_count,
       count(*) / (SELECT n FROM baskets) AS support
FROM occurrences WHERE len(codes) > 1 GROUP BY codes
"""

PATIENT_PROBLEM_LIST_SQL = f"""{LAYER_CTES}
SELECT patient, canonical_code, min(onset) AS first_onset, max(onset) AS last_onset,
       count(DISTINCT encounter) AS encounter_count,
       (row_number() OVER (
           PARTITION BY patient ORDER BY min(onset) NULLS LAST, canonical_code))::INT AS problem_no
FROM (SELECT *, {parse_date_sql("onset_date")} AS onset FROM diagnoses)
WHERE patient IS NOT NULL GROUP BY patient, canonical_code
"""

PATIENT_VISIT_HISTORY_SQL = f"""{DIAGNOSIS_MEMBERS_CTE},
dated AS (
    SELECT id, patient, {parse_date_sql("start_time")} AS visit_date
    FROM visits WHERE visit_date IS NOT NULL),
visit_days AS (SELECT DISTINCT patient, visit_date FROM dated),
past AS (
    SELECT d.patient, d.visit_date, count(DISTINCT e.id) AS prior_visits,
           count(DISTINCT e.id) FILTER (d.visit_date - e.visit_date <= 365) AS visits_last_year,
           min(d.visit_date - e.visit_date)::INT AS days_since_last,
           count(DISTINCT code) AS prior_diagnoses
    FROM visit_days d LEFT JOIN dated e ON e.patient = d.patient AND e.visit_date < d.visit_date
    LEFT JOIN members m ON m.id = e.id GROUP BY ALL)
SELECT id AS encounter_id, patient AS patient_id, past.* EXCLUDE (patient)
FROM dated JOIN past USING (patient, visit_date)
"""

INPATIENT_READMISSIONS_SQL = f"""{LAYER_CTES},
stays AS (
    SELECT id, patient, {parse_date_sql("start_time")} AS admitted, {parse_date_sql("stop_time")} AS discharged
    FROM visits WHERE lower(trim(encounter_class, ' ')) = 'inpatient')
SELECT s.id AS encounter_id, s.patient AS patient_id, s.discharged AS discharge_date,
       {count_where_sql("r.id IS NOT NULL")} AS readmission_count,
       first(r.id ORDER BY r.admitted, r.id) AS next_encounter_id,
       min(r.admitted - s.discharged)::INT AS days_to_readmission
FROM stays s LEFT JOIN stays r
  ON r.patient = s.patient AND r.admitted BETWEEN s.discharged + 1 AND s.discharged + 30
WHERE s.discharged >= s.admitted GROUP BY ALL
"""

PATIENT_IDENTITY_GROUPS_SQL = f"""{LAYER_CTES},
links AS (
    SELECT DISTINCT a.patient AS one, b.patient AS other
    FROM complete a JOIN complete b ON a.id = b.id AND a.patient <> b.patient),
placeholders AS (SELECT one FROM links GROUP BY 1 HAVING count(*) > 10),
reach(patient, reached) AS (
    SELECT DISTINCT patient, patient FROM complete
    UNION
    SELECT patient, other FROM reach JOIN links ON one = reached
    WHERE one NOT IN (SELECT * FROM placeholders) AND other NOT IN (SELECT * FROM placeholders))
SELECT patient, patient IN (SELECT * FROM placeholders) AS is_placeholder,
       min(reached) AS group_id, count(*) AS group_size
FROM reach GROUP BY patient
"""
