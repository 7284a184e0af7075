"""DuckDB reference queries that define the expected output of the exact reports in tests."""

from chartmill.functions.sql import (
    BOILERPLATE_PATTERN,
    parse_date_sql,
    canonicalize_code_sql,
    clean_text_sql,
    count_where_sql,
)
from chartmill.plans.sql import IS_COMPLETE, LAYER_CTES, union_all_exports

BATCH_QUALITY_REPORT_SQL = f"""{LAYER_CTES},
counted AS (
    SELECT ingestion_date, 'encounter' AS kind, NOT {IS_COMPLETE} AS bad FROM encounters
    UNION ALL SELECT ingestion_date, 'kept', false FROM visits
    UNION ALL SELECT ingestion_date, 'condition', NOT is_valid FROM checked
    UNION ALL SELECT ingestion_date, 'note', note_text IS NULL FROM clean)
SELECT ingestion_date, {count_where_sql("kind = 'encounter'")} AS encounter_rows,
       {count_where_sql("kind = 'encounter' AND bad")} AS missing_fields,
       {count_where_sql("kind = 'kept'")} AS kept_encounters,
       encounter_rows - missing_fields - kept_encounters AS duplicate_encounters,
       {count_where_sql("kind = 'condition'")} AS condition_rows,
       {count_where_sql("kind = 'condition' AND bad")} AS invalid_codes,
       invalid_codes / nullif(condition_rows, 0) AS invalid_rate,
       {count_where_sql("kind = 'note'")} AS note_rows,
       {count_where_sql("kind = 'note' AND bad")} AS null_notes
FROM counted GROUP BY 1
"""

_CONTENTS = union_all_exports(
    "SELECT '{table}', ingestion_date, [{columns}] FROM raw_{table}"
)

BRONZE_REEXPORT_OVERLAP_SQL = f"""
WITH contents(table_name, ingestion_date, content) AS ({_CONTENTS}),
dated AS (
    SELECT *, min(ingestion_date) OVER (PARTITION BY table_name, content) AS first_date
    FROM contents)
SELECT table_name, ingestion_date, count(*) AS row_count,
       count(DISTINCT content) FILTER (ingestion_date = first_date) AS new_rows,
       count(DISTINCT content) FILTER (ingestion_date > first_date) AS resent_rows,
       count(*) - count(DISTINCT content) AS repeated_rows
FROM dated GROUP BY ALL
"""

BOILERPLATE_REPORT_SQL = f"""
WITH numbered AS (SELECT *, row_number() OVER () AS note FROM raw_notes),
cuts AS (
    SELECT ingestion_date, note, {clean_text_sql("note_text")} IS NULL AS emptied,
           regexp_extract(unnest(string_split(lower(note_text), chr(10))), '{BOILERPLATE_PATTERN}') AS cut
    FROM numbered)
SELECT ingestion_date,
       CASE cut[1] WHEN 't' THEN 'confidential' WHEN 'e' THEN 'signed' WHEN 'p' THEN 'printed'
            ELSE 'auto_generated' END AS marker,
       count(DISTINCT note) AS note_count, count(*) AS line_count,
       sum(len(cut))::BIGINT AS removed_chars, max(len(cut))::INT AS longest_cut,
       count(DISTINCT note) FILTER (emptied) AS emptied_notes
FROM cuts WHERE cut <> '' GROUP BY ALL
"""

LATE_ARRIVAL_REPORT_SQL = f"""{LAYER_CTES},
delays AS (
    SELECT organization,
           (SELECT min(ingestion_date) FROM complete c WHERE c.id = v.id)
           - {parse_date_sql("start_time")} AS delay
    FROM visits v)
SELECT organization, count(*) AS encounter_count, {count_where_sql("delay > 14")} AS late_count,
       list_sort(list(delay))[(count(*) + 1) // 2]::INT AS median_delay,
       list_sort(list(delay))[(95 * count(*) + 99) // 100]::INT AS p95_delay,
       max(delay)::INT AS max_delay
FROM delays WHERE delay IS NOT NULL GROUP BY 1
"""

REJECTED_CODE_REPORT_SQL = f"""{LAYER_CTES},
rejected AS (
    SELECT * REPLACE (coalesce(canonical_code, '') AS canonical_code)
    FROM checked WHERE NOT is_valid)
SELECT canonical_code,
       CASE WHEN canonical_code = '' THEN 'missing'
            WHEN canonical_code IN (SELECT {canonicalize_code_sql("code")} FROM diagnosis_codes)
            THEN 'list_spelling' ELSE 'unknown' END AS reason,
       count(*) AS row_count, count(DISTINCT encounter) AS encounter_count,
       min(ingestion_date) AS first_date, max(ingestion_date) AS last_date
FROM rejected GROUP BY 1
"""

VOCABULARY_UPGRADE_IMPACT_SQL = f"""{LAYER_CTES},
twice AS (
    SELECT *, coalesce(canonical_code IN (SELECT code FROM diagnosis_codes_next), false) AS in_next
    FROM checked),
passing AS (
    SELECT encounter, bool_or(is_valid) AS any_now, bool_or(in_next) AS any_next
    FROM twice GROUP BY 1)
SELECT canonical_code, if(in_next, 'gained', 'lost') AS change_type, count(*) AS row_count,
       count(DISTINCT encounter) AS encounter_count,
       count(DISTINCT encounter) FILTER (NOT if(in_next, any_now, any_next))
           AS unlabelled_encounters
FROM twice LEFT JOIN passing USING (encounter) WHERE is_valid <> in_next GROUP BY ALL
"""

CODE_SPELLING_VARIANTS_SQL = f"""{LAYER_CTES},
spelled AS (SELECT canonical_code, code, count(*) AS n FROM diagnoses GROUP BY ALL),
doubled AS (
    SELECT canonical_code, encounter FROM diagnoses WHERE encounter IS NOT NULL
    GROUP BY ALL HAVING count(DISTINCT code) > 1)
SELECT canonical_code, list_sort(list(code)) AS spellings, sum(n)::BIGINT AS row_count,
       first(code ORDER BY n DESC, code) AS top_spelling,
       (SELECT count(*) FROM doubled d WHERE d.canonical_code = s.canonical_code)
           AS doubled_encounters
FROM spelled s GROUP BY 1 HAVING count(*) > 1
"""

RETIRED_CODE_RECOVERY_SQL = f"""{LAYER_CTES},
links AS (
    SELECT DISTINCT {canonicalize_code_sql("old_code")} AS source, {canonicalize_code_sql("new_code")} AS target
    FROM code_changes),
listed AS (SELECT code FROM diagnosis_codes WHERE code IS NOT NULL),
retired AS (
    SELECT canonical_code AS retired_code, count(*) AS row_count
    FROM checked WHERE NOT is_valid GROUP BY 1),
walks(retired_code, reached, hops) AS (
    SELECT retired_code, retired_code, 0 FROM retired
    UNION
    SELECT retired_code, target, hops + 1 FROM walks JOIN links ON source = reached
    WHERE reached NOT IN (SELECT code FROM listed) AND hops < (SELECT count(*) FROM links))
SELECT retired_code, reached AS current_code, min(hops)::INT AS hops,
       (count(*) OVER (PARTITION BY retired_code))::INT AS candidates, row_count
FROM walks JOIN retired USING (retired_code) WHERE reached IN (SELECT code FROM listed)
GROUP BY retired_code, reached, row_count
"""

ENCOUNTER_QUARANTINE_SQL = f"""{LAYER_CTES},
dropped AS (SELECT * FROM encounters EXCEPT ALL SELECT * FROM visits)
SELECT d.*, CASE WHEN d.id IS NULL THEN 'missing_id' WHEN d.patient IS NULL THEN 'missing_patient'
                 WHEN d.start_time IS NULL THEN 'missing_start'
                 WHEN v.ingested_at > d.ingested_at THEN 'superseded'
                 WHEN d IS NOT DISTINCT FROM v THEN 'repeat' ELSE 'conflict' END AS reason
FROM dropped d LEFT JOIN visits v ON v.id = d.id
"""

ORPHAN_RECORDS_SQL = f"""{LAYER_CTES},
children(table_name, missing_id, ingestion_date) AS (
    SELECT 'conditions', encounter, ingestion_date FROM conditions
    UNION ALL SELECT 'procedures', encounter, ingestion_date FROM procedures
    UNION ALL SELECT 'notes', encounter_id, ingestion_date FROM notes),
orphans AS (
    SELECT *, CASE WHEN missing_id IS NULL THEN 'no_reference'
                   WHEN missing_id IN (SELECT id FROM encounters) THEN 'rejected'
                   ELSE 'unknown' END AS cause
    FROM children ANTI JOIN visits ON id = missing_id
    UNION ALL
    SELECT 'encounters', patient, v.ingestion_date, 'unknown'
    FROM visits v ANTI JOIN patients p ON p.id = v.patient)
SELECT table_name, missing_id, cause, count(*) AS row_count, min(ingestion_date) AS first_date
FROM orphans GROUP BY ALL
"""

AGE_QUALITY_REPORT_SQL = f"""{LAYER_CTES}
SELECT CASE WHEN chart IS NULL THEN 'no_patient' WHEN birthdate IS NULL THEN 'no_birthdate'
            WHEN birth_date IS NULL THEN 'bad_birthdate' WHEN visit_date IS NULL THEN 'bad_start'
            WHEN visit_date < birth_date THEN 'before_birth' WHEN patient_age > 120 THEN 'over_120'
            ELSE 'ok' END AS status,
       count(*) AS row_count, count(DISTINCT encounter_id) AS encounter_count,
       count(DISTINCT patient_id) AS patient_count, min(patient_age) AS min_age,
       max(patient_age) AS max_age
FROM ages GROUP BY 1
"""

GOLD_ATTRITION_FUNNEL_SQL = f"""{LAYER_CTES},
fates AS (
    SELECT l.*, (SELECT count(*) FROM gold g WHERE g.encounter_id = v.id) AS n,
           EXISTS (SELECT 1 FROM notes WHERE notes.encounter_id = v.id) AS noted,
           EXISTS (SELECT 1 FROM patients p WHERE p.id = v.patient) AS charted
    FROM labelled l JOIN visits v ON v.id = l.encounter_id)
SELECT organization, count(*) AS encounters, {count_where_sql("NOT noted")} AS without_note,
       {count_where_sql("noted AND n = 0")} AS only_empty_notes, {count_where_sql("n > 0")} AS in_gold,
       {count_where_sql("n > 0 AND NOT charted")} AS without_patient,
       {count_where_sql("n > 0 AND icd10_labels IS NULL")} AS without_diagnoses,
       {count_where_sql("n > 0 AND coalesce(len(cpt_labels), 0) = 0")} AS without_procedures,
       {count_where_sql("n > 1")} AS multiplied, sum(n)::BIGINT AS gold_rows
FROM fates GROUP BY 1
"""

SPLIT_REPORT_SQL = f"""{LAYER_CTES}
SELECT (row_number() OVER (ORDER BY split))::INT AS report_order, split, count(*) AS row_count,
       count(DISTINCT encounter_id) AS encounter_count, count(DISTINCT patient_id) AS patient_count,
       count(*) / (SELECT count(*) FROM gold) AS row_share
FROM gold GROUP BY split
"""

SPLIT_PATIENT_OVERLAP_SQL = f"""{LAYER_CTES}
SELECT patient_id, count(DISTINCT encounter_id) FILTER (split = 'train') AS train_encounters,
       count(DISTINCT encounter_id) FILTER (split = 'val') AS val_encounters,
       count(DISTINCT encounter_id) FILTER (split = 'test') AS test_encounters,
       train_encounters > 0 AND test_encounters > 0 AS in_train_and_test
FROM gold GROUP BY 1 HAVING count(DISTINCT split) > 1
"""

LABEL_DISTRIBUTION_SQL = f"""{LAYER_CTES},
tagged(encounter_id, split, label_kind, label) AS (
    SELECT encounter_id, split, 'icd10', unnest(icd10_labels) FROM gold
    UNION SELECT encounter_id, split, 'cpt', unnest(cpt_labels) FROM gold)
SELECT label_kind, label, {count_where_sql("split = 'train'")} AS train_count,
       {count_where_sql("split = 'val'")} AS val_count, {count_where_sql("split = 'test'")} AS test_count,
       count(*) / (SELECT count(DISTINCT encounter_id) FROM gold) AS prevalence,
       train_count = 0 AS unseen_in_train,
       (row_number() OVER (PARTITION BY label_kind ORDER BY count(*) DESC, label))::INT
           AS frequency_rank
FROM tagged GROUP BY 1, 2
"""

GOLD_COHORT_CUBE_SQL = f"""{LAYER_CTES},
banded AS (
    SELECT *, CASE WHEN patient_age IS NULL OR patient_age < 0 THEN 'unknown'
                   WHEN patient_age < 18 THEN '0-17' WHEN patient_age < 40 THEN '18-39'
                   WHEN patient_age < 65 THEN '40-64' ELSE '65+' END AS age_band
    FROM gold)
SELECT grouping(split, visit_type, age_band)::INT AS rollup_level, split, visit_type, age_band,
       count(*) AS row_count, count(DISTINCT patient_id) AS patient_count,
       avg(len(clinical_note)) AS mean_note_chars,
       avg(coalesce(len(icd10_labels), 0)) AS mean_diagnoses
FROM banded GROUP BY CUBE (split, visit_type, age_band) HAVING count(*) > 0
"""

GOLD_LINEAGE_TRACE_SQL = f"""{LAYER_CTES},
sources AS (
    SELECT id AS encounter_id, 'encounters' AS table_name, ingestion_date, ingested_at FROM visits
    UNION ALL SELECT v.id, 'patients', p.ingestion_date, p.ingested_at
              FROM visits v JOIN patients p ON p.id = v.patient
    UNION ALL SELECT encounter, 'conditions', ingestion_date, ingested_at FROM diagnoses
    UNION ALL SELECT encounter, 'procedures', ingestion_date, ingested_at FROM procedures
    UNION ALL SELECT encounter_id, 'notes', ingestion_date, ingested_at FROM usable)
SELECT encounter_id, split, table_name, ingestion_date, count(*) AS source_rows,
       max(ingested_at) AS last_ingested_at,
       count(*) OVER (PARTITION BY encounter_id, table_name) = 1 AS only_batch
FROM sources JOIN (SELECT DISTINCT encounter_id, split FROM gold) USING (encounter_id)
GROUP BY 1, 2, 3, 4
"""
