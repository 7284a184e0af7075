"""Reference implementations of this package's queries in DuckDB SQL over the input tables.

The queries favor simplicity over scalability; tests compare the Spark results against them.
"""

from chartmill.functions.sql import (
    age_at_sql,
    parse_amount_sql,
    parse_date_sql,
    parse_timestamp_sql,
    bucket,
    canonicalize_code_sql,
    clean_text_sql,
    count_where_sql,
    collapse_whitespace_sql,
    assign_split_sql,
    strip_whitespace_sql,
    strip_boilerplate_sql,
)
from chartmill.sources.schemas import EXPORTS, SOURCE_COLUMNS

ENCOUNTER_VALUES = ", ".join(SOURCE_COLUMNS["encounters"][1:])
IS_COMPLETE = "(id IS NOT NULL AND patient IS NOT NULL AND start_time IS NOT NULL)"
INGESTED_BEFORE_CUTOFF = "ingested_at < TIMESTAMPTZ '2024-10-01 00:00:00+00'"


def union_all_exports(template: str) -> str:
    """Substitute `{table}` and `{columns}` for each export table and UNION ALL the queries."""
    return " UNION ALL ".join(
        template.replace("{table}", table).replace("{columns}", ", ".join(columns))
        for table, columns in SOURCE_COLUMNS.items()
    )


def order_by_latest(table: str) -> str:
    columns = ("ingested_at", *SOURCE_COLUMNS[table][1:], "ingestion_date")
    return ", ".join(f"{name} DESC NULLS LAST" for name in columns)


def build_layer_ctes(source_query: str = "SELECT * FROM raw_{table}") -> str:
    """Build the Silver and Gold CTEs over the rows selected by the `source_query` template."""
    export_ctes = ", ".join(
        f"{t} AS ({source_query.replace('{table}', t)})" for t in EXPORTS
    )
    return f"""
WITH RECURSIVE {export_ctes},
complete AS (SELECT * FROM encounters WHERE {IS_COMPLETE}),
visits AS (
    SELECT * FROM complete
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY {order_by_latest("encounters")}) = 1),
charts AS (
    SELECT * FROM patients WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY {order_by_latest("patients")}) = 1),
checked AS (
    SELECT *, coalesce(canonical_code IN (SELECT code FROM diagnosis_codes), false) AS is_valid
    FROM (SELECT *, {canonicalize_code_sql("code")} AS canonical_code FROM conditions)),
diagnoses AS (SELECT * EXCLUDE (is_valid) FROM checked WHERE is_valid),
clean AS (SELECT * REPLACE ({clean_text_sql("note_text")} AS note_text) FROM notes),
usable AS (SELECT * FROM clean WHERE note_text IS NOT NULL),
ages AS (
    SELECT v.id AS encounter_id, v.patient AS patient_id, p.id AS chart, p.birthdate,
           {parse_date_sql("v.start_time")} AS visit_date, {parse_date_sql("p.birthdate")} AS birth_date,
           {age_at_sql("visit_date", "birth_date")} AS patient_age
    FROM visits v LEFT JOIN patients p ON p.id = v.patient),
icd10 AS (
    SELECT encounter AS encounter_id, list_sort(list(DISTINCT code)) AS icd10_labels,
           list_sort(list(DISTINCT canonical_code)) AS canonical_labels
    FROM diagnoses GROUP BY 1),
cpt AS (
    SELECT encounter AS encounter_id, list_sort(list_distinct(list(code))) AS cpt_labels
    FROM procedures GROUP BY 1),
labelled AS (
    SELECT id AS encounter_id, encounter_class AS visit_type, organization, icd10_labels,
           canonical_labels, cpt_labels, {assign_split_sql("id")} AS split
    FROM visits LEFT JOIN icd10 ON icd10.encounter_id = id LEFT JOIN cpt ON cpt.encounter_id = id),
gold AS (
    SELECT encounter_id, ages.patient_id, patient_age, visit_type, organization,
           note_text AS clinical_note, icd10_labels, cpt_labels, split
    FROM labelled JOIN ages USING (encounter_id) JOIN usable USING (encounter_id))
"""


def build_filtered_layer_ctes(condition: str) -> str:
    return build_layer_ctes(f"SELECT * FROM raw_{{table}} WHERE {condition}")


LAYER_CTES = build_layer_ctes()

SILVER_ROW_COUNTS = """
SELECT 'encounters' AS table_name, count(*) AS row_count FROM visits
UNION ALL SELECT 'conditions', count(*) FROM diagnoses
UNION ALL SELECT 'procedures', count(*) FROM procedures
UNION ALL SELECT 'patients', count(*) FROM patients
UNION ALL SELECT 'notes', count(*) FROM clean
"""

SILVER_ENCOUNTERS_SQL = f"{LAYER_CTES} SELECT * FROM visits"
SILVER_CONDITIONS_SQL = f"{LAYER_CTES} SELECT * EXCLUDE (canonical_code) FROM diagnoses"
SILVER_NOTES_SQL = f"{LAYER_CTES} SELECT * FROM clean"

LATEST_PATIENTS_SQL = f"""{LAYER_CTES}
SELECT * FROM charts JOIN (
    SELECT id, count(*) AS export_count, count(DISTINCT birthdate) > 1 AS birthdate_conflict
    FROM patients GROUP BY id) USING (id)
"""

SILVER_TYPED_ENCOUNTERS_SQL = f"""{LAYER_CTES}
SELECT id, {parse_timestamp_sql("start_time")} AS start_ts, {parse_timestamp_sql("stop_time")} AS stop_ts,
       (epoch(stop_ts) - epoch(start_ts))::BIGINT AS duration_seconds,
       {parse_amount_sql("total_claim_cost")} AS claim_cost,
       list_concat(
           if(start_time IS NOT NULL AND start_ts IS NULL, ['start_time'], []),
           if(stop_time IS NOT NULL AND stop_ts IS NULL, ['stop_time'], []),
           if(total_claim_cost IS NOT NULL AND claim_cost IS NULL, ['total_claim_cost'], [])
       ) AS failed_columns
FROM visits
"""

GOLD_FEATURES_SQL = f"{LAYER_CTES} SELECT * FROM gold"
ENCOUNTER_AGE_SQL = (
    f"{LAYER_CTES} SELECT encounter_id, patient_id, patient_age FROM ages"
)
ENCOUNTER_LABELS_SQL = (
    f"{LAYER_CTES} SELECT encounter_id, icd10_labels, cpt_labels FROM labelled"
)

ENCOUNTER_SPLIT_SQL = f"""{LAYER_CTES}
SELECT id AS encounter_id, {bucket("id")} AS hash_bucket, {assign_split_sql("id")} AS split FROM visits
"""

GOLD_ONE_PER_ENCOUNTER_SQL = f"""{LAYER_CTES}
SELECT l.encounter_id, v.patient AS patient_id,
       {age_at_sql(parse_date_sql("v.start_time"), parse_date_sql("c.birthdate"))} AS patient_age,
       visit_type, l.organization, note_text AS clinical_note,
       canonical_labels AS icd10_labels, cpt_labels, split
FROM labelled l JOIN usable n USING (encounter_id) JOIN visits v ON v.id = l.encounter_id
LEFT JOIN charts c ON c.id = v.patient
QUALIFY row_number() OVER (PARTITION BY v.id ORDER BY n.ingested_at DESC, note_text DESC) = 1
"""

SILVER_ENCOUNTER_UPSERT_SQL = f"""
WITH earlier AS ({build_filtered_layer_ctes("ingestion_date < DATE '2024-09-01'")} SELECT * FROM visits),
later AS ({SILVER_ENCOUNTERS_SQL})
SELECT later.*, CASE WHEN earlier.id IS NULL THEN 'inserted'
                     WHEN earlier IS DISTINCT FROM later THEN 'updated'
                     ELSE 'kept' END AS merge_action
FROM later LEFT JOIN earlier ON earlier.id = later.id
"""

GOLD_INCREMENTAL_REFRESH_SQL = f"""{LAYER_CTES},
named_ids AS (
    SELECT id FROM encounters WHERE NOT {INGESTED_BEFORE_CUTOFF}
    UNION SELECT encounter FROM conditions WHERE NOT {INGESTED_BEFORE_CUTOFF}
    UNION SELECT encounter FROM procedures WHERE NOT {INGESTED_BEFORE_CUTOFF}
    UNION SELECT encounter_id FROM notes WHERE NOT {INGESTED_BEFORE_CUTOFF})
SELECT *, coalesce(
    encounter_id IN (SELECT id FROM named_ids)
    OR patient_id IN (SELECT id FROM patients WHERE NOT {INGESTED_BEFORE_CUTOFF}), false) AS refreshed
FROM gold
"""

ENCOUNTER_VERSION_HISTORY_SQL = f"""{LAYER_CTES},
writes AS (
    SELECT *, [{ENCOUNTER_VALUES}] AS content FROM complete
    QUALIFY row_number() OVER (
        PARTITION BY id, ingested_at ORDER BY {order_by_latest("encounters")}) = 1),
starts AS (
    SELECT * FROM writes
    QUALIFY content IS DISTINCT FROM lag(content) OVER (PARTITION BY id ORDER BY ingested_at)),
periods AS (
    SELECT id, {ENCOUNTER_VALUES}, (row_number() OVER in_time)::INT AS version_no,
           ingested_at AS valid_from, lead(ingested_at) OVER in_time AS valid_to
    FROM starts WINDOW in_time AS (PARTITION BY id ORDER BY ingested_at))
SELECT *, (SELECT count(*) FROM writes w
           WHERE w.id = p.id AND w.ingested_at >= valid_from
             AND (valid_to IS NULL OR w.ingested_at < valid_to)) AS export_count
FROM periods p
"""

_DIFFERING_COLUMNS = ", ".join(
    f"if(earlier.id IS NOT NULL AND earlier.{name} IS DISTINCT FROM later.{name}, ['{name}'], [])"
    for name in SOURCE_COLUMNS["encounters"]
)

SILVER_SNAPSHOT_DIFF_SQL = f"""
WITH earlier AS ({build_filtered_layer_ctes(INGESTED_BEFORE_CUTOFF)} SELECT * FROM visits),
later AS (SELECT * FROM ({SILVER_ENCOUNTERS_SQL}) EXCEPT SELECT * FROM earlier),
changes AS (
    SELECT later.id, earlier.id IS NULL AS is_new, list_concat({_DIFFERING_COLUMNS}) AS differing
    FROM later LEFT JOIN earlier ON earlier.id = later.id)
SELECT id, CASE WHEN is_new THEN 'added' WHEN len(differing) = 0 THEN 'reexported'
                ELSE 'changed' END AS change_type, differing AS changed_columns
FROM changes
"""

_ROWS_PER_ENCOUNTER = """
SELECT encounter_id, any_value(split) AS split, count(*) AS n,
       list_sort(list(DISTINCT gold)) AS content,
       coalesce(any_value(icd10_labels), []) AS icd10, coalesce(any_value(cpt_labels), []) AS cpt
FROM gold GROUP BY 1
"""

GOLD_VERSION_DIFF_SQL = f"""
WITH a AS ({build_filtered_layer_ctes(INGESTED_BEFORE_CUTOFF)} {_ROWS_PER_ENCOUNTER}),
b AS ({LAYER_CTES} {_ROWS_PER_ENCOUNTER})
SELECT encounter_id, a.split AS split_before, b.split AS split_after,
       coalesce(a.n, 0) AS rows_before, coalesce(b.n, 0) AS rows_after,
       CASE WHEN a.n IS NULL THEN 'added' WHEN a.content IS NOT DISTINCT FROM b.content THEN 'same'
            ELSE 'changed' END AS change_type,
       (len(b.icd10) - len(list_intersect(b.icd10, coalesce(a.icd10, []))))::INT AS new_icd10,
       (len(b.cpt) - len(list_intersect(b.cpt, coalesce(a.cpt, []))))::INT AS new_cpt
FROM a FULL JOIN b USING (encounter_id)
"""

GOLD_VERSION_REWRITE_SQL = f"""{LAYER_CTES}
SELECT version, split, count(*) AS row_count, count(DISTINCT encounter_id) AS encounter_count
FROM (SELECT DATE '2025-01-06' AS version, split, encounter_id FROM gold UNION ALL
      SELECT DATE '2025-01-07', {assign_split_sql("encounter_id", 80, 100)}, encounter_id FROM gold)
GROUP BY ALL
"""


def parse_csv_fields(record: str) -> str:
    """Return SQL that splits a CSV record into a list of unquoted fields, with null for empty ones."""
    matches_sql = (
        f"""regexp_extract_all(',' || {record}, ',("(?:[^"]|"")*"|[^,]*)', 1)"""
    )
    return f"""[nullif(if(f[1] = '"', replace(f[2:-2], '""', '"'), f), '') FOR f IN {matches_sql}]"""


FILE_KEY_COLUMNS = "table_name, drop_date, file_name"


def build_csv_record_ctes(lines: str) -> str:
    """Build CTEs that parse each file's CSV header and records from the `lines` table."""
    return f"""
WITH quoting AS (
    SELECT *, coalesce(sum(len(line_text) - len(replace(line_text, '"', ''))) OVER (
        PARTITION BY {FILE_KEY_COLUMNS} ORDER BY line_no
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS quotes
    FROM {lines}),
numbered AS (
    SELECT *, {count_where_sql("quotes % 2 = 0")} OVER (PARTITION BY {FILE_KEY_COLUMNS} ORDER BY line_no) AS n
    FROM quoting),
texts AS (
    SELECT {FILE_KEY_COLUMNS}, n,
           regexp_replace(string_agg(line_text, chr(10) ORDER BY line_no), '\\r$', '') AS record
    FROM numbered GROUP BY ALL HAVING record <> ''),
parsed AS (
    SELECT {FILE_KEY_COLUMNS}, {parse_csv_fields("record")} AS fields,
           n = min(n) OVER (PARTITION BY {FILE_KEY_COLUMNS}) AS is_header
    FROM texts),
records AS (SELECT * FROM parsed WHERE NOT is_header),
headers AS (
    SELECT {FILE_KEY_COLUMNS}, coalesce([lower(coalesce(f, '')) FOR f IN fields], []) AS header
    FROM (SELECT DISTINCT {FILE_KEY_COLUMNS} FROM {lines})
    LEFT JOIN (SELECT * FROM parsed WHERE is_header) USING ({FILE_KEY_COLUMNS})),
batch_columns AS (
    SELECT DISTINCT *
    FROM (SELECT table_name, drop_date, unnest(header) AS column_name FROM headers)
    WHERE column_name <> ''),
grid AS (
    SELECT * FROM (SELECT DISTINCT table_name, drop_date FROM headers)
    JOIN (SELECT DISTINCT table_name, column_name FROM batch_columns) USING (table_name))
"""


CSV_RECORD_CTES = build_csv_record_ctes("drop_lines")

DROP_ZONE_FILE_CHECK_SQL = f"""{CSV_RECORD_CTES}
SELECT {FILE_KEY_COLUMNS}, count(fields) AS record_count,
       {count_where_sql("len(fields) < len(header)")} AS short_records,
       {count_where_sql("len(fields) > len(header)")} AS long_records,
       [c FOR c IN CASE table_name
            WHEN 'encounters' THEN ['encounter_class', 'id', 'organization', 'patient', 'start']
            WHEN 'patients' THEN ['birthdate', 'id']
            WHEN 'conditions' THEN ['code', 'encounter']
            WHEN 'procedures' THEN ['code', 'encounter']
            WHEN 'notes' THEN ['encounter_id', 'note_text']
            ELSE [] END IF NOT list_contains(header, c)] AS missing_columns,
       header <> first(header) OVER (PARTITION BY table_name, drop_date ORDER BY file_name)
           AS header_differs
FROM headers LEFT JOIN records USING ({FILE_KEY_COLUMNS}) GROUP BY {FILE_KEY_COLUMNS}, header
"""

SCHEMA_CHANGE_LOG_SQL = f"""{CSV_RECORD_CTES},
presence AS (
    SELECT *, (table_name, drop_date, column_name) IN (SELECT * FROM batch_columns) AS present
    FROM grid),
states AS (
    SELECT *, lag(present, 1, false) OVER in_time AS was_present,
           {count_where_sql("present")} OVER in_time AS times
    FROM presence WINDOW in_time AS (PARTITION BY table_name, column_name ORDER BY drop_date))
SELECT table_name, drop_date, column_name,
       CASE WHEN NOT present THEN 'removed' WHEN times = 1 THEN 'added'
            ELSE 'restored' END AS change_type,
       ({count_where_sql("times > 0")} OVER (PARTITION BY table_name, drop_date))::INT
           AS catalog_columns
FROM states QUALIFY present <> was_present
"""

EVOLVING_SCAN_SQL = f"""{CSV_RECORD_CTES}
SELECT table_name, drop_date, column_name, count(fields) AS row_count,
       count(fields[list_position(header, column_name)]) AS filled_count
FROM grid JOIN headers USING (table_name, drop_date) LEFT JOIN records USING ({FILE_KEY_COLUMNS}) GROUP BY ALL
"""

ENCOUNTERS_WITH_LINEAGE_SQL = f"""
SELECT id, {ENCOUNTER_VALUES}, TIMESTAMPTZ '2025-01-06 00:00:00+00' AS _ingestion_timestamp,
       'drop-zone/encounters/' AS _source_path
FROM raw_encounters
"""

COMPLETE_ENCOUNTER_ROWS_SQL = f"SELECT * FROM raw_encounters WHERE {IS_COMPLETE}"

MISSING_FIELD_COUNT_SQL = f"""
SELECT count(*) AS missing_fields FROM raw_encounters WHERE NOT {IS_COMPLETE}
"""

DUPLICATE_ENCOUNTER_COUNT_SQL = f"""{LAYER_CTES}
SELECT (SELECT count(*) FROM complete) - (SELECT count(*) FROM visits) AS duplicate_encounters
"""

CANONICAL_CONDITION_CODES_SQL = (
    f"{LAYER_CTES} SELECT encounter, code, canonical_code FROM checked"
)

CONDITIONS_LISTED_VERBATIM_SQL = """
SELECT * FROM raw_conditions SEMI JOIN diagnosis_codes USING (code)
"""

LISTED_CODE_USAGE_SQL = f"""{LAYER_CTES}
SELECT l.code, count(canonical_code) AS row_count
FROM (SELECT DISTINCT code FROM diagnosis_codes WHERE code IS NOT NULL) l
LEFT JOIN diagnoses ON canonical_code = l.code GROUP BY 1
"""

INVALID_CODE_COUNT_SQL = f"""{LAYER_CTES}
SELECT count(*) AS invalid_codes FROM checked WHERE NOT is_valid
"""

_NORMALIZED_NOTE_TEXT = strip_whitespace_sql("lower(note_text)")
FOLDED_NOTES_SQL = (
    f"SELECT encounter_id, {_NORMALIZED_NOTE_TEXT} AS note_text FROM raw_notes"
)

NOTES_WITHOUT_BOILERPLATE_SQL = f"""
SELECT encounter_id, {strip_boilerplate_sql(_NORMALIZED_NOTE_TEXT)} AS note_text FROM raw_notes
"""

SINGLE_SPACED_NOTES_SQL = f"""
SELECT encounter_id, {collapse_whitespace_sql("note_text")} AS note_text FROM raw_notes
"""

NOTES_WITH_TEXT_SQL = "SELECT * FROM raw_notes WHERE trim(note_text, ' ') <> ''"

PARSED_BIRTH_DATES_SQL = f"""
SELECT id, birthdate, {parse_date_sql("birthdate")} AS birth_date FROM raw_patients
"""

ENCOUNTER_BIRTH_DATES_SQL = (
    f"{LAYER_CTES} SELECT encounter_id, visit_date, birth_date FROM ages"
)
_WHERE_ENCOUNTER_ID_NOT_NULL = "WHERE encounter_id IS NOT NULL"
DIAGNOSIS_SETS_SQL = f"{LAYER_CTES} SELECT encounter_id, icd10_labels FROM icd10 {_WHERE_ENCOUNTER_ID_NOT_NULL}"
PROCEDURE_SETS_SQL = f"{LAYER_CTES} SELECT * FROM cpt {_WHERE_ENCOUNTER_ID_NOT_NULL}"
ENCOUNTER_DIAGNOSES_SQL = (
    f"{LAYER_CTES} SELECT encounter_id, icd10_labels FROM labelled"
)
ENCOUNTER_PROCEDURES_SQL = f"{LAYER_CTES} SELECT encounter_id, cpt_labels FROM labelled"

ENCOUNTER_NOTES_SQL = f"""{LAYER_CTES}
SELECT encounter_id, note_text AS clinical_note FROM usable JOIN visits ON id = encounter_id
"""

RENAMED_ENCOUNTERS_SQL = f"""{LAYER_CTES}
SELECT id AS encounter_id, patient AS patient_id, encounter_class AS visit_type, organization
FROM visits
"""

ENCOUNTER_BUCKETS_SQL = f"SELECT id, {bucket('id')} AS hash_bucket FROM raw_encounters"

BUCKET_SIZES_SQL = f"""
SELECT hash_bucket, split, count(*) AS encounter_count FROM ({ENCOUNTER_SPLIT_SQL}) GROUP BY ALL
"""

ROWS_PER_SPLIT_SQL = (
    f"{LAYER_CTES} SELECT split, count(*) AS row_count FROM gold GROUP BY 1"
)

ROWS_PER_TABLE_SQL = f"""{LAYER_CTES}
SELECT 'gold' AS table_name, count(*) AS row_count FROM gold
UNION ALL {union_all_exports("SELECT '{table}', count(*) FROM {table}")}
"""

STORED_SNAPSHOT_SIZES_SQL = f"{LAYER_CTES} {SILVER_ROW_COUNTS}"
STORED_SPLIT_SIZES_SQL = ROWS_PER_SPLIT_SQL
EARLIER_SNAPSHOT_ENCOUNTERS_SQL = (
    f"{build_filtered_layer_ctes(INGESTED_BEFORE_CUTOFF)} SELECT * FROM visits"
)

UNREFINED_SILVER_ROWS_SQL = """
SELECT * FROM raw_patients UNION ALL BY NAME SELECT * FROM raw_procedures
"""
