"""Column names and schemas for the exports, code lists and Gold records."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql.types import (
    ArrayType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Standard columns of the five exports, all strings. An export may include extra columns.
SOURCE_COLUMNS = {
    "encounters": (
        "id",
        "start_time",
        "stop_time",
        "patient",
        "organization",
        "provider",
        "encounter_class",
        "total_claim_cost",
    ),
    "conditions": ("encounter", "code", "patient", "onset_date"),
    "procedures": ("encounter", "code", "patient", "base_cost"),
    "patients": ("id", "birthdate", "first_name", "last_name", "gender", "city", "zip"),
    "notes": ("encounter_id", "note_text", "patient_id"),
}
EXPORTS = tuple(SOURCE_COLUMNS)

# Lowercased CSV headers that are renamed in Silver and downstream.
RENAMED_HEADERS = {"encounters": {"start": "start_time", "stop": "stop_time"}}

# Lowercased CSV headers required to build Gold.
REQUIRED_HEADERS = {
    "encounters": ("id", "patient", "start", "encounter_class", "organization"),
    "conditions": ("encounter", "code"),
    "procedures": ("encounter", "code"),
    "patients": ("id", "birthdate"),
    "notes": ("encounter_id", "note_text"),
}

# The encounter ID column of each export.
ENCOUNTER_KEY = {
    "encounters": "id",
    "conditions": "encounter",
    "procedures": "encounter",
    "notes": "encounter_id",
}

# The patient ID column of each export.
PATIENT_KEY = {
    "encounters": "patient",
    "conditions": "patient",
    "procedures": "patient",
    "patients": "id",
    "notes": "patient_id",
}

# Stored names of the lineage columns added by Bronze. Jobs read the timestamp as `ingested_at`.
INGESTION_TIMESTAMP = "_ingestion_timestamp"
SOURCE_PATH = "_source_path"
LINEAGE_COLUMNS = (INGESTION_TIMESTAMP, SOURCE_PATH, "ingestion_date")


def without_lineage(names: Iterable[str]) -> list[str]:
    """Return the given column names, excluding lineage columns."""
    return [name for name in names if name not in (*LINEAGE_COLUMNS, "ingested_at")]


def text_schema(*names: str) -> StructType:
    """Build a schema of nullable string columns."""
    return StructType([StructField(name, StringType()) for name in names])


def bronze_schema(table: str) -> StructType:
    """Build a table's stored Bronze schema: standard columns followed by lineage columns."""
    schema = text_schema(*SOURCE_COLUMNS.get(table, ())).add(
        INGESTION_TIMESTAMP, TimestampType()
    )
    return schema.add(SOURCE_PATH, StringType()).add("ingestion_date", DateType())


def history_schema(export: str) -> StructType:
    """Build a schema of an export's columns followed by the ingestion date and timestamp."""
    schema = text_schema(*SOURCE_COLUMNS[export])
    return schema.add("ingestion_date", DateType()).add("ingested_at", TimestampType())


CODE_LIST_SCHEMAS = {
    "diagnosis_codes": text_schema("code", "description"),
    "diagnosis_codes_next": text_schema("code", "description"),
    "code_changes": text_schema("old_code", "new_code"),
}

DROP_LINES_SCHEMA = (
    text_schema("file_name", "table_name")
    .add("drop_date", DateType())
    .add("line_no", LongType())
    .add("line_text", StringType())
)

GOLD_SCHEMA = (
    text_schema("encounter_id", "patient_id")
    .add("patient_age", IntegerType())
    .add("visit_type", StringType())
    .add("organization", StringType())
    .add("clinical_note", StringType())
    .add("icd10_labels", ArrayType(StringType()))
    .add("cpt_labels", ArrayType(StringType()))
    .add("split", StringType())
)
GOLD_COLUMNS = tuple(GOLD_SCHEMA.names)
