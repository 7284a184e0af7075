"""Sample drop zone exports and their expected Gold output. All people and notes are synthetic."""

import datetime as dt

from chartmill.plans.workflow import run_workflow
from chartmill.sources.lake import Lake
from tests.records import write_file

DAY_1 = dt.date(2024, 1, 1)
DAY_2 = dt.date(2024, 1, 2)

HEADERS = {
    "encounters": "Id,PATIENT,START,ENCOUNTER_CLASS,ORGANIZATION,PAYER",
    "conditions": "ENCOUNTER,CODE",
    "procedures": "ENCOUNTER,CODE",
    "patients": "Id,BIRTHDATE",
    "notes": "encounter_id,note_text",
}

FIRST_EXPORT = {
    "encounters": [
        "E1,P1,2020-06-05T08:30:00Z,ambulatory,OLD",
        "E48,P2,2020-01-01,inpatient,A",
        "E58,P3,2020-01-01,ambulatory,A",
        "E114,P9,2020-01-01,emergency,A",
        "E2,P1,2020-01-01,ambulatory,A",
        "E3,P1,2020-01-01,ambulatory,A",
        "E4,,2020-01-01,ambulatory,A",
        ",P1,2020-01-01,ambulatory,A",
    ],
    "conditions": [
        "E1,E11.9",
        "E1,E119",
        "E1,E119",
        "E1,ZZZ",
        "E48, i10 ",
        "E58,J45.909",
        "E114,",
    ],
    "procedures": ["E1,99213", "E1,99213", "E58,"],
    "patients": ["P1,1980-06-15", "P2,2000-01-01", "P3,unknown"],
    "notes": [
        "E1,Chest  PAIN. Electronically signed by Dr. A",
        "E48,Stable",
        "E58,Cough",
        "E114,First",
        "E2,[Auto-Generated] stub",
    ],
}

SECOND_EXPORT = {
    "encounters": [
        "E1,P1,2020-06-05T08:30:00Z,ambulatory,NEW,fund",
        "E58,P3,,ambulatory,B",
    ],
    "patients": ["P2,2000-01-01"],
    "notes": ["E114,Second"],
}

EXPECTED_GOLD_AFTER_BOTH_EXPORTS = [
    (
        "E1",
        "P1",
        40,
        "ambulatory",
        "NEW",
        "chest pain.",
        ["E11.9", "E119"],
        ["99213"],
        "train",
    ),
    ("E48", "P2", 20, "inpatient", "A", "stable", [" i10 "], None, "val"),
    ("E48", "P2", 20, "inpatient", "A", "stable", [" i10 "], None, "val"),
    ("E58", "P3", None, "ambulatory", "A", "cough", None, [], "val"),
    ("E114", "P9", None, "emergency", "A", "first", None, None, "test"),
    ("E114", "P9", None, "emergency", "A", "second", None, None, "test"),
]


def write_export_to_lake(
    lake: Lake, export: dict[str, list[str]], file_name: str = "export.csv"
) -> None:
    """Write an export and the code list to the lake, overwriting files with the same name."""
    write_file(
        f"{lake.root}/code-lists",
        "diagnosis_codes.csv",
        "code\nE119\nI10\nI10\nJ45.909\n",
    )
    for table, header in HEADERS.items():
        write_file(
            lake.drop_folder(table),
            file_name,
            "\n".join([header, *export.get(table, [])]),
        )


def run(lake: Lake, run_date: dt.date, **options):
    return run_workflow(lake, lake, lake.code_list_path(), run_date, **options)
