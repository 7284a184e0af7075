"""Small input tables for tests. All people, notes and codes are synthetic."""

from __future__ import annotations

import datetime as dt
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from chartmill.sources.schemas import (
    CODE_LIST_SCHEMAS,
    DROP_LINES_SCHEMA,
    EXPORTS,
    history_schema,
)

SCHEMAS = {
    **{export: history_schema(export) for export in EXPORTS},
    **CODE_LIST_SCHEMAS,
    "drop_lines": DROP_LINES_SCHEMA,
    "inbox_lines": DROP_LINES_SCHEMA,
}


def batch(ingestion_date: str, ingested_at: str | None = None) -> dict:
    """Return a batch's lineage columns. `ingested_at` defaults to 00:00 UTC on `ingestion_date`."""
    timestamp = dt.datetime.fromisoformat(ingested_at or ingestion_date).replace(
        tzinfo=dt.timezone.utc
    )
    return {
        "ingestion_date": dt.date.fromisoformat(ingestion_date),
        "ingested_at": timestamp,
    }


FIRST_BATCH = batch("2024-01-01")
SECOND_BATCH = batch("2024-01-02")


def to_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    """Convert rows to an Arrow table with the named input schema.

    Missing lineage columns default to `FIRST_BATCH`; other missing columns are null.
    """
    return pa.Table.from_pylist(
        [FIRST_BATCH | row for row in rows], to_arrow_schema(SCHEMAS[table_name])
    )


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write every input table to `folder` as Parquet. Omitted tables are written empty."""
    for name in SCHEMAS:
        prefix = "raw_" if name in EXPORTS else ""
        pq.write_table(
            to_arrow_table(name, tables.get(name, [])),
            folder / f"{prefix}{name}.parquet",
        )
    return str(folder)


def write_file(folder: str, file_name: str, text: str) -> None:
    Path(folder).mkdir(parents=True, exist_ok=True)
    (Path(folder) / file_name).write_bytes(text.encode())


def make_drop_lines(
    table_name: str, drop_date: str, file_name: str, text: str
) -> list[dict]:
    """Convert a file awaiting ingestion to `drop_lines` rows."""
    metadata = {
        "table_name": table_name,
        "drop_date": dt.date.fromisoformat(drop_date),
        "file_name": file_name,
    }
    return [
        metadata | {"line_no": line_no, "line_text": line}
        for line_no, line in enumerate(text.split("\n"), 1)
    ]


BATCHES = [
    batch("2024-01-15"),
    batch("2024-02-14"),
    batch("2024-03-15", "2024-03-15T00:00:00.000001"),
    batch("2024-04-22", "2024-10-16"),
    batch("2024-04-30", "2024-04-30T23:59:59.999999"),
    batch("2024-05-01"),
    batch("2024-07-01"),
    batch("2024-09-01"),
    batch("2024-09-30", "2024-09-30T23:00:00"),
    batch("2024-10-01"),
    batch("2024-10-07", "2024-10-16"),
    batch("2025-01-02", "2099-01-01"),
]

EDGE_CASE_DATES = [
    None,
    "",
    " ",
    "unknown",
    "03/05/2024",
    "2024-02-30",
    "2024",
    "2024-3",
    "2024-3-5",
]
EDGE_CASE_DATES += ["2024-03T1", " 2024-03-05T23:02:11-05:00 ", "2024-03-05 14:02:11"]
EDGE_CASE_DATES += ["2024-03-05T24:00:00Z", "1850-01-01", "2024-03-05T10:00:00+18:00"]
EDGE_CASE_DATES += [
    "2024-03-05T10:00:00+18:01",
    "2024-03-05T10:00:00-00:30",
    "2024-03-05T10:00:60Z",
]
EDGE_CASE_DATES += [
    "\t2024-03-05\n",
    "2024-03-05Z",
    "2042-01-01",
    "2024-09-29T02:30:00",
]

NOTE_LINES = [
    "Chest  PAIN",
    "stable",
    "",
    " \t",
    'says "fine", mostly',
    "back\\slash\\",
    "Ёлка 🙂",
    "\uffee",
    "Electronically signed by Dr. A",
    "seen. THIS document is confidential; electronically signed by",
    "\xa0[Auto-Generated] x\ry",
    "Printed on 1/2/2024 p1",
    "printed on 1/2/24",
    "a\u2028b\x1fc\u200bd",
    "electronically  signed by X",
    "ends in a return\r",
]

EDGE_CASE_FILES = {
    ("encounters", "2025-01-13", "a.csv"): (
        'Id,START,STOP,PATIENT\n\n  \nE1, x ,"",P1\n"E,2"\nId,START,STOP,PATIENT'
    ),
    ("encounters", "2025-01-13", "B c%20/_é.csv"): (
        '\nPATIENT,id,start\nP2,E3,2025,1,2,3,4,5,6,7\n,,\n""\n\xa0\n#E5," a "'
    ),
    ("encounters", "2025-01-27", "a.csv"): "Id,,ID, pay.er`s\nE4,x,y,z",
    ("encounters", "2025-02-10", "_empty.csv"): "\n",
    ("encounters", "2025-02-24", ""): '"Id","START"',
    ("notes", "2025-01-13", "n.csv"): (
        'encounter_id,note_text,patient_id\nE1,"a\r\n\n""b"", c\\",P1\n\n \nE2'
    ),
    (
        "notes",
        "2025-01-13",
        "o.csv",
    ): '"encounter\nid",note_text\n" E3 ","\n",P3,surplus\n"",""""',
    ("encounters", "2025-01-27", "n" * 200 + ".csv"): "Id,START\nE6,2025"
    + ",x" * 21_000,
    ("notes", "2025-01-27", "n" * 200 + ".csv"): 'a,b\nE4,"x\ny"' + ',"\n"' * 21_000,
    ("../_other", "2025-01-13", "x.csv"): "a,b\n1,2",
}

INBOX_FILES = {
    ("encounters", "2025-03-10", "a.csv"): (
        "\ufeffId,START,PATIENT,WARD\r\nE1,2025,P1,w\r\n\r\nE2,2025,P2\n,,\r\n \nE1,2025-2,P1,,more"
    ),
    (
        "encounters",
        "2025-03-24",
        "b.csv",
    ): '"patient",,id,ID,Start\r\nP3,x,E3,E9,"2025"\r',
    ("encounters", "2025-04-07", "b.csv"): (
        "ORGANIZATION,Id,PATIENT,START, pay.er`s\nNEW,E1,P1,2024,y"
    ),
    (
        "notes",
        "2025-03-24",
        "n.csv",
    ): 'note_text,encounter_id\r\n"a\r\n""b""\r",E1\r\nc,E3\nc,E3',
    (
        "notes",
        "2025-04-21",
        "n.csv",
    ): "\ufeffEncounter_Id,NOTE_TEXT,Form Name\nE2,late,",
    ("patients", "2025-04-07", "p.csv"): "BIRTHDATE,Id\n2000,P1\n2000,P1",
    ("conditions", "2025-03-10", "blank.csv"): "\r\n",
    ("devices", "2025-03-10", "d.csv"): "DESCRIPTION\npump",
    ("allergies", "2025-04-21", "header.csv"): "DESCRIPTION,É\r",
}


def generate_edge_case_records(seed: int = 7) -> dict[str, list[dict]]:
    """Generate tables with nulls, blanks, ties, duplicates and a hot key in a third of the rows."""
    rng = random.Random(seed)
    choice = rng.choice

    def sample_skewed(values: list) -> str | None:
        return values[0] if rng.random() < 1 / 3 else choice(values)

    def generate_date() -> str | None:
        if rng.random() < 0.35:
            return choice(EDGE_CASE_DATES)
        return str(
            dt.date(2023, 3, 5)
            + dt.timedelta(sample_skewed([0, 1, 2, 30, 31, 32, 365, 366, 367]))
        )

    def generate_note() -> str | None:
        text = "\n".join(rng.choices(NOTE_LINES, k=choice([1, 2, 4])))
        return choice([None, *[text] * 9])

    encounter_classes = ["inpatient", " INPATIENT ", "inpatient\t", "home", "", None]
    costs = ["1.5", " -007 ", "1,200.00", "1.", "1.234", "1\n", "9" * 11, None]
    encounter_ids = [f"E{n}" for n in range(90)] + [
        None,
        "",
        "e1",
        " E1",
        "🙂",
        "\uffee",
    ]
    patient_ids = [f"P{n}" for n in range(60)] + [None, "", "p1"]
    codes = [
        "E11.9",
        "E119",
        " e11.9\xa0",
        "I10",
        "i10",
        "K25.1",
        "K251",
        "J45",
        "M54",
        "R51",
    ] * 4
    codes += ["J45.909", "OLD1", "OLD2", "LOOP1", "NEW1", "ZZZ", "E11 9", ".", "", None]
    row_factories = {
        "encounters": lambda: {
            "id": sample_skewed(encounter_ids),
            "start_time": generate_date(),
            "stop_time": generate_date(),
            "patient": sample_skewed(patient_ids),
            "organization": sample_skewed(["A", "B", "b", "", None]),
            "provider": choice(["🙂", "\uffee", "", None]),
            "encounter_class": sample_skewed(encounter_classes),
            "total_claim_cost": choice(costs),
        },
        "conditions": lambda: {
            "encounter": sample_skewed([*encounter_ids, "X"]),
            "code": choice(codes),
            "patient": sample_skewed(patient_ids),
            "onset_date": generate_date(),
        },
        "procedures": lambda: {
            "encounter": sample_skewed([*encounter_ids, "X"]),
            "code": sample_skewed(["00100", "99213", " 99213", "MISC", "", None, None]),
        },
        "patients": lambda: {
            "id": sample_skewed(patient_ids[::-1][3:] + patient_ids[-3:]),
            "birthdate": choice([generate_date(), "1980-06-15", "1950-01-01", "2001"]),
            "city": choice(["a,b", "", None]),
        },
        "notes": lambda: {
            "encounter_id": sample_skewed([*encounter_ids, "X"]),
            "note_text": generate_note(),
        },
    }
    row_counts = {
        "encounters": 260,
        "conditions": 700,
        "procedures": 400,
        "patients": 90,
        "notes": 220,
    }
    tables = {}
    for export, make_row in row_factories.items():
        rows = [make_row() | choice(BATCHES) for _ in range(row_counts[export])]
        redelivered_rows = [
            row | choice(BATCHES) for row in rng.sample(rows, len(rows) // 5)
        ]
        tables[export] = rows + redelivered_rows + rng.sample(rows, len(rows) // 10)

    # Add a long chain of merged patient IDs, and groups of exact duplicates.
    for i in range(12):
        encounter = {"id": f"M{i}", "start_time": "2024-01-01"}
        tables["encounters"] += [
            encounter | {"patient": f"Q{n:02}"} for n in (i, i + 1)
        ]
    tables["encounters"] += [
        {"id": "C", "start_time": "2024-01-01", "patient": "P59"}
    ] * 40
    tables["patients"] += [{"id": "P59", "birthdate": "1990-01-01"}] * 30
    tables["notes"] += [{"encounter_id": "C", "note_text": "Copy"}] * 20

    reference_codes = [
        "E119",
        "I10",
        "I10",
        "K251",
        "J45",
        "M54",
        "R51",
        "J45.909",
        None,
    ]
    tables["diagnosis_codes"] = [
        {"code": c, "description": choice(["b", "a", None])} for c in reference_codes
    ]
    tables["diagnosis_codes_next"] = [
        {"code": c} for c in ["I10", "J45909", "NEW1", "NEW1", None]
    ]
    code_changes = [(f"OLD{n}", f"old.{n + 1}") for n in range(1, 9)]
    code_changes += [
        ("OLD9", "I10"),
        ("OLD2", "E11.9"),
        ("OLD5", "E119"),
        ("E119", "K251"),
    ]
    code_changes += [("ZZZ", None), (None, "I10")]
    code_changes += [
        ("LOOP1", "LOOP2"),
        ("LOOP2", "LOOP1"),
        ("OLD4", "OLD1"),
        ("OLD1", "OLD2"),
    ]
    tables["code_changes"] = [
        {"old_code": old, "new_code": new} for old, new in code_changes
    ]
    tables["drop_lines"] = [
        row
        for file_key, text in EDGE_CASE_FILES.items()
        for row in make_drop_lines(*file_key, text)
    ]
    tables["inbox_lines"] = [
        row
        for file_key, text in INBOX_FILES.items()
        for row in make_drop_lines(*file_key, text)
    ]
    return tables
