"""Input lineage for snapshots and versions, and detection of newly appended batches."""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartmill.sources.schemas import EXPORTS
from chartmill.sources.tables import LazyTables

# Part files from the same Spark write share a UUID. Any other file is treated as a separate
# write.
_BATCH_AND_WRITE_ID_PATTERN = re.compile(
    r".*/ingestion_date=([^/]+)/(?:part-\d+-([0-9a-f-]{36}).*|(.*))"
)


def _list_write_ids(bronze_df: DataFrame) -> list[str]:
    matches = map(_BATCH_AND_WRITE_ID_PATTERN.fullmatch, bronze_df.inputFiles())
    return sorted({f"{match[1]}/{match[2] or match[3]}" for match in matches if match})


def describe_inputs(history: LazyTables) -> dict[str, Any]:
    """Return the IDs of the Bronze writes these DataFrames read, plus a code list checksum."""
    checksum_expr = F.sum(F.xxhash64("code").cast("decimal(38)"))
    checksum = str(history["diagnosis_codes"].agg(checksum_expr).first()[0])
    return {"code_list": checksum} | {
        table: _list_write_ids(history[table]) for table in EXPORTS
    }


def find_appended_batches(
    previous: Mapping[str, Any] | None, current: Mapping[str, Any]
) -> dict[str, list[dt.date]] | None:
    """Return the batch dates with new writes per table, or None unless changes are append-only."""
    if not previous or previous["code_list"] != current["code_list"]:
        return None
    if any(set(previous[table]) - set(current[table]) for table in EXPORTS):
        return None
    new_write_ids = {
        table: set(current[table]) - set(previous[table]) for table in EXPORTS
    }
    return {
        table: sorted(
            {
                dt.date.fromisoformat(write_id.partition("/")[0])
                for write_id in write_ids
            }
        )
        for table, write_ids in new_write_ids.items()
    }
