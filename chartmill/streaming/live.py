"""Entry point for the streaming jobs, which read a lake's Bronze tables and write to `live/`."""

from __future__ import annotations

from functools import partial

from pyspark.sql.streaming import StreamingQuery

from chartmill.operators.code_list import CodeList
from chartmill.sources.lake import Lake
from chartmill.sources.tables import LazyTables, open_lake_tables
from chartmill.streaming.gold import start_gold_upsert_stream
from chartmill.streaming.runner import StreamRunConfig, stream_bronze
from chartmill.streaming.silver import (
    upsert_latest_encounters,
    route_conditions,
    write_distinct_notes,
)
from chartmill.streaming.visits import count_weekly_visits, match_notes

STREAMING_JOBS = (
    "encounters",
    "conditions",
    "notes",
    "weekly-visits",
    "matches",
    "gold",
)


def _start_queries(
    job: str, lake: Lake, folder: str, run_config: StreamRunConfig
) -> list[StreamingQuery]:
    static_tables = open_lake_tables(lake)
    streams = LazyTables(partial(stream_bronze, lake))
    match job:
        case "encounters":
            return [upsert_latest_encounters(streams["encounters"], folder, run_config)]
        case "conditions":
            codes = CodeList(static_tables["diagnosis_codes"])
            return route_conditions(
                streams["conditions"], codes, folder, f"{folder}-rejected", run_config
            )
        case "notes":
            return [write_distinct_notes(streams["notes"], folder, run_config)]
        case "weekly-visits":
            return [count_weekly_visits(streams["encounters"], folder, run_config)]
        case "matches":
            return [match_notes(streams, f"{folder}-input", folder, run_config)]
        case "gold":
            codes = CodeList(static_tables["diagnosis_codes"])
            return [
                start_gold_upsert_stream(
                    streams, codes, f"{folder}-input", folder, run_config
                )
            ]
    raise ValueError(f"there is no live job {job!r}")


def run_streaming_job(lake: Lake, job: str, interval: str | None = None) -> str:
    """Run one of `STREAMING_JOBS` until it catches up, or indefinitely with a trigger `interval`.

    Returns the folder of the output table.
    """
    folder = f"{lake.root}/live/{job}"
    for query in _start_queries(
        job, lake, folder, StreamRunConfig(lake.run_path(f"live-{job}"), interval)
    ):
        query.awaitTermination()
    return folder
