"""Resumable workflow that runs Bronze, Silver and Gold for one date in a single application."""

from __future__ import annotations

import datetime as dt
import logging

from chartmill.functions.splits import DEFAULT_RATIOS, SplitRatios
from chartmill.plans.bronze import run_bronze
from chartmill.plans.drop_zone import run_bronze_by_header
from chartmill.plans.gold import DEFAULT_SEED, run_gold
from chartmill.plans.silver import run_silver
from chartmill.sources.csv_files import SINGLE_LINE_DIALECT, Dialect
from chartmill.sources.lake import Lake, SplitCheck
from chartmill.sources.schemas import EXPORTS
from chartmill.streaming.bronze import land_all_new_files

log = logging.getLogger(__name__)

StageCounts = dict[str, dict[str, int]]

INGESTION_MODES = {
    "by-position": run_bronze,
    "by-header": run_bronze_by_header,
    "new-files": land_all_new_files,
}


class StageFailedError(RuntimeError):
    """Raised when a stage fails and aborts the run. `completed` holds earlier stages' counts."""

    def __init__(self, stage: str, run_date: dt.date, completed: StageCounts):
        super().__init__(f"the {stage} stage of the run for {run_date} failed")
        self.stage = stage
        self.completed = completed


def run_workflow(
    source: Lake,
    destination: Lake,
    code_list_path: str,
    run_date: dt.date,
    *,
    ratios: SplitRatios = DEFAULT_RATIOS,
    seed: int = DEFAULT_SEED,
    check: SplitCheck | None = None,
    landing: str = "by-position",
    dialect: Dialect = SINGLE_LINE_DIALECT,
    written_at: dt.datetime | None = None,
    resume: bool = True,
) -> StageCounts:
    """Ingest the drop zone, rebuild Silver from full history, publish Gold and return their counts.

    Each stage reads only the previous stage's stored output. Progress is checkpointed in
    `runs/<date>.json`: after a failed or killed attempt, a retry for that date skips completed
    stages unless `resume` is False. A date that already succeeded is rerun from the start.

    `landing` is a key of `INGESTION_MODES`. `by-position` and `by-header` ingest the whole drop
    zone, so it must be emptied between dates; `new-files` ingests each file once. Except in
    `by-position` mode, a table or column that has not been delivered yet is treated as empty.
    `check` determines whether Gold is published.
    """
    by_header = landing != "by-position"

    def ingest_bronze() -> dict[str, int]:
        options = {} if by_header else {"dialect": dialect}
        counts = INGESTION_MODES[landing](
            source, destination, run_date, written_at=written_at, **options
        )
        for table in set(EXPORTS) - counts.keys():
            log.warning("The drop zone has no folder for %s", table)
            destination.files.make_folder(destination.bronze_folder(table))
        return counts

    stages = {
        "bronze": ingest_bronze,
        "silver": lambda: run_silver(
            destination,
            destination,
            code_list_path,
            run_date,
            dialect=dialect,
            allow_absent=by_header,
        ),
        "gold": lambda: run_gold(
            destination,
            destination,
            run_date,
            ratios.train,
            ratios.val,
            seed,
            check=check,
        ),
    }
    status_path = destination.run_path(f"{run_date.isoformat()}.json")
    previous_status = destination.files.read_status(status_path) or {}
    should_resume = resume and previous_status.get("state") in ("running", "failed")
    completed: StageCounts = previous_status["completed"] if should_resume else {}

    def save_status(state: str, **details: str) -> None:
        status = {"state": state, "completed": completed, **details}
        destination.files.write_status(status_path, status)

    for stage, run_stage in stages.items():
        if stage in completed:
            log.info(
                "Keeping the %s output of the earlier attempt for %s", stage, run_date
            )
            continue
        save_status("running", stage=stage)
        try:
            completed[stage] = run_stage()
        except Exception as error:
            log.error("The %s stage failed for %s", stage, run_date)
            # Spark error messages may contain patient data, so save only the exception type.
            save_status("failed", stage=stage, error=type(error).__name__)
            raise StageFailedError(stage, run_date, completed) from error
    save_status("succeeded")
    return completed
