"""Command-line interface: one subcommand per job, plus `query` for reports, analyses and models."""

from __future__ import annotations

import argparse
import datetime as dt
import importlib
import inspect
import json
import logging
import pkgutil
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from chartmill.functions.splits import DEFAULT_RATIOS, SplitRatios
from chartmill.plans.bronze import run_bronze
from chartmill.plans.drop_zone import run_bronze_by_header
from chartmill.plans.erasure import erase_patients
from chartmill.plans.gold import DEFAULT_SEED, has_all_splits, run_gold
from chartmill.plans.incremental import refresh_from_bronze
from chartmill.plans.silver import run_silver
from chartmill.plans.workflow import INGESTION_MODES, StageFailedError, run_workflow
from chartmill.session import get_session
from chartmill.sources.catalog import LayerCatalog
from chartmill.sources.csv_files import DIALECTS, read_csv
from chartmill.sources.lake import Lake, RefusedVersionError, UnfinishedOutputError
from chartmill.streaming.bronze import land_all_new_files
from chartmill.streaming.live import STREAMING_JOBS, run_streaming_job

log = logging.getLogger(__name__)

QUERY_PACKAGES = ("plans", "reports", "analytics", "models")

# Parsers for `--set` values, keyed by the query parameter's type annotation.
PARAMETER_TYPES = {
    "int": int,
    "float": float,
    "str | None": str,
    "dt.date": dt.date.fromisoformat,
    "SplitRatios": lambda text: SplitRatios(*map(float, text.split(",", 1))),
}

OPTIONS = {
    "--lake": {"required": True, "help": "root folder of the layers"},
    "--source": {"help": "root folder to read from, if it is not the lake"},
    "--date": {
        "type": dt.date.fromisoformat,
        "required": True,
        "help": "the date to write",
    },
    "--batch-date": {"type": dt.date.fromisoformat, "help": "default: today in UTC"},
    "--since": {
        "type": dt.date.fromisoformat,
        "required": True,
        "help": "the stored version",
    },
    "--code-list": {
        "help": "CSV of valid codes; default: <lake>/code-lists/diagnosis_codes.csv"
    },
    "--csv": {
        "choices": DIALECTS,
        "default": "lines",
        "help": "whether records may span lines",
    },
    "--by-header": {
        "action": "store_true",
        "help": "match each file's columns by name",
    },
    "--landing": {
        "choices": INGESTION_MODES,
        "default": "by-position",
        "help": "how Bronze reads files",
    },
    "--require-splits": {
        "action": "store_true",
        "help": "refuse a version with an empty split",
    },
    "--patients": {
        "required": True,
        "help": "CSV with the patients to erase in a column `id`",
    },
    "--train-ratio": {"type": float, "default": DEFAULT_RATIOS.train},
    "--val-ratio": {"type": float, "default": DEFAULT_RATIOS.val},
    "--seed": {
        "type": int,
        "default": DEFAULT_SEED,
        "help": "only logged with the run",
    },
    "--one-per-encounter": {
        "action": "store_true",
        "help": "merge repeated charts and notes",
    },
    "--from-start": {
        "action": "store_true",
        "help": "do not resume an unfinished attempt",
    },
    "--stage": {"default": "dev", "help": "the last part of the database names"},
    "--interval": {"help": 'keep running, with a portion every "1 minute" or so'},
    "--data": {"required": True, "help": "a lake, or a folder of Parquet tables"},
    "--output": {
        "help": "a new folder for the result as Parquet; default: show the first rows"
    },
    "--set": {
        "action": "append",
        "default": [],
        "metavar": "NAME=VALUE",
        "help": "a parameter of the query, such as earlier=2024-07-01; may be repeated",
    },
    "job": {"choices": STREAMING_JOBS},
    "name": {"help": "a name from `list`"},
}


def _is_query(candidate: object) -> bool:
    if not inspect.isfunction(candidate):
        return False
    signature = inspect.signature(candidate)
    required = [p.name for p in signature.parameters.values() if p.default is p.empty]
    return (
        required == ["spark", "data_dir"] and signature.return_annotation == "DataFrame"
    )


def find_queries() -> dict[str, Callable[..., DataFrame]]:
    """Discover the library's `(spark, data_dir) -> DataFrame` query functions, keyed by name."""
    queries = {}
    for package in (
        importlib.import_module(f"chartmill.{name}") for name in QUERY_PACKAGES
    ):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            queries.update(
                inspect.getmembers(importlib.import_module(module.name), _is_query)
            )
    return dict(sorted(queries.items()))


def _parse_query_parameters(
    query: Callable[..., DataFrame], assignments: Sequence[str]
) -> dict[str, object]:
    _spark, _data_dir, *optional = inspect.signature(query).parameters.values()
    parsers = {
        parameter.name: PARAMETER_TYPES[parameter.annotation] for parameter in optional
    }
    values = {}
    for assignment in assignments:
        name, _, raw_value = assignment.partition("=")
        if name not in parsers:
            raise ValueError(
                f"{query.__name__} has no parameter {name!r}, only {list(parsers)}"
            )
        values[name] = parsers[name](raw_value)
    return values


def _get_lake(args: argparse.Namespace) -> Lake:
    return Lake(get_session(), args.lake)


def _get_source_lake(args: argparse.Namespace) -> Lake:
    return Lake(get_session(), args.source or args.lake)


def _get_code_list_path(args: argparse.Namespace) -> str:
    return args.code_list or _get_lake(args).code_list_path()


def _workflow(args: argparse.Namespace) -> object:
    """Run Bronze, Silver and Gold for one date, resuming any incomplete run."""
    ratios = SplitRatios(args.train_ratio, args.val_ratio)
    return run_workflow(
        _get_source_lake(args),
        _get_lake(args),
        _get_code_list_path(args),
        args.date,
        ratios=ratios,
        seed=args.seed,
        check=has_all_splits if args.require_splits else None,
        landing=args.landing,
        dialect=DIALECTS[args.csv],
        resume=not args.from_start,
    )


def _bronze(args: argparse.Namespace) -> object:
    """Ingest all drop zone files into Bronze as the batch for one date."""
    if args.by_header:
        return run_bronze_by_header(
            _get_source_lake(args), _get_lake(args), args.batch_date
        )
    return run_bronze(
        _get_source_lake(args),
        _get_lake(args),
        args.batch_date,
        dialect=DIALECTS[args.csv],
    )


def _land_new(args: argparse.Namespace) -> object:
    """Ingest only the files that previous runs have not processed."""
    return land_all_new_files(_get_source_lake(args), _get_lake(args), args.batch_date)


def _silver(args: argparse.Namespace) -> object:
    """Rebuild the Silver snapshot for one date from all Bronze data."""
    dialect = DIALECTS[args.csv]
    return run_silver(
        _get_source_lake(args),
        _get_lake(args),
        _get_code_list_path(args),
        args.date,
        dialect=dialect,
    )


def _gold(args: argparse.Namespace) -> object:
    """Publish the Gold version for one date from that date's Silver snapshot."""
    settings = (args.date, args.train_ratio, args.val_ratio, args.seed)
    check = has_all_splits if args.require_splits else None
    return run_gold(
        _get_source_lake(args),
        _get_lake(args),
        *settings,
        one_per_encounter=args.one_per_encounter,
        check=check,
    )


def _refresh(args: argparse.Namespace) -> object:
    """Publish a version incrementally from an existing version and new Bronze rows."""
    ratios = SplitRatios(args.train_ratio, args.val_ratio)
    return refresh_from_bronze(_get_lake(args), args.since, args.date, ratios)


def _erase(args: argparse.Namespace) -> object:
    """Permanently delete the listed patients and their encounters from Bronze, Silver and Gold."""
    return erase_patients(
        _get_lake(args), read_csv(get_session(), args.patients).select("id")
    )


def _catalog(args: argparse.Namespace) -> object:
    """Register the stored layers and their new partitions in the session's catalog."""
    if get_session().conf.get("spark.sql.catalogImplementation") == "in-memory":
        log.warning("This session has no metastore, so the tables will not outlast it")
    return LayerCatalog(_get_lake(args), args.stage).refresh()


def _stream(args: argparse.Namespace) -> object:
    """Run a streaming job that updates a live table from unprocessed Bronze files."""
    return run_streaming_job(_get_lake(args), args.job, args.interval)


def _query(args: argparse.Namespace) -> None:
    """Run a report, analysis or model."""
    queries = find_queries()
    if args.name not in queries:
        raise ValueError(f"there is no query {args.name!r}; `list` shows all")
    parameters = _parse_query_parameters(queries[args.name], args.set)
    result = queries[args.name](get_session(), args.data, **parameters)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()


def _list(args: argparse.Namespace) -> None:
    """List the query names accepted by `query`."""
    for name, query in find_queries().items():
        print(f"{name:32}{inspect.getdoc(query).splitlines()[0]}")


_RATIO_OPTIONS = "--train-ratio --val-ratio"

COMMANDS = {
    "workflow": (
        _workflow,
        f"--lake --date --source --code-list --landing --csv {_RATIO_OPTIONS} --seed --require-splits"
        " --from-start",
    ),
    "bronze": (_bronze, "--lake --batch-date --source --csv --by-header"),
    "land-new": (_land_new, "--lake --batch-date --source"),
    "silver": (_silver, "--lake --date --source --code-list --csv"),
    "gold": (
        _gold,
        f"--lake --date --source {_RATIO_OPTIONS} --seed --one-per-encounter --require-splits",
    ),
    "refresh": (_refresh, f"--lake --date --since {_RATIO_OPTIONS}"),
    "erase": (_erase, "--lake --patients"),
    "catalog": (_catalog, "--lake --stage"),
    "stream": (_stream, "job --lake --interval"),
    "query": (_query, "name --data --output --set"),
    "list": (_list, ""),
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="chartmill", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, options) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in options.split():
            subparser.add_argument(option, **OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command, print its counts as JSON and return the exit status."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("chartmill").setLevel(logging.INFO)
    try:
        result = args.run(args)
    except StageFailedError as stage_error:
        log.error("%s: %s", stage_error, stage_error.__cause__)
        return 1
    except (
        AnalysisException,
        RefusedVersionError,
        UnfinishedOutputError,
        ValueError,
    ) as error:
        log.error("%s", error)
        return 1
    if result is not None:
        print(json.dumps(result))
    return 0
