"""The command line: import inputs, run jobs, streams and queries, and show what was stored."""

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Sequence
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtide.catalog import find_all
from gridtide.errors import (
    ConcurrentWriteError,
    ConfigError,
    DataQualityError,
    NoModelError,
)
from gridtide.forecasting.registry import ModelRegistry
from gridtide.jobs.csv_import import CSV_READERS, import_csv
from gridtide.operators.run_records import current_runs, flatten_runs
from gridtide.sources.locations import Location
from gridtide.sources.snapshots import FILE_FORMATS, write_snapshot
from gridtide.sources.stored import StoredTable

_EXPECTED_ERRORS = (
    AnalysisException,
    ConcurrentWriteError,
    ConfigError,
    DataQualityError,
    FileNotFoundError,
    NoModelError,
)


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return the exit status."""
    arguments = _parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("gridtide").setLevel(logging.INFO)
    try:
        arguments.command(arguments)
    except _EXPECTED_ERRORS as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    return 0


def _parser() -> argparse.ArgumentParser:
    result = argparse.ArgumentParser(add_help=False)
    result.add_argument(
        "--save", metavar="FOLDER", help="write all result rows to a new folder"
    )
    result.add_argument(
        "--format", choices=FILE_FORMATS, default="parquet", help="for --save"
    )
    result.add_argument(
        "--rows", type=int, default=20, help="how many result rows to print"
    )

    inputs = argparse.ArgumentParser(add_help=False)
    inputs.add_argument(
        "--tables", metavar="FOLDER", required=True, help="the input tables"
    )
    inputs.add_argument(
        "--set",
        metavar="NAME=VALUE",
        action="append",
        default=[],
        help="a further argument",
    )

    parser = argparse.ArgumentParser("gridtide", description=__doc__)
    commands = parser.add_subparsers(required=True)
    commands.add_parser("list", help="list jobs, streams and queries").set_defaults(
        command=_list
    )

    land = commands.add_parser(
        "import", parents=[inputs, result], help="make a table from CSV"
    )
    land.add_argument("table", choices=CSV_READERS)
    land.add_argument("source", help="a CSV file or a folder of them")
    land.set_defaults(command=_import)

    run = commands.add_parser(
        "run", parents=[inputs, result], help="run a job, stream or query"
    )
    run.add_argument("name")
    run.add_argument(
        "--output", metavar="FOLDER", help="stored tables, runs and the registry"
    )
    run.add_argument("--config", metavar="FILE", help="settings in YAML or JSON")
    run.set_defaults(command=_run)

    show = commands.add_parser(
        "show", parents=[result], help="print or export a stored table"
    )
    show.add_argument("folder")
    show.set_defaults(command=_show)

    compact = commands.add_parser(
        "compact", help="rewrite a stored table for faster reading"
    )
    compact.add_argument("folder")
    compact.set_defaults(command=_compact)

    models = commands.add_parser(
        "models", parents=[result], help="print the logged training runs"
    )
    models.add_argument("output", help="the output folder of the training jobs")
    models.set_defaults(command=_models)
    return parser


def _list(_: argparse.Namespace) -> None:
    for name, function in find_all().items():
        print(f"{name:32}{inspect.getdoc(function).splitlines()[0]}")


def _import(arguments: argparse.Namespace) -> None:
    options = dict(_option(text) for text in arguments.set)
    rows = import_csv(
        _session(), arguments.source, arguments.tables, arguments.table, **options
    )
    _present(rows, arguments)


def _run(arguments: argparse.Namespace) -> None:
    function = find_all().get(arguments.name)
    if function is None:
        raise ConfigError(f"There is no {arguments.name!r}; see the command 'list'")
    parameters = dict(list(inspect.signature(function).parameters.items())[2:])
    options = dict(_option(text) for text in arguments.set)
    for name, value in (
        ("output_dir", arguments.output),
        ("settings", arguments.config),
    ):
        if value is not None:
            options[name] = value
    if unknown := [name for name in options if name not in parameters]:
        raise ConfigError(f"{arguments.name} takes {list(parameters)}, not {unknown}")
    if "settings" in parameters:
        # A scheduler sees only the exit status, so a run that stores nothing has to fail.
        settings = parameters["settings"].default.with_config(
            {"runs": {"fail_on_refusal": True}}
        )
        file = options.get("settings")
        options["settings"] = settings.with_file(file) if file else settings
    _present(function(_session(), arguments.tables, **options), arguments)


def _show(arguments: argparse.Namespace) -> None:
    _present(StoredTable.open(Location(_session(), arguments.folder)).read(), arguments)


def _compact(arguments: argparse.Namespace) -> None:
    compacted = StoredTable.open(Location(_session(), arguments.folder)).compact()
    print(f"{compacted.n_rows} rows in {compacted.folder.path}")


def _models(arguments: argparse.Namespace) -> None:
    records = ModelRegistry(Location(_session(), arguments.output)).records()
    _present(flatten_runs(current_runs(records)).orderBy(F.desc("run_id")), arguments)


def _option(text: str) -> tuple[str, Any]:
    name, _, value = text.partition("=")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def _session() -> SparkSession:
    return SparkSession.builder.appName("gridtide").getOrCreate()


def _present(rows: DataFrame, arguments: argparse.Namespace) -> None:
    if arguments.save:
        folder = Location(rows.sparkSession, arguments.save)
        rows = write_snapshot(rows, folder, file_format=arguments.format).rows
    if arguments.rows:
        rows.show(arguments.rows, truncate=False)
