"""Load a warehouse from CSV files, query it, or run any job by name."""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime
from typing import get_args, get_origin, get_type_hints

from pyspark.sql import DataFrame

from tillhouse.catalog import JOBS
from tillhouse.plans.bronze import load_extracts
from tillhouse.plans.daily_load import latest_notice
from tillhouse.plans.full_run import rebuild_from_bronze, run_warehouse
from tillhouse.plans.gold import publish_views, store_star
from tillhouse.plans.landing import land_source_files
from tillhouse.plans.warehouse import Warehouse
from tillhouse.session import build_session
from tillhouse.sources.extracts import list_files
from tillhouse.sources.folders import Folder

VALUE_PARSERS = {
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
    int: int,
    float: float,
    str: str,
}


def _open(arguments: Namespace) -> Warehouse:
    return Warehouse(build_session(), arguments.warehouse, arguments.prefix)


def _output_result(result_df: DataFrame, arguments: Namespace) -> int:
    if arguments.output:
        result_df.write.parquet(arguments.output)
    else:
        result_df.show(arguments.show, truncate=False)
    return 0


def _list(_: Namespace) -> int:
    for name, job in JOBS.items():
        print(f"{name:<31} {inspect.getdoc(job).splitlines()[0]}")
    return 0


def _describe(arguments: Namespace) -> int:
    job = JOBS[arguments.job]
    print(inspect.getdoc(job))
    for name, default in _get_job_defaults(job).items():
        print(
            f"  --set {name}={','.join(map(str, default)) if isinstance(default, tuple) else default}"
        )
    return 0


def _get_job_defaults(job: Callable[..., DataFrame]) -> dict[str, object]:
    """Return the job parameters that ``--set`` can override, with their default values."""
    _, _, *parameters = inspect.signature(job).parameters.values()
    return {
        param.name: param.default for param in parameters if param.name != "warehouse"
    }


def _parse_value(text: str, type_hint: object) -> object:
    """Parse ``text`` as ``type_hint``. Supports optional types and comma-separated sequences."""
    if type_hint in VALUE_PARSERS:
        return VALUE_PARSERS[type_hint](text)
    inner_type = get_args(type_hint)[0]
    if get_origin(type_hint) is Sequence:
        return [_parse_value(part, inner_type) for part in text.split(",") if part]
    return _parse_value(text, inner_type)


def _parse_job_parameters(
    job: Callable[..., DataFrame], assignments: Sequence[str]
) -> dict[str, object]:
    """Parse ``name=value`` strings using the job's type hints."""
    defaults = _get_job_defaults(job)
    values = {}
    for name, _, text in (assignment.partition("=") for assignment in assignments):
        if name not in defaults:
            raise SystemExit(
                f"{job.__name__} has no parameter {name}; it has: {', '.join(defaults) or 'none'}"
            )
        try:
            values[name] = _parse_value(text, get_type_hints(job)[name])
        except ValueError as error:
            raise SystemExit(f"bad value for {name}: {error}") from error
    return values


def _run(arguments: Namespace) -> int:
    job = JOBS[arguments.job]
    parameters = _parse_job_parameters(job, arguments.set)
    if arguments.warehouse:
        if "warehouse" not in inspect.signature(job).parameters:
            raise SystemExit(
                f"{arguments.job} stores no tables; use --output to keep its result"
            )
        parameters["warehouse"] = warehouse = _open(arguments)
        if Folder(warehouse.spark, arguments.data).qualified() == warehouse.root:
            raise SystemExit(
                "--data and --warehouse must differ, or bronze could be loaded into itself"
            )
    return _output_result(job(build_session(), arguments.data, **parameters), arguments)


def _get_source_folder(arguments: Namespace) -> Folder:
    source = Folder(build_session(), arguments.source)
    if not source.exists():
        raise SystemExit(f"there is no folder {arguments.source}")
    return source


def _files(arguments: Namespace) -> int:
    return _output_result(
        list_files(_get_source_folder(arguments)).orderBy("path"), arguments
    )


def _load(arguments: Namespace) -> int:
    warehouse = _open(arguments)
    source = _get_source_folder(arguments)
    notification = None
    if arguments.extracts:
        load_extracts(warehouse, source, quoted_line_breaks=arguments.multiline)
        rebuild_from_bronze(warehouse, strict=arguments.strict)
    else:
        run_warehouse(
            warehouse,
            land_source_files(warehouse, source),
            strict=arguments.strict,
            now=datetime.max,
        )
        notification = latest_notice(warehouse)
    if arguments.store:
        store_star(warehouse, warehouse.read_silver())
    if notification and notification.outcome == "failure":
        print(
            f"{notification.message} in {notification.failed_table}, first at line {notification.first_bad_line}"
        )
        return 1
    print(f"{warehouse.root.uri} is up to date")
    return 0


def _open_existing_warehouse(arguments: Namespace) -> Warehouse:
    warehouse = _open(arguments)
    if not warehouse.root.exists():
        raise SystemExit(f"there is no warehouse at {arguments.warehouse}")
    return warehouse


def _obsolete(arguments: Namespace) -> int:
    for table in _open_existing_warehouse(arguments).open_tables():
        for folder in table.obsolete_folders():
            print(folder.uri)
    return 0


def _sql(arguments: Namespace) -> int:
    warehouse = _open_existing_warehouse(arguments)
    warehouse.open_tables()
    publish_views(warehouse)
    return _output_result(warehouse.spark.sql(arguments.query), arguments)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="tillhouse", description=__doc__)
    parser.add_argument(
        "--verbose", action="store_true", help="log every write to a table"
    )
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, action: Callable[[Namespace], int], summary: str
    ) -> ArgumentParser:
        command_parser = subparsers.add_parser(name, help=summary, description=summary)
        command_parser.set_defaults(action=action)
        return command_parser

    add_command("list", _list, "list the jobs")

    describe = add_command(
        "describe", _describe, "explain what a job returns and show its parameters"
    )
    describe.add_argument("job", choices=JOBS, metavar="JOB")

    files = add_command(
        "files", _files, "list the files that wait in the source folders"
    )

    load = add_command(
        "load",
        _load,
        "load new CSV files, rebuild silver and publish gold; exits with 1 on a bad file",
    )
    load.add_argument(
        "--extracts",
        action="store_true",
        help="the files are full extracts and may use quotes",
    )
    load.add_argument(
        "--multiline",
        action="store_true",
        help="quoted values of the extracts may span lines",
    )
    load.add_argument(
        "--strict",
        action="store_true",
        help="refuse to rebuild silver on an impossible date",
    )
    load.add_argument(
        "--store", action="store_true", help="also store the star as tables"
    )

    sql = add_command("sql", _sql, "query a warehouse's tables and views")
    sql.add_argument("query")

    obsolete = add_command(
        "obsolete",
        _obsolete,
        "list the folders of old table versions, which can be deleted",
    )

    run = add_command("run", _run, "run one job")
    run.add_argument("job", choices=JOBS, metavar="JOB")
    run.add_argument(
        "--data",
        required=True,
        help="a folder of raw Parquet tables, or the root of a warehouse",
    )
    run.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a parameter; lists take commas",
    )

    for subparser in (files, load):
        subparser.add_argument(
            "--source", required=True, help="the folder that holds CRM/ and ERP/"
        )
    for subparser in (load, sql, obsolete, run):
        subparser.add_argument(
            "--warehouse",
            required=subparser is not run,
            help="the root folder of the stored tables",
        )
        subparser.add_argument(
            "--prefix",
            default="",
            help="put before the names of the warehouse's schemas",
        )
    for subparser in (files, sql, run):
        subparser.add_argument(
            "--output", help="write the result to this new Parquet folder"
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="ROWS",
            help="how many rows to print otherwise",
        )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    arguments = _build_parser().parse_args(argv)
    if arguments.verbose:
        logging.basicConfig(format="%(asctime)s %(message)s")
        logging.getLogger("tillhouse").setLevel(logging.INFO)
    return arguments.action(arguments)
