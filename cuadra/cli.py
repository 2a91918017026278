"""Command-line interface for listing jobs, running a job and describing warehouse tables."""

import argparse
import inspect
import logging
from collections.abc import Sequence

from cuadra.jobs import JOB_PACKAGES, Job, find_jobs
from cuadra.parameters import ParameterError, parse_parameters
from cuadra.reports.pack import get_report_headers
from cuadra.session import build_session
from cuadra.sources.delimited import write_delimited
from cuadra.sources.warehouse import Warehouse


def main(
    argv: Sequence[str] | None = None, packages: Sequence[str] = JOB_PACKAGES
) -> None:
    """Run the command in `argv` using the jobs in `packages`. Exits on invalid arguments before starting Spark."""
    parser = _build_parser()
    arguments = parser.parse_args(argv, argparse.Namespace(packages=packages))
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("cuadra").setLevel(logging.INFO)
    try:
        arguments.command(arguments)
    except ParameterError as error:
        parser.error(str(error))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="cuadra", description="Business reports and data-integrity jobs on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="{list,run,tables}")

    subparsers.add_parser(
        "list", help="list the jobs and their parameters"
    ).set_defaults(command=_list_jobs)

    run_parser = subparsers.add_parser("run", help="run a job on a folder of extracts")
    run_parser.add_argument("job")
    run_parser.add_argument(
        "data_dir", help="the folder that holds <table>.parquet for each extract"
    )
    run_parser.add_argument(
        "values", nargs="*", metavar="NAME=VALUE", help="parameters of the job"
    )
    run_parser.add_argument(
        "--output", help="write the result to this new folder instead of showing it"
    )
    run_parser.add_argument(
        "--format", choices=("parquet", "text"), default="parquet", help="of the output"
    )
    run_parser.add_argument(
        "--rows", type=int, default=20, help="how many rows to show (default: 20)"
    )
    run_parser.set_defaults(command=_run_job)

    tables_parser = subparsers.add_parser(
        "tables", help="describe the tables of a warehouse"
    )
    tables_parser.add_argument("warehouse_dir")
    tables_parser.set_defaults(command=_describe_tables)
    return parser


def _list_jobs(arguments: argparse.Namespace) -> None:
    for package in arguments.packages:
        print(package)
        for name, job in find_jobs([package]).items():
            print(f"  {name} {_format_usage(job)}".rstrip())
            print(f"      {inspect.getdoc(job).splitlines()[0]}")


def _format_usage(job: Job) -> str:
    _spark, _data_dir, *parameters = inspect.signature(job).parameters.values()
    labels = (
        f"{param.name}={'...' if param.default in (None, param.empty) else param.default}"
        for param in parameters
    )
    return " ".join(
        label if param.default is param.empty else f"[{label}]"
        for param, label in zip(parameters, labels)
    )


def _run_job(arguments: argparse.Namespace) -> None:
    job = find_jobs(arguments.packages).get(arguments.job)
    if job is None:
        raise ParameterError(f"there is no job {arguments.job!r}; see 'cuadra list'")
    raw_values = {
        name: value
        for name, _, value in (pair.partition("=") for pair in arguments.values)
    }
    parameters = parse_parameters(
        job, raw_values, {"spark": None, "data_dir": arguments.data_dir}
    )
    result = job(**parameters | {"spark": build_session()})
    if arguments.output and arguments.format == "text":
        write_delimited(result, arguments.output, get_report_headers(job))
    elif arguments.output:
        result.write.parquet(arguments.output)
    else:
        result.show(arguments.rows, truncate=False)


def _describe_tables(arguments: argparse.Namespace) -> None:
    warehouse = Warehouse(build_session(), arguments.warehouse_dir)
    for spec in map(warehouse.spec, warehouse.tables()):
        print(f"{spec.name}: {warehouse.read(spec.name).count()} rows")
        print(f"  columns: {', '.join(field.simpleString() for field in spec.fields)}")
        print(f"  rules: {', '.join(rule.name for rule in spec.rules) or 'none'}")
        for folder in warehouse.superseded_folders(spec.name):
            print(f"  no longer used: {folder}")
