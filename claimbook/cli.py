"""The command line: run a job, publish a folder of files, or query the published tables."""

import argparse
import inspect
import json
import sys
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimbook.jobs import discover_jobs
from claimbook.operators import rankings, serving
from claimbook.operators.claims import BRAZILIAN_RULES, DEFAULT_RULES, ClaimRules
from claimbook.plans.folder_run import publish_folder
from claimbook.session import build_session
from claimbook.sources.catalog import Warehouse
from claimbook.sources.published import INSURERS, STATISTICS, TableSpec
from claimbook.streaming import Pace
from claimbook.workspace import Workspace

# Job parameters that are deserialized from a JSON object.
_STRUCTURED_PARAMETER_TYPES = {"pace": Pace, "rules": ClaimRules}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return the process exit code."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    try:
        return options.handler(options) or 0
    except ValueError as error:
        parser.exit(2, f"{parser.prog}: {error}\n")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="claimbook", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, handler, *positionals: str) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(handler=handler)
        for positional in positionals:
            subparser.add_argument(positional)
        return subparser

    add_command("jobs", _list_jobs)

    run = add_command("run", _run_job, "job", "data_dir", "output_dir")
    run.add_argument(
        "--set",
        action="append",
        default=[],
        type=_parse_parameter,
        metavar="NAME=VALUE",
        help="a parameter of the job; the value is JSON or plain text",
    )

    publish = add_command(
        "publish-folder", _publish_folder, "raw_dir", "registry_file", "output_dir"
    )
    publish.add_argument(
        "--zipped", action="store_true", help="read the folder's ZIP files"
    )
    publish.add_argument(
        "--brazilian-formats",
        action="store_true",
        help="day-first dates and 1.234,56 amounts",
    )

    search = add_command("search", _search_insurers, "output_dir")
    search.add_argument("term", nargs="?")
    search.add_argument("--page", type=int, default=serving.FIRST_PAGE)
    search.add_argument("--limit", type=int, default=serving.DEFAULT_PAGE_SIZE)

    ranking = add_command("ranking", _print_ranking, "output_dir")
    ranking.add_argument("name", choices=rankings.RANKINGS)

    lookup = add_command("lookup", _lookup_insurer, "output_dir", "cnpj")
    summary = add_command("summary", _print_summary, "output_dir")
    for query_parser in (search, ranking, lookup, summary):
        query_parser.add_argument(
            "--portal", type=int, help="one portal of a run for many"
        )
    return parser


def _parse_parameter(text: str) -> tuple[str, object]:
    name, _, value = text.partition("=")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def _list_jobs(options: argparse.Namespace) -> None:
    """List the jobs."""
    for name, job in sorted(discover_jobs().items()):
        print(f"{name:32}{inspect.getdoc(job).splitlines()[0]}")


def _run_job(options: argparse.Namespace) -> None:
    """Run a job. If it does not write its own output, save its result to output_dir/result."""
    job = discover_jobs().get(options.job)
    if job is None:
        raise ValueError(f"there is no job {options.job}; the command jobs lists them")
    params = dict(options.set)
    accepted_params = list(inspect.signature(job).parameters)[2:]
    if unknown_params := sorted(params.keys() - set(accepted_params)):
        raise ValueError(f"{options.job} has no parameter {', '.join(unknown_params)}")
    for name in params.keys() & _STRUCTURED_PARAMETER_TYPES:
        params[name] = _STRUCTURED_PARAMETER_TYPES[name](**params[name])

    spark = build_session(f"claimbook {options.job}")
    if "output_dir" in accepted_params:
        result_df = job(
            spark, options.data_dir, **{"output_dir": options.output_dir, **params}
        )
    else:
        df = job(spark, options.data_dir, **params)
        result_df = Workspace.open(spark, options.output_dir).save("result", df)
    result_df.show(truncate=40)


def _publish_folder(options: argparse.Namespace) -> None:
    """Publish both tables from a folder of ledger files and a registry file."""
    warehouse = publish_folder(
        build_session(),
        options.raw_dir,
        options.registry_file,
        options.output_dir,
        rules=BRAZILIAN_RULES if options.brazilian_formats else DEFAULT_RULES,
        zipped=options.zipped,
    )
    for spec in (INSURERS, STATISTICS):
        print(f"{spec.name}: {warehouse.read(spec).count()} rows")


def _search_insurers(options: argparse.Namespace) -> None:
    """Print one page of the published insurers whose name or tax ID contains a term."""
    insurers_df = _read_published_table(options, INSURERS)
    print(
        _collect_single_row_json(
            serving.search_page(insurers_df, options.term, options.page, options.limit)
        )
    )


def _lookup_insurer(options: argparse.Namespace) -> int:
    """Print the published insurer with a tax ID."""
    insurer_json = _collect_single_row_json(
        serving.find_by_cnpj(_read_published_table(options, INSURERS), options.cnpj)
    )
    if insurer_json is None:
        print(f"no insurer has the tax ID {options.cnpj}", file=sys.stderr)
        return 1
    print(insurer_json)
    return 0


def _print_summary(options: argparse.Namespace) -> None:
    """Print the total, the mean and the largest insurers of the published statistics."""
    print(
        _collect_single_row_json(
            rankings.build_dashboard_summary(_read_published_table(options, STATISTICS))
        )
    )


def _print_ranking(options: argparse.Namespace) -> None:
    """Print a ranking of the published statistics, one JSON line per place."""
    ranked_df = rankings.RANKINGS[options.name](
        _read_published_table(options, STATISTICS)
    ).orderBy("place")
    for (line,) in ranked_df.select(_row_as_json()).toLocalIterator():
        print(line)


def _read_published_table(options: argparse.Namespace, spec: TableSpec) -> DataFrame:
    warehouse = Warehouse.open(Workspace.open(build_session(), options.output_dir))
    return warehouse.published(spec, options.portal)


def _row_as_json() -> Column:
    return F.to_json(F.struct("*"), {"ignoreNullFields": "false"})


def _collect_single_row_json(df: DataFrame) -> str | None:
    """Collect a single-row DataFrame as JSON, or return None if it is empty."""
    row = df.select(_row_as_json()).first()
    return row and row[0]
