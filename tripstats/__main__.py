"""Run one job from the command line: ``python -m tripstats JOB INPUT_FOLDER``."""

import argparse
import inspect
import json
from collections.abc import Callable, Mapping, Sequence
from datetime import date

from tripstats.catalog import JOBS
from tripstats.session import build_session
from tripstats.sources.tables import validate_tables, list_input_tables
from tripstats.storage.workspace import Scratch


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] = JOBS
) -> None:
    """Parse the command-line arguments, run the selected job, and print or write its result."""
    parser = _build_parser(jobs)
    args = parser.parse_args(argv)
    job = jobs[args.job]
    try:
        parameters = _parse_job_parameters(job, args.set, args.store)
    except ValueError as error:
        parser.error(str(error))

    spark = build_session(args.master)
    validate_tables(spark, args.input, list_input_tables(spark, args.input))
    with Scratch():
        result_df = job(spark, args.input, **parameters)
        if args.where:
            result_df = result_df.filter(args.where)
        if args.order_by:
            result_df = result_df.orderBy(*args.order_by)
        if args.output:
            result_df.write.format(args.format).option("header", True).save(args.output)
        else:
            result_df.show(args.rows, truncate=False)


def _build_parser(jobs: Mapping[str, Callable]) -> argparse.ArgumentParser:
    job_summaries = "\n".join(
        f"  {name}\n      {inspect.getdoc(job).splitlines()[0]}"
        for name, job in jobs.items()
    )
    parser = argparse.ArgumentParser(
        prog="tripstats",
        description="Run one Spark job on a folder of input tables.",
        epilog=f"jobs:\n{job_summaries}".replace("``", ""),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=jobs, metavar="job", help="one of the jobs below"
    )
    parser.add_argument("input", help="the folder that holds the input tables")
    parser.add_argument(
        "--store", help="the folder in which the job keeps its tables between runs"
    )
    parser.add_argument(
        "--where",
        metavar="CONDITION",
        help="keep only the result rows that meet this SQL condition",
    )
    parser.add_argument(
        "--order-by",
        nargs="+",
        metavar="COLUMN",
        help="sort the result by these columns",
    )
    parser.add_argument(
        "--output",
        help="a new folder for the result; without it, the first rows are printed",
    )
    parser.add_argument(
        "--format",
        choices=("parquet", "csv", "json"),
        default="parquet",
        help="the output's format",
    )
    parser.add_argument("--rows", type=int, default=20, help="how many rows to print")
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a parameter of the job, as JSON or an ISO date",
    )
    return parser


def _parse_job_parameters(
    job: Callable, assignments: Sequence[str], store_dir: str | None
) -> dict[str, object]:
    defaults = {
        name: parameter.default
        for name, parameter in list(inspect.signature(job).parameters.items())[2:]
    }
    raw_values = dict(assignment.partition("=")[::2] for assignment in assignments)
    if store_dir:
        raw_values["store_dir"] = json.dumps(store_dir)
    parameters = {}
    for name, text in raw_values.items():
        if name not in defaults:
            raise ValueError(
                f"{job.__name__} has no parameter {name}; it has: {', '.join(defaults) or 'none'}"
            )
        try:
            parameters[name] = (
                date.fromisoformat(text)
                if isinstance(defaults[name], date)
                else json.loads(text)
            )
        except ValueError as error:
            raise ValueError(f"can't read {text!r} as a value of {name}") from error
    return parameters


if __name__ == "__main__":
    main()
