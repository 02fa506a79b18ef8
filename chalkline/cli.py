"""Command-line interface. Exits with 0 on success, 1 on job failure and 2 on a usage error."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from chalkline.catalog import JOBS, JOBS_BY_CATEGORY
from chalkline.functions.sizes import SIZE_BUCKETS
from chalkline.plans.reports import publish
from chalkline.session import build_session
from chalkline.sources.folders import require_absent
from chalkline.sources.scratch import scratch_scope

logger = logging.getLogger(__name__)

_OPTIONS = ["distinct_mean", "zero_bucket", "keep_ties", "basis", "every"]


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        _list_jobs()
        return 0
    options = {name: value for name, value in vars(args).items() if name in _OPTIONS}
    for name in options:
        target = (
            publish.REPORTS[args.name].plan
            if args.command == "report"
            else JOBS[args.name]
        )
        if not _accepts_parameter(target, name):
            parser.error(f"{args.name} has no option --{name.replace('_', '-')}")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    spark = build_session(args.master)
    try:
        with scratch_scope(spark):
            _run_command(spark, args, options)
    except Exception:
        logger.exception("could not finish %s", args.output)
        return 1
    logger.info("finished %s", args.output)
    return 0


def _run_command(spark: SparkSession, args: argparse.Namespace, options: dict) -> None:
    if args.command == "report":
        publish.run_report(spark, args.name, args.input, args.output, **options)
    elif args.command == "reports":
        publish.run_all_reports(
            spark, args.schedule, args.dept_schedule, args.output, args.resume
        )
    elif _accepts_parameter(JOBS[args.name], "output"):
        JOBS[args.name](spark, args.tables, args.output, **options)
    else:
        require_absent(spark, args.output)
        JOBS[args.name](spark, args.tables).write.parquet(args.output)


def _accepts_parameter(func: Callable, param_name: str) -> bool:
    return param_name in inspect.signature(func).parameters


def _list_jobs() -> None:
    for category, jobs in JOBS_BY_CATEGORY.items():
        print(category)
        for name, job in jobs.items():
            print(f"  {name:32}{inspect.getdoc(job).splitlines()[0]}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="chalkline", description="Class schedule analytics."
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="describe every job")

    report_parser = subparsers.add_parser(
        "report", help="write one text report", argument_default=argparse.SUPPRESS
    )
    report_parser.add_argument("name", choices=publish.REPORTS)
    report_parser.add_argument(
        "input", help="a text file or folder, or a Parquet table of lines"
    )
    report_parser.add_argument("output", help="a folder that does not exist yet")
    bool_action = argparse.BooleanOptionalAction
    report_parser.add_argument(
        "--distinct-mean", action=bool_action, help="average over distinct values"
    )
    report_parser.add_argument(
        "--keep-ties", action=bool_action, help="list buckets with equal shares"
    )
    report_parser.add_argument(
        "--zero-bucket", choices=SIZE_BUCKETS, help="where empty classes count"
    )
    report_parser.add_argument(
        "--basis", choices=["enrolled", "capacity"], help="what a full room is"
    )

    reports_parser = subparsers.add_parser(
        "reports", help="write all five text reports"
    )
    reports_parser.add_argument("schedule", help="the nine-field export")
    reports_parser.add_argument("dept_schedule", help="the eleven-field export")
    reports_parser.add_argument("output", help="a folder that does not exist yet")
    reports_parser.add_argument(
        "--resume", action="store_true", help="finish a run that was stopped"
    )

    run_parser = subparsers.add_parser(
        "run",
        help="run any job over a folder of tables",
        argument_default=argparse.SUPPRESS,
    )
    run_parser.add_argument(
        "name", choices=JOBS, metavar="job", help="one of the jobs that `list` shows"
    )
    run_parser.add_argument(
        "tables", help="the folder that holds the <table>.parquet inputs"
    )
    run_parser.add_argument(
        "output", help="a new folder, or the one that a stored table or stream keeps"
    )
    run_parser.add_argument(
        "--every", metavar="INTERVAL", help="keep a stream running, e.g. '1 minute'"
    )
    return parser
