"""Command-line interface. Runs one Spark application per call and reports input errors concisely."""

import argparse
import inspect
import json
import sys
from collections.abc import Sequence
from contextlib import nullcontext

from pyspark.sql import SparkSession

from rollbook import streaming
from rollbook.functions.codes import ID_DIGITS_SETTING, ID_PREFIX_SETTING
from rollbook.plans import (
    cleaning,
    estimates,
    ingest,
    lookups,
    matching,
    merges,
    quality,
    reports,
)
from rollbook.plans.cleaning.jobs import run_cleaning
from rollbook.plans.cleaning.rules import CLEANERS, RosterCleaner
from rollbook.plans.ingest.load import STATUS_LOADED, InboxLoader
from rollbook.schemas import SOURCES, InputError
from rollbook.session import build_session, fallback_settings
from rollbook.sources.content_index import ContentIndex
from rollbook.sources.csv_files import export_csv
from rollbook.sources.filesystem import is_within_folder
from rollbook.sources.inbox import list_files
from rollbook.sources.run_log import STATUS_SKIPPED, summarise_error
from rollbook.sources.tables import write_source, write_table

OK, BAD_INPUT, FAILED = 0, 1, 3

_PACKAGES = (
    cleaning,
    ingest,
    reports,
    quality,
    merges,
    matching,
    estimates,
    lookups,
    streaming,
)
JOBS = {
    name: getattr(package, name) for package in _PACKAGES for name in package.__all__
}


def _run_clean_command(spark: SparkSession, args: argparse.Namespace) -> int:
    roster_cleaner = RosterCleaner(tag_centres=args.tag_centres, keep=args.keep)
    cleaner = CLEANERS.get(args.file_type)
    if roster_cleaner != RosterCleaner():
        if cleaner and cleaner.source is not roster_cleaner.source:
            raise InputError(f"Roster options don't apply to {args.file_type}.")
        cleaner = roster_cleaner
    if args.tables and is_within_folder(spark, args.input, args.tables):
        raise InputError(
            "Cleaned tables cannot go into the folder that holds the input."
        )
    options = {"any_date_layout": args.any_date_layout, "skip_repeats": args.once}
    result = run_cleaning(spark, args.input, args.output_dir, cleaner, **options)
    if args.tables and result.rows is not None:
        write_source(result.rows, args.tables, SOURCES[result.log["file_type"]])
    print(json.dumps(result.log, indent=2))
    return OK


def _run_load_command(spark: SparkSession, args: argparse.Namespace) -> int:
    inbox = list_files(spark, args.inputs, force_rerun=args.force)
    options = {"any_date_layout": args.any_date_layout, "hand_on": args.csv}
    loader = InboxLoader(spark, args.output_dir, **options)
    results_df = loader.load(inbox, args.file_type)
    if args.tables:
        loader.write_tables(args.tables)
    status_counts = dict(results_df.groupBy("status").count().collect())
    print(json.dumps(status_counts, sort_keys=True))
    return OK if status_counts.keys() <= {STATUS_LOADED, STATUS_SKIPPED} else BAD_INPUT


def _forget(spark: SparkSession, args: argparse.Namespace) -> int:
    ContentIndex(spark, args.output_dir).forget(args.digests)
    return OK


def _run(spark: SparkSession, args: argparse.Namespace) -> int:
    job = JOBS[args.job]
    takes_output_dir = "output_dir" in inspect.signature(job).parameters
    result_df = (
        job(spark, args.data_dir, args.output_dir)
        if takes_output_dir
        else job(spark, args.data_dir)
    )
    write_fn = export_csv if args.format == "csv" else write_table
    write_fn(result_df, f"{args.output_dir}/results", args.job)
    return OK


def _format_job_list() -> str:
    summaries = (
        f"  {name}: {inspect.getdoc(job).splitlines()[0]}" for name, job in JOBS.items()
    )
    return "jobs:\n" + "\n".join(summaries)


def _build_parser() -> argparse.ArgumentParser:
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--output-dir", required=True, help="the folder for results and run logs"
    )
    common_parser.add_argument("--id-prefix", help="how valid fellow ids begin")
    common_parser.add_argument("--id-digits", type=int, help="how many digits follow")
    common_parser.add_argument(
        "--traceback", action="store_true", help="show the details of a failure"
    )
    parser = argparse.ArgumentParser(prog="rollbook")
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler, summary: str, **options
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=[common_parser], help=summary, **options
        )
        subparser.set_defaults(handler=handler)
        return subparser

    clean_parser = add_command(
        "clean", _run_clean_command, "clean one table and print its run log"
    )
    clean_parser.add_argument(
        "input", help="a file or folder that ends in .csv, .xlsx or .parquet"
    )
    clean_parser.add_argument(
        "--file-type", choices=SOURCES, help="by default the columns decide"
    )
    clean_parser.add_argument(
        "--keep",
        choices=["first", "earliest"],
        default="first",
        help="which of a fellow's rows",
    )
    clean_parser.add_argument(
        "--tag-centres", action="store_true", help="tag a roster's missing centres"
    )
    clean_parser.add_argument(
        "--once", action="store_true", help="skip a content that was cleaned before"
    )

    load_parser = add_command(
        "load", _run_load_command, "load delivered files of any type, each content once"
    )
    load_parser.add_argument(
        "inputs", nargs="+", help="files, folders or glob patterns"
    )
    load_parser.add_argument(
        "--file-type", choices=SOURCES, help="by default each header decides"
    )
    load_parser.add_argument(
        "--force", action="store_true", help="also load contents seen before"
    )
    load_parser.add_argument(
        "--csv", action="store_true", help="also write each content as cleaned CSV"
    )

    for command_parser in (clean_parser, load_parser):
        command_parser.add_argument(
            "--tables", help="also store the cleaned rows here, for the reports"
        )
        command_parser.add_argument(
            "--any-date-layout",
            action="store_true",
            help="also read dates such as 31/01/2024",
        )

    forget_parser = add_command("forget", _forget, "let contents be loaded again")
    forget_parser.add_argument(
        "digests", nargs="+", help="their MD5 digests, as the run logs give them"
    )

    run_parser = add_command(
        "run",
        _run,
        "run a job or report on a folder of tables",
        epilog=_format_job_list(),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    run_parser.add_argument("job", choices=JOBS, metavar="job")
    run_parser.add_argument("data_dir", help="the folder that holds the tables")
    run_parser.add_argument("--format", choices=["csv", "parquet"], default="csv")
    return parser


def _get_id_settings(args: argparse.Namespace) -> dict[str, str]:
    options = {ID_PREFIX_SETTING: args.id_prefix, ID_DIGITS_SETTING: args.id_digits}
    return {key: str(value) for key, value in options.items() if value is not None}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command and return its exit code: 1 for invalid input, 3 for any other failure."""
    args = _build_parser().parse_args(argv)
    try:
        with nullcontext(spark) if spark else build_session() as session:
            with fallback_settings(session, _get_id_settings(args)):
                return args.handler(session, args)
    except Exception as exc:
        if args.traceback:
            raise
        print(f"ERROR: {summarise_error(exc)}", file=sys.stderr)
        return BAD_INPUT if isinstance(exc, InputError) else FAILED
