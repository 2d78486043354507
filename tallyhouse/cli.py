"""The command line. Exit status 0 means done, 1 that a check failed, and 2 that the input was rejected."""

import argparse
import logging
from collections.abc import Sequence
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from tallyhouse.detail.rfm import SEGMENTS
from tallyhouse.plans import entry_points
from tallyhouse.plans.outcome import RunResult
from tallyhouse.queries.index import all_queries
from tallyhouse.session import build_session
from tallyhouse.sinks.publication import Publication
from tallyhouse.views import View

log = logging.getLogger("tallyhouse")

DONE, CHECK_FAILED, REJECTED = 0, 1, 2

# Maps each subcommand to its entry point and optional filter dimension.
_RUN_COMMANDS = {
    "analyse": (entry_points.analyse, None),
    "document": (entry_points.document, None),
    "view": (entry_points.analyse_view, "channel"),
    "filtered": (entry_points.analyse_filtered, "channel"),
    "export": (entry_points.export_analysis, None),
    "order-level": (entry_points.analyse_order_level, "region"),
    "upload": (entry_points.analyse_upload, "channel"),
    "files": (entry_points.analyse_files, None),
    "file-reports": (entry_points.report_files, None),
    "workbooks": (entry_points.analyse_workbooks, None),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    spark = build_session(settings={"spark.log.level": args.spark_log_level})
    try:
        result = _run_job(spark, args)
    except (ValueError, AnalysisException) as error:
        log.error("%s", error)
        return REJECTED
    result.summary.show(truncate=60)
    print(
        f"Published in {result.folder}"
        + ("" if result.passed else ", where a failed check is recorded")
    )
    return DONE if result.passed else CHECK_FAILED


def _run_job(spark: SparkSession, args: argparse.Namespace) -> RunResult:
    if args.command == "query":
        with Publication(spark, args.output) as publication:
            table = publication.table(
                args.name, all_queries()[args.name](spark, args.input)
            )
        return RunResult(publication.folder, table)
    options = {"segment": args.segment} if "segment" in args else {}
    if "choice" in args:
        filter_values = tuple(args.choice) if args.choice else None
        options["view"] = View("view", args.first_day, args.last_day, filter_values)
    return args.job(spark, args.input, args.output, **options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallyhouse", description=__doc__)
    parser.add_argument(
        "--spark-log-level", default="ERROR", choices=("ERROR", "WARN", "INFO")
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    path_parser = argparse.ArgumentParser(add_help=False)
    path_parser.add_argument(
        "--input", required=True, help="a folder of Parquet tables, or an exported file"
    )
    path_parser.add_argument(
        "--output", required=True, help="the folder to publish into"
    )

    for name, (job, dimension) in _RUN_COMMANDS.items():
        run_parser = subparsers.add_parser(
            name,
            parents=[path_parser],
            help=job.__doc__.splitlines()[0],
            description=job.__doc__,
        )
        run_parser.set_defaults(job=job)
        if dimension:
            run_parser.add_argument(
                "--from",
                dest="first_day",
                type=date.fromisoformat,
                help="first day, as 2024-10-01",
            )
            run_parser.add_argument(
                "--to",
                dest="last_day",
                type=date.fromisoformat,
                help="last day, included",
            )
            run_parser.add_argument(
                f"--{dimension}",
                dest="choice",
                action="append",
                help="keep only this; repeatable",
            )
        if job is entry_points.analyse_filtered:
            run_parser.add_argument(
                "--segment",
                choices=SEGMENTS,
                help="list only the customers of this RFM segment",
            )

    query_parser = subparsers.add_parser(
        "query",
        parents=[path_parser],
        help="Publish one ready-made query over a folder of tables.",
    )
    query_parser.add_argument(
        "name", choices=all_queries(), metavar="name", help="one of: %(choices)s"
    )
    return parser
