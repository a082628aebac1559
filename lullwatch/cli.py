"""The command line: `python -m lullwatch <job> ...`."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lullwatch.formulas.evaluate import fill_missing_results
from lullwatch.functions.times import ISO
from lullwatch.operators.detector import DEFAULT_THRESHOLDS, Thresholds
from lullwatch.plans import loading, reports, stage_tables, upkeep
from lullwatch.queries.catalog import discover_queries
from lullwatch.schemas import RAW_COLLECT_SCHEMA
from lullwatch.session import build_session
from lullwatch.sources.tables import Table
from lullwatch.streaming.alerts import StoppedCandidates
from lullwatch.streaming.feeds import read_feed
from lullwatch.streaming.ingest import DistinctCollects, ExportIngest
from lullwatch.streaming.totals import LatestCollects, RetryBursts

Arguments = argparse.Namespace

_PATH_ARGUMENTS = {
    "exports": "folder of JSON exports",
    "records": "folder of Parquet files with raw records",
    "lists": "folder of tab-separated territory lists",
    "departments": "JSON file of department names, or a folder of them",
    "workbooks": "folder of XLSX files",
    "output": "folder to write to",
    "table": "folder of a stored table",
}
# By default Spark's text formats cut times to milliseconds, and CSV also trims its fields.
_LOSSLESS_TEXT_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_RUN_STREAMS = {
    "alerts": StoppedCandidates,
    "latest": LatestCollects,
    "distinct": DistinctCollects,
    "bursts": RetryBursts,
}


def ingest(spark: SparkSession, args: Arguments) -> DataFrame:
    """Load a folder of JSON exports as the collect table."""
    return loading.load_exports(
        spark, args.exports, args.output, _build_export_rules(args)
    ).rows()


def merge(spark: SparkSession, args: Arguments) -> DataFrame:
    """Merge a folder of JSON exports into a collect table that holds each run once."""
    return upkeep.CollectStore(spark, args.output).merge_exports(
        args.exports, _build_export_rules(args)
    )


def watch(spark: SparkSession, args: Arguments) -> DataFrame:
    """Append the exports that are new in a landing folder to the collect table."""
    job = ExportIngest(spark, args.exports, args.output).with_time_formats(
        *args.time_formats
    )
    job.run(args.every)
    return job.result()


def follow(spark: SparkSession, args: Arguments) -> DataFrame:
    """Keep a table current from the raw records that land in a folder."""
    job = _RUN_STREAMS[args.keep](spark, args.output).with_time_formats(
        *args.time_formats
    )
    job.start(
        read_feed(spark, args.records, RAW_COLLECT_SCHEMA), every=args.every
    ).awaitTermination()
    return job.result()


def stages(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run the detector and store its ten stages as tables."""
    locations = args.exports, args.output
    return stage_tables.write_stage_tables(
        spark, *locations, _build_thresholds(args), _build_export_rules(args)
    )


def workbooks(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run the detector and write its ten stages as one workbook per department."""
    settings = _build_thresholds(args), args.name, _build_export_rules(args)
    return stage_tables.write_review_workbooks(
        spark, args.exports, args.output, *settings
    )


def report(spark: SparkSession, args: Arguments) -> DataFrame:
    """Publish the alert report of one day."""
    locations = args.exports, args.lists, args.departments, args.output
    return reports.publish_report(
        spark, *locations, args.date, _build_thresholds(args), _build_export_rules(args)
    )


def territories(spark: SparkSession, args: Arguments) -> DataFrame:
    """Merge a folder of territory lists into the stored list."""
    return upkeep.TerritoryStore(spark, args.output).merge_lists(args.lists)


def cells(spark: SparkSession, args: Arguments) -> DataFrame:
    """Load a folder of workbooks as one table of cells."""
    rows = loading.load_workbooks(spark, args.workbooks, args.output, args.dates).rows()
    return fill_missing_results(rows) if args.evaluate else rows


def show(spark: SparkSession, args: Arguments) -> DataFrame:
    """Read a stored table."""
    return Table(spark, args.table).read()


def query(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run a ready-made query on a data folder."""
    return discover_queries()[args.name](spark, args.data_dir)


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    result = args.job(build_session(args.master), args)
    if args.save:
        result.write.format(args.format).options(**_LOSSLESS_TEXT_OPTIONS).save(
            args.save
        )
    else:
        result.show(args.rows)


def _build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument("--master", help="Spark master, unless spark-submit sets it")
    common.add_argument(
        "--rows", type=int, default=20, help="how many result rows to print"
    )
    common.add_argument(
        "--save", metavar="FOLDER", help="write the result to a new folder instead"
    )
    common.add_argument(
        "--format", choices=("parquet", "csv", "json"), default="parquet"
    )
    parser = argparse.ArgumentParser(prog="lullwatch")
    jobs = parser.add_subparsers(required=True, metavar="job")

    def add(
        job: Callable, *locations: str, detects: bool = False
    ) -> argparse.ArgumentParser:
        command = jobs.add_parser(job.__name__, help=job.__doc__, parents=[common])
        command.set_defaults(job=job)
        for name in locations:
            command.add_argument(name, help=_PATH_ARGUMENTS[name])
        if {"exports", "records"} & set(locations):
            command.add_argument(
                "--time-formats",
                nargs="+",
                default=[ISO],
                help=f"how run times are written, in order: '{ISO}', 'DD/MM/YYYY hh:mm', ...",
            )
        if "exports" in locations and job is not watch:
            command.add_argument(
                "--strict",
                action="store_true",
                help="fail on a malformed file or unreadable time",
            )
        if detects:
            command.add_argument(
                "--min-runs", type=int, default=DEFAULT_THRESHOLDS.min_runs
            )
            command.add_argument(
                "--active-above", type=int, default=DEFAULT_THRESHOLDS.active_above
            )
            command.add_argument(
                "--silent-days", type=float, default=DEFAULT_THRESHOLDS.silent_days
            )
        return command

    add(ingest, "exports", "output")
    add(merge, "exports", "output")
    following = add(follow, "records", "output")
    following.add_argument("--keep", choices=_RUN_STREAMS, default="alerts")
    for command in (add(watch, "exports", "output"), following):
        command.add_argument(
            "--every", help="keep running at this interval, such as '10 minutes'"
        )
    add(stages, "exports", "output", detects=True)
    add(workbooks, "exports", "output", detects=True).add_argument(
        "--name", default="department", help="how the file names start"
    )
    add(report, "exports", "lists", "departments", "output", detects=True).add_argument(
        "--date", type=date.fromisoformat, help="YYYY-MM-DD; by default today"
    )
    add(territories, "lists", "output")
    reading = add(cells, "workbooks", "output")
    reading.add_argument(
        "--dates", action="store_true", help="also read date cells as times"
    )
    reading.add_argument(
        "--evaluate",
        action="store_true",
        help="give results for formulas that have none cached",
    )
    add(show, "table")
    named = add(query)
    named.add_argument("name", choices=sorted(discover_queries()), metavar="name")
    named.add_argument("data_dir", help="folder of Parquet tables")
    return parser


def _build_thresholds(args: Arguments) -> Thresholds:
    return Thresholds(args.min_runs, args.active_above, args.silent_days)


def _build_export_rules(args: Arguments) -> loading.ExportRules:
    return loading.ExportRules(args.strict, tuple(args.time_formats))
