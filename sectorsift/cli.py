"""The command line: scan a folder, run a plan over the lab's tables, or follow arriving data."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from sectorsift.functions.descent import MAX_DEPTH, SCANNERS, ScanRules
from sectorsift.jobs.folder_scan import RANGE_BYTES, scan_folder, write_report
from sectorsift.operators.reports import DONE_LINE, TOTAL_LINE
from sectorsift.plans import (
    archive,
    estimates,
    evidence,
    images,
    listings,
    logs,
    networks,
)
from sectorsift.session import build_session
from sectorsift.sources.store import publish
from sectorsift.sources.tables import SCHEMAS, stream_table
from sectorsift.streaming import monitors, scans

# Input table that each streaming job expects in its inbox directory.
STREAM_INPUTS = {
    "files": "evidence_files",
    "images": "image_ranges",
    "alerts": "image_ranges",
    "progress": "image_ranges",
    "addresses": "archived_findings",
}


def get_plan_registry() -> dict[str, Callable[..., DataFrame]]:
    """Return all built-in plans, keyed by name."""
    return {
        name: function
        for module in (listings, evidence, images, logs, archive, networks, estimates)
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command. On invalid arguments, print an error and exit with status 2."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    if options.command == "plans":
        for name, plan in get_plan_registry().items():
            print(f"{name:27}{inspect.getdoc(plan).splitlines()[0]}")
        return
    try:
        options.run(build_session(f"sectorsift {options.command}"), options)
    except ValueError as error:
        parser.error(str(error))


def _scan(spark: SparkSession, options: argparse.Namespace) -> None:
    rules = ScanRules(tuple(options.scanners.split(",")), options.max_depth)
    scan = scan_folder(
        spark,
        options.source,
        options.output,
        rules,
        options.range_bytes,
        options.max_files,
        options.max_bytes,
    )
    if options.report:
        write_report(scan.findings, f"{options.output}/report")
    print(f"files scheduled: {scan.n_files}, listed in {options.output}/schedule")
    print(TOTAL_LINE % scan.total_bytes)
    print(DONE_LINE)


def _run_plan(spark: SparkSession, options: argparse.Namespace) -> None:
    plan = get_plan_registry()[options.plan]
    writes_output = "output" in inspect.signature(plan).parameters
    result_df = (
        plan(spark, options.tables, f"{options.output}/data")
        if writes_output
        else plan(spark, options.tables)
    )
    print(
        f"rows written to {options.output}/result: {publish(result_df, f'{options.output}/result').count()}"
    )


def _stream(spark: SparkSession, options: argparse.Namespace) -> None:
    stream_df = stream_table(
        spark, options.inbox, STREAM_INPUTS[options.job], options.files_per_batch
    )
    if options.job == "files":
        query = scans.scan_arriving_files(stream_df, options.output, options.interval)
    elif options.job == "images":
        query = scans.LiveImageScan(spark, options.output).start(
            stream_df, options.interval
        )
    elif options.job == "progress":
        query = monitors.follow_read_progress(
            stream_df, options.output, options.interval
        )
    elif options.job == "addresses":
        query = monitors.index_addresses(stream_df, options.output, options.interval)
    elif options.watch_terms:
        terms_df = spark.read.schema(SCHEMAS["watch_terms"]).parquet(
            options.watch_terms
        )
        query = monitors.raise_watchlist_alerts(
            stream_df, terms_df, options.output, options.interval
        )
    else:
        raise ValueError("alerts need --watch-terms")
    query.awaitTermination()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="sectorsift", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    scan = subparsers.add_parser(
        "scan", help="find the addresses and containers in every file below a folder"
    )
    scan.add_argument("source", help="the evidence folder")
    scan.add_argument(
        "output", help="the folder for the schedule, the findings and the report"
    )
    scan.add_argument(
        "--scanners", default=",".join(SCANNERS), help="default: %(default)s"
    )
    scan.add_argument(
        "--max-depth",
        type=int,
        default=MAX_DEPTH,
        help="layers to enter; default: %(default)s",
    )
    scan.add_argument(
        "--range-bytes", type=int, default=RANGE_BYTES, help="default: %(default)s"
    )
    scan.add_argument("--max-files", type=int, help="take only this many files")
    scan.add_argument(
        "--max-bytes", type=int, help="stop taking files once they exceed this total"
    )
    scan.add_argument(
        "--report", action="store_true", help="also write the text report"
    )
    scan.set_defaults(run=_scan)

    subparsers.add_parser("plans", help="list the plans")
    run = subparsers.add_parser("run", help="run a plan over the lab's tables")
    run.add_argument("plan", choices=get_plan_registry(), metavar="plan")
    run.add_argument("tables", help="the folder that holds the tables")
    run.add_argument("output")
    run.set_defaults(run=_run_plan)

    stream = subparsers.add_parser(
        "stream", help="follow the Parquet files that land in a folder"
    )
    stream.add_argument("job", choices=STREAM_INPUTS)
    stream.add_argument("inbox")
    stream.add_argument(
        "output", help="the job's own folder; a restart resumes from it"
    )
    stream.add_argument(
        "--interval",
        help="like '30 seconds'; by default work off what is there and stop",
    )
    stream.add_argument("--files-per-batch", type=int)
    stream.add_argument(
        "--watch-terms", help="the Parquet table of watched terms, for alerts"
    )
    stream.set_defaults(run=_stream)
    return parser
