"""The command line: one command per job, from input paths to output paths."""

import argparse
import inspect
import logging
import sys
from argparse import Namespace
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from footfall.functions.slots import DEFAULT_SLOTS
from footfall.jobs import deliveries, dwell, ingest, lookup, reports
from footfall.models import robots
from footfall.plans.catalog import all_queries
from footfall.session import build_session
from footfall.sources.access_log import parse_hits
from footfall.sources.feeds import LAYOUTS
from footfall.sources.ip_ranges import LOOKUP_FORMATS, LookupFile
from footfall.sources.tables import PARQUET, TEXT, load_raw
from footfall.sources.text import read_lines
from footfall.storage import files
from footfall.storage.versioned import open_table
from footfall.streaming import mobility, weblog, words
from footfall.streaming.job import StreamJob

STREAMS = {
    "log-ingest": weblog.LogIngestStream,
    "hits-by-hour": weblog.HourlyHitsStream,
    "hits-by-region": weblog.RegionHitsStream,
    "page-totals": weblog.PageTotalsStream,
    "error-alerts": weblog.ErrorAlertStream,
    "visit-sessions": weblog.VisitSessionStream,
    "dwell-time": mobility.DwellStream,
    "subscriber-location": mobility.SubscriberLocationStream,
    "feed-match": mobility.FeedMatchStream,
    "word-count": words.WordCountStream,
}


def _resolve_log_source(spark: SparkSession, args: Namespace) -> reports.Logs:
    return ingest.hit_table(spark, args.logs) if args.typed else args.logs


def _lookup(args: Namespace, name: str = "lookup") -> LookupFile:
    return LookupFile(
        getattr(args, name), args.encoding, getattr(args, f"{name}_format")
    )


def _show_or_write(
    spark: SparkSession, compute: Callable[[], DataFrame], path: str | None
) -> None:
    """Show a result, or store it as Parquet. A path that is taken is refused before any work."""
    if path is None:
        compute().show(truncate=60)
        return
    with files.publishing(spark, path) as draft:
        compute().write.parquet(draft)


def _log_report(spark: SparkSession, args: Namespace) -> None:
    """Write one report from access log files."""
    reports.run_log_report(
        spark, args.report, _resolve_log_source(spark, args), args.output
    )


def _region_report(spark: SparkSession, args: Namespace) -> None:
    """Write the hits per region from access log files and a lookup file."""
    reports.run_region_report(
        spark, _resolve_log_source(spark, args), _lookup(args), args.output
    )


def _two_supplier_report(spark: SparkSession, args: Namespace) -> None:
    """Write the hits per region from a lookup, and a second one that fills its gaps."""
    suppliers = {name: _lookup(args, name) for name in ("lookup", "fallback")}
    reports.run_supplier_region_report(
        spark, _resolve_log_source(spark, args), suppliers, args.output
    )


def _all_log_reports(spark: SparkSession, args: Namespace) -> None:
    """Write all seven log reports, keeping those that an earlier run finished."""
    reports.run_all_log_reports(
        spark, _resolve_log_source(spark, args), _lookup(args), args.output
    )


def _word_count(spark: SparkSession, args: Namespace) -> None:
    """Write the word frequencies of text files."""
    reports.run_word_count(spark, args.texts, args.output)


def _dwell_time(spark: SparkSession, args: Namespace) -> None:
    """Write a dwell file from the text files of both station feeds."""
    dwell.run_dwell_time(
        spark, args.positions, args.accesses, args.output, args.boundaries
    )


def _top_dwell(spark: SparkSession, args: Namespace) -> None:
    """Write each subscriber's longest stays at each station."""
    dwell.run_top_dwell(spark, args.stays, args.output, args.n)


def _max_dwell(spark: SparkSession, args: Namespace) -> None:
    """Write each subscriber's longest stay in each slot."""
    dwell.run_max_dwell(spark, args.stays, args.output)


def _ingest_log(spark: SparkSession, args: Namespace) -> None:
    """Load the new files of a raw log, Parquet or text, into a typed table."""
    ingest.ingest_access_log(spark, args.source, args.output, args.format)


def _logs_to_reports(spark: SparkSession, args: Namespace) -> None:
    """Load new log text files into a typed table, and write all seven reports from it."""
    ingest.run_logs_to_reports(
        spark, args.logs, _lookup(args), args.table, args.reports
    )


def _ingest_feed(spark: SparkSession, args: Namespace) -> None:
    """Load the new text files of a station feed into a typed table."""
    ingest.ingest_feed(spark, args.feed, args.source, args.output)


def _load_ranges(spark: SparkSession, args: Namespace) -> None:
    """Validate a range file or a binary dump, and store the address lookup."""
    lookup.load_ip_ranges(spark, _lookup(args), args.output)


def _update_ranges(spark: SparkSession, args: Namespace) -> None:
    """Store the address lookup with corrections applied."""
    lookup.update_ip_ranges(spark, _lookup(args), args.updates, args.output)


def _upsert_page_stats(spark: SparkSession, args: Namespace) -> None:
    """Merge the new deliveries of a raw log into the daily page figures."""
    log = load_raw(spark.read, "access_log", args.source, args.format)
    deliveries.upsert_daily_page_stats(log, args.output)


def _upsert_profiles(spark: SparkSession, args: Namespace) -> None:
    """Merge the new deliveries of a raw log into the visitor profiles."""
    log = load_raw(spark.read, "access_log", args.source, args.format)
    deliveries.upsert_visitor_profiles(log, args.output)


def _upsert_dwell(spark: SparkSession, args: Namespace) -> None:
    """Merge the new deliveries of both raw feeds into the daily dwell times."""
    positions = load_raw(spark.read, "position_feed", args.positions, args.format)
    accesses = load_raw(spark.read, "network_feed", args.accesses, args.format)
    deliveries.upsert_daily_dwell(positions, accesses, args.output)


def _train_robots(spark: SparkSession, args: Namespace) -> None:
    """Train and save a robot model from access log files and a table of reviewed addresses."""
    hits = parse_hits(read_lines(spark, args.logs), *robots.HIT_COLUMNS)
    robots.classify_robots(
        hits, load_raw(spark.read, "robot_labels", args.labels), args.model
    )


def _score_robots(spark: SparkSession, args: Namespace) -> None:
    """Score the addresses of access log files with a saved robot model, as Parquet."""
    hits = parse_hits(read_lines(spark, args.logs), *robots.HIT_COLUMNS)
    _show_or_write(spark, partial(robots.score_hits, hits, args.model), args.output)


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a ready-made query on a folder of raw tables; show it, or store it as Parquet."""
    _show_or_write(
        spark, partial(all_queries()[args.name], spark, args.data_dir), args.output
    )


def _table(spark: SparkSession, args: Namespace) -> None:
    """Show the current rows of a stored table, or copy them to plain Parquet."""
    _show_or_write(spark, open_table(spark, args.path).read, args.output)


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Keep a stored table current from folders of arriving files."""
    extra = [lookup.open_lookup(spark, _lookup(args))] if "lookup" in args else []
    job: StreamJob = STREAMS[args.job](spark, args.output, *extra)
    folders = [getattr(args, table) for table in job.INPUTS]
    reading = {
        "file_format": args.format,
        "files_per_batch": args.files_per_batch,
        "state_partitions": args.state_partitions,
    }
    if args.every:
        job.start(*folders, **reading, processingTime=args.every)
        spark.streams.awaitAnyTermination()
    else:
        job.catch_up(*folders, **reading)
    if args.finish:
        job.finish()


def _docstring_summary(documented: object) -> str:
    return inspect.getdoc(documented).partition("\n")[0]


def _add_typed_argument(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--typed", action="store_true", help="logs is a table from ingest-log"
    )


def _add_format(parser: argparse.ArgumentParser) -> None:
    hint = "text files take their delivery date from folders named file_date=<date>"
    parser.add_argument("--format", choices=[PARQUET, TEXT], default=PARQUET, help=hint)


def _add_lookup_arguments(
    parser: argparse.ArgumentParser, *others: str
) -> argparse.ArgumentParser:
    hint = "by default parquet for a path that ends in .parquet, and else csv"
    for name in ("lookup", *others):
        parser.add_argument(f"--{name}-format", choices=LOOKUP_FORMATS, help=hint)
    parser.add_argument(
        "--encoding", default="UTF-8", help="the charset of a csv lookup"
    )
    return parser


def _add_stream_jobs(parser: argparse.ArgumentParser) -> None:
    jobs = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in STREAMS.items():
        arguments = jobs.add_parser(name, help=_docstring_summary(job))
        for path in (*job.INPUTS, "output"):
            arguments.add_argument(path)
        if job is weblog.RegionHitsStream:
            _add_lookup_arguments(arguments).add_argument("--lookup", required=True)
        _add_format(arguments)
        arguments.add_argument("--files-per-batch", type=int)
        arguments.add_argument(
            "--state-partitions", type=int, help="fixed by the first run"
        )
        ending = arguments.add_mutually_exclusive_group()
        ending.add_argument(
            "--every", help="keep running at an interval such as '1 minute'"
        )
        ending.add_argument(
            "--finish", action="store_true", help="also judge the open windows"
        )


def build_parser() -> argparse.ArgumentParser:
    """The parser of all commands."""
    parser = argparse.ArgumentParser(prog="footfall", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(
        run: Callable, *paths: str, **choices: Sequence[str]
    ) -> argparse.ArgumentParser:
        name = run.__name__.strip("_").replace("_", "-")
        command = commands.add_parser(
            name, help=_docstring_summary(run), description=_docstring_summary(run)
        )
        command.set_defaults(run=run)
        for argument, values in choices.items():
            command.add_argument(
                argument, choices=values, metavar=argument, help="%(choices)s"
            )
        for path in paths:
            command.add_argument(path)
        return command

    _add_typed_argument(
        add(_log_report, "logs", "output", report=list(reports.LOG_REPORTS))
    )
    _add_typed_argument(
        _add_lookup_arguments(add(_region_report, "logs", "lookup", "output"))
    )
    _add_typed_argument(
        _add_lookup_arguments(add(_all_log_reports, "logs", "lookup", "output"))
    )
    two_suppliers = add(_two_supplier_report, "logs", "lookup", "fallback", "output")
    _add_typed_argument(_add_lookup_arguments(two_suppliers, "fallback"))
    add(_word_count, "texts", "output")
    add(_dwell_time, "positions", "accesses", "output").add_argument(
        "--boundaries",
        type=int,
        nargs="*",
        default=DEFAULT_SLOTS.boundaries,
        metavar="HOUR",
    )
    add(_top_dwell, "stays", "output").add_argument("-n", type=int, default=2)
    add(_max_dwell, "stays", "output")
    _add_format(add(_ingest_log, "source", "output"))
    _add_lookup_arguments(add(_logs_to_reports, "logs", "lookup", "table", "reports"))
    add(_ingest_feed, "source", "output", feed=list(LAYOUTS))
    _add_lookup_arguments(add(_load_ranges, "lookup", "output"))
    _add_lookup_arguments(add(_update_ranges, "lookup", "updates", "output"))
    _add_format(add(_upsert_page_stats, "source", "output"))
    _add_format(add(_upsert_profiles, "source", "output"))
    _add_format(add(_upsert_dwell, "positions", "accesses", "output"))
    add(_train_robots, "logs", "labels", "model")
    add(_score_robots, "logs", "model", "output")
    add(_query, "data_dir", name=list(all_queries())).add_argument("output", nargs="?")
    add(_table, "path").add_argument("output", nargs="?")
    _add_stream_jobs(add(_stream))
    commands.add_parser("queries", help="List the ready-made queries.").set_defaults(
        run=None
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = build_parser().parse_args(argv)
    if args.run is None:
        for name, query in all_queries().items():
            print(f"{name:32}{_docstring_summary(query)}")
        return 0
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("footfall").setLevel(logging.INFO)
    try:
        args.run(SparkSession.getActiveSession() or build_session(), args)
    except FileExistsError as error:
        print(f"footfall: the output already exists: {error}", file=sys.stderr)
        return 1
    except (AnalysisException, FileNotFoundError, ValueError) as error:
        print(f"footfall: {error}", file=sys.stderr)
        return 1
    return 0
