"""Jobs that turn raw text files into tab-separated (key, metric) reports, sorted by key.

Each job returns what it wrote. Single-report jobs fail if the output directory already exists.
Log reports accept either log files or the typed table written by `ingest_access_log`.
"""

import logging
from collections.abc import Callable, Mapping, Sequence
from contextlib import nullcontext
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from footfall.analytics import clients, load, measures, pages, referrers, regions, words
from footfall.functions import ipv4
from footfall.jobs.lookup import open_lookup
from footfall.session import run_concurrently
from footfall.sources.access_log import parse_hits
from footfall.sources.ip_ranges import LookupFile
from footfall.sources.text import Paths, read_lines
from footfall.storage import files
from footfall.storage.daily import DailyTable
from footfall.storage.reports import read_report, write_report
from footfall.storage.scratch import cached, materialize, work_folder

logger = logging.getLogger(__name__)

Logs = Paths | DailyTable
Lookup = LookupFile | str

REGION_REPORT = "hits_by_region"
FAILED_LOOKUPS_PATH = "_failed/addresses"
_PREAGGREGATED_REPORTS = {"page_views", "bytes_by_url"}


@dataclass(frozen=True)
class LogReport:
    """A function that computes a (key, metric) report, and the hit columns it requires."""

    compute: Callable[[DataFrame], DataFrame]
    columns: tuple[str, ...]


STANDARD_REPORTS = {
    "page_views": LogReport(pages.page_views, ("url",)),
    "unique_ips_by_url": LogReport(pages.unique_ips_by_url, ("remote_addr", "url")),
    "hits_by_hour": LogReport(load.hits_by_hour, ("ts",)),
    "hits_by_user_agent": LogReport(clients.hits_by_user_agent, ("http_user_agent",)),
    "bytes_by_url": LogReport(pages.bytes_by_url, ("url", "body_bytes")),
    "unique_ips_by_referer": LogReport(
        referrers.unique_ips_by_referer, ("remote_addr", "referer_domain")
    ),
}
LOG_REPORTS = STANDARD_REPORTS | {
    "running_unique_ips_by_url": LogReport(
        pages.running_unique_ips, ("remote_addr", "url")
    ),
    "running_unique_ips_by_referer": LogReport(
        referrers.running_unique_ips, ("remote_addr", "referer_domain")
    ),
}


def _read_hits(spark: SparkSession, logs: Logs, columns: Sequence[str]) -> DataFrame:
    if isinstance(logs, DailyTable):
        return logs.records().select(*columns)
    return parse_hits(read_lines(spark, logs), *columns).select(*columns)


def _publish_report(report: DataFrame, output: str) -> DataFrame:
    key_col, metric_col = report.columns
    write_report(report, output, [key_col])
    return read_report(report.sparkSession, output, key_col, metric_col)


def _publish_region_report(hits: DataFrame, lookup: Lookup, output: str) -> DataFrame:
    spark = hits.sparkSession
    with files.publishing(spark, output) as staging_path, work_folder(
        spark
    ) as temp_dir:
        addresses, ranges = run_concurrently(
            spark,
            partial(materialize, regions.hits_by_address(hits), temp_dir),
            partial(open_lookup, spark, lookup),
        )
        write_report(regions.sum_by_region(addresses, ranges), staging_path, ["region"])
        malformed_addresses = addresses.filter(~ipv4.is_well_formed("remote_addr"))
        write_report(malformed_addresses, f"{staging_path}/{FAILED_LOOKUPS_PATH}")
    return read_report(spark, output, "region", "hits")


def run_log_report(
    spark: SparkSession, name: str, logs: Logs, output: str
) -> DataFrame:
    """Write one of `LOG_REPORTS` from access log files. Invalid lines are skipped."""
    report = LOG_REPORTS[name]
    return _publish_report(
        report.compute(_read_hits(spark, logs, report.columns)), output
    )


def run_region_report(
    spark: SparkSession, logs: Logs, lookup: Lookup, output: str
) -> DataFrame:
    """Write the hits per region from access log files and a lookup file, which must exist.

    Malformed IP addresses are written with their hit counts to `FAILED_LOOKUPS_PATH` under the
    output directory, which report readers ignore.
    """
    return _publish_region_report(
        _read_hits(spark, logs, ["remote_addr"]), lookup, output
    )


def run_supplier_region_report(
    spark: SparkSession, logs: Logs, suppliers: Mapping[str, Lookup], output: str
) -> DataFrame:
    """Write the hits per region using several lookups in order, falling back on a miss.

    The result also includes the matching `supplier`. The written report is its sum per region.
    """
    with files.publishing(spark, output) as staging_path:
        open_tasks = (
            partial(open_lookup, spark, lookup) for lookup in suppliers.values()
        )
        lookups = dict(zip(suppliers, run_concurrently(spark, *open_tasks)))
        hits = _read_hits(spark, logs, ["remote_addr"])
        supplier_hits = materialize(regions.hits_by_supplier(hits, lookups))
        write_report(
            supplier_hits.groupBy("region").agg(*measures.sum_columns("hits")),
            staging_path,
            ["region"],
        )
    return supplier_hits


def run_all_log_reports(
    spark: SparkSession, logs: Logs, lookup: Lookup, output: str
) -> DataFrame:
    """Write the seven standard reports to subdirectories of `output`, parsing the logs once.

    Each report is published atomically, so a restart skips existing reports and writes only the
    missing ones. The result has the columns `report`, `report_key` and `metric`.
    """
    report_paths = {
        name: f"{output}/{name}" for name in (*STANDARD_REPORTS, REGION_REPORT)
    }
    missing = {
        name: path
        for name, path in report_paths.items()
        if not files.exists(spark, path)
    }
    logger.info("reports still to write: %s", list(missing))
    if missing:
        _write_reports(spark, logs, lookup, missing)
    reports = [
        read_report(spark, path, "report_key", "metric").select(
            lit(name).alias("report"), "*"
        )
        for name, path in report_paths.items()
    ]
    return reduce(DataFrame.union, reports)


def _write_reports(
    spark: SparkSession, logs: Logs, lookup: Lookup, report_paths: dict[str, str]
) -> None:
    required_cols = (
        STANDARD_REPORTS[name].columns for name in report_paths if name != REGION_REPORT
    )
    with work_folder(spark) as temp_dir:
        hits = _read_hits(spark, logs, sorted({"remote_addr"}.union(*required_cols)))
        if not isinstance(logs, DailyTable):
            hits = materialize(hits, temp_dir)

        def write(name: str, page_hits: DataFrame) -> DataFrame:
            if name == REGION_REPORT:
                return _publish_region_report(hits, lookup, report_paths[name])
            source = page_hits if name in _PREAGGREGATED_REPORTS else hits
            return _publish_report(
                STANDARD_REPORTS[name].compute(source), report_paths[name]
            )

        preaggregate = _PREAGGREGATED_REPORTS <= set(report_paths)
        with (
            cached(pages.preaggregate_page_hits(hits))
            if preaggregate
            else nullcontext(hits)
        ) as page_hits:
            run_concurrently(
                spark, *(partial(write, name, page_hits) for name in report_paths)
            )


def run_word_count(spark: SparkSession, text_paths: Paths, output: str) -> DataFrame:
    """Write the frequency of every word in text files."""
    return _publish_report(words.word_count(read_lines(spark, text_paths)), output)
