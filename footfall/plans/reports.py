"""File-based batch jobs run over archived data. Each returns the output that the job wrote."""

from pyspark.sql import DataFrame, SparkSession

from footfall.jobs import dwell, reports
from footfall.sources.ip_ranges import LookupFile, write_ip_ranges
from footfall.sources.tables import as_text_files, read_table, table_path
from footfall.storage.scratch import result_path, work_folder


def _run_log_report(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    with as_text_files(spark, data_dir, "access_log") as log_path:
        return reports.run_log_report(spark, name, log_path, result_path(spark))


def page_views_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a report of views per page."""
    return _run_log_report(spark, data_dir, "page_views")


def unique_ips_by_url_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a report of distinct client IPs per page."""
    return _run_log_report(spark, data_dir, "unique_ips_by_url")


def hits_by_hour_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a report of hits per event-time hour."""
    return _run_log_report(spark, data_dir, "hits_by_hour")


def hits_by_user_agent_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a report of hits per user-agent string."""
    return _run_log_report(spark, data_dir, "hits_by_user_agent")


def bytes_by_url_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a report of bytes served per page."""
    return _run_log_report(spark, data_dir, "bytes_by_url")


def unique_ips_by_referer_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a report of distinct client IPs per referring domain."""
    return _run_log_report(spark, data_dir, "unique_ips_by_referer")


def hits_by_region_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a report of hits per region."""
    lookup_path = table_path(data_dir, "ip_ranges")
    with as_text_files(spark, data_dir, "access_log") as log_path:
        return reports.run_region_report(
            spark, log_path, lookup_path, result_path(spark)
        )


def two_supplier_region_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write hits per supplier and region, using a GB18030 CSV lookup with a dump as fallback."""
    with (
        as_text_files(spark, data_dir, "access_log") as log_path,
        work_folder(spark) as work_dir,
    ):
        csv_file = LookupFile(f"{work_dir}/ranges", "GB18030", "csv")
        write_ip_ranges(
            read_table(spark, data_dir, "ip_ranges"), csv_file.path, csv_file.encoding
        )
        dump_file = LookupFile(
            table_path(data_dir, "ip_range_dump"), file_format="dump"
        )
        suppliers = {"ranges": csv_file, "dump": dump_file}
        return reports.run_supplier_region_report(
            spark, log_path, suppliers, result_path(spark)
        )


def all_log_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all seven log reports in one resumable run."""
    lookup_path = table_path(data_dir, "ip_ranges")
    with as_text_files(spark, data_dir, "access_log") as log_path:
        return reports.run_all_log_reports(
            spark, log_path, lookup_path, result_path(spark)
        )


def word_count_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a report of word frequencies."""
    with as_text_files(spark, data_dir, "text_lines") as text_path:
        return reports.run_word_count(spark, text_path, result_path(spark))


def dwell_time_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write dwell seconds per subscriber, station and time slot, computed from both feeds."""
    with (
        as_text_files(spark, data_dir, "position_feed") as position_path,
        as_text_files(spark, data_dir, "network_feed") as network_path,
    ):
        return dwell.run_dwell_time(
            spark, position_path, network_path, result_path(spark)
        )


def top_dwell_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a report of the two longest stays per subscriber and station."""
    with as_text_files(spark, data_dir, "dwell_lines") as dwell_path:
        return dwell.run_top_dwell(spark, dwell_path, result_path(spark))


def max_dwell_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a report of the longest stay per subscriber and time slot."""
    with as_text_files(spark, data_dir, "dwell_lines") as dwell_path:
        return dwell.run_max_dwell(spark, dwell_path, result_path(spark))
