"""Queries for client IP normalization, the geolocation lookup and traffic by region."""

from pyspark.sql import DataFrame, SparkSession

from footfall.analytics import ranges, regions
from footfall.jobs import lookup
from footfall.operators.intervals import RangeLookup
from footfall.sources.ip_ranges import LookupFile, decode_range_dump
from footfall.sources.tables import read_hits, read_table, table_path
from footfall.storage.scratch import result_path


def _lookup(spark: SparkSession, data_dir: str) -> RangeLookup:
    return ranges.region_lookup(read_table(spark, data_dir, "ip_ranges"))


def ipv4_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each distinct IP to numeric and canonical text form, in strict and lenient mode."""
    addresses = (
        read_hits(spark, data_dir, "remote_addr").select("remote_addr").distinct()
    )
    lenient_df = regions.normalize_ipv4(addresses, "remote_addr", lenient=True)
    normalized_df = regions.normalize_ipv4(
        lenient_df.toDF("remote_addr", "lenient_num", "lenient_text"), "remote_addr"
    )
    return normalized_df.select(
        "remote_addr", "ip_num", "ip_text", "lenient_num", "lenient_text"
    )


def ip_ranges_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the IP range lookup and rejected rows, and return each row's validation status."""
    return lookup.load_ip_ranges(
        spark, table_path(data_dir, "ip_ranges"), result_path(spark)
    )


def ip_ranges_apply_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all updates and return the stored lookup as compacted, non-overlapping ranges."""
    ranges_path, updates_path = (
        table_path(data_dir, name) for name in ("ip_ranges", "ip_range_updates")
    )
    return lookup.update_ip_ranges(spark, ranges_path, updates_path, result_path(spark))


def ip_range_dump_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode a supplier's binary records into IP ranges."""
    return decode_range_dump(read_table(spark, data_dir, "ip_range_dump"))


def range_dump_to_lookup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a supplier's binary dump into a lookup table and read back the accepted ranges."""
    dump_file = LookupFile(table_path(data_dir, "ip_range_dump"), file_format="dump")
    output_path = result_path(spark)
    lookup.load_ip_ranges(spark, dump_file, output_path)
    return lookup.stored_ranges(spark, f"{output_path}/{lookup.LOOKUP}")


def request_region_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hits from well-formed IPs, enriched with country, area and region."""
    hits = read_hits(spark, data_dir, "remote_addr").select("line_id", "remote_addr")
    return regions.enrich_region(hits, _lookup(spark, data_dir))


def hits_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hits per region from the log table."""
    hits = read_hits(spark, data_dir, "remote_addr")
    return regions.hits_by_region(hits, _lookup(spark, data_dir))


def top_pages_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each region's top ten pages by views, with their share of its traffic."""
    hits = read_hits(spark, data_dir, "remote_addr", "url")
    return regions.top_pages_by_region(hits, _lookup(spark, data_dir))


def region_traffic_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up hits, visitors and bytes to area, country and grand total."""
    hits = read_hits(spark, data_dir, "remote_addr", "body_bytes")
    return regions.region_rollup(hits, _lookup(spark, data_dir))


def region_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the traffic reassigned between regions by the IP range updates."""
    old_lookup = _lookup(spark, data_dir)
    new_lookup = RangeLookup(
        ranges.apply_updates(
            old_lookup, read_table(spark, data_dir, "ip_range_updates")
        )
    )
    return regions.region_restatement(
        read_hits(spark, data_dir, "remote_addr"), old_lookup, new_lookup
    )


def uncovered_subnets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find /24 subnets that send traffic but are missing from the lookup."""
    hits = read_hits(spark, data_dir, "remote_addr")
    return regions.uncovered_subnets(hits, read_table(spark, data_dir, "ip_ranges"))
