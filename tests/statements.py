"""Map each query to its reference SQL statement and compare their results."""

from footfall.plans.catalog import all_queries
from footfall.plans.definitions import load_sql_definition
from tests.support import to_multiset

QUERIES = all_queries()

# Query name to SQL statement name, where the two differ.
SQL_STATEMENTS = {
    "page_views_report": "page_views",
    "unique_ips_by_url_report": "unique_ips_by_url",
    "hits_by_hour_report": "hits_by_hour",
    "hits_by_user_agent_report": "hits_by_user_agent",
    "bytes_by_url_report": "bytes_by_url",
    "unique_ips_by_referer_report": "unique_ips_by_referer",
    "hits_by_region_report": "hits_by_region",
    "word_count_report": "word_count",
    "dwell_time_job": "dwell_time",
    "top_dwell_report": "top_dwell",
    "max_dwell_report": "max_dwell",
    "access_log_ingest": "typed_hits",
    "position_feed_ingest": "position_records",
    "network_feed_ingest": "network_records",
    "ip_ranges_load": "range_verdicts",
    "ip_ranges_apply_updates": "updated_ranges",
    "feeds_to_main_stations": "main_stations",
    "daily_page_stats_upsert": "daily_page_stats",
    "visitor_profile_upsert": "visitor_profiles",
    "daily_dwell_upsert": "daily_dwell_time",
    "stream_log_ingest": "timely_distinct_hits",
    "stream_hits_by_hour": "timely_hits_by_hour",
    "stream_page_totals": "page_totals",
    "stream_hits_by_region": "daily_hits_by_region",
    "stream_error_alerts": "error_alerts",
    "stream_visit_sessions": "timely_visit_sessions",
    "stream_dwell_time": "timely_dwell_time",
    "stream_subscriber_location": "subscriber_locations",
    "stream_feed_match": "access_verdicts",
    "stream_word_count": "word_and_line_count",
}

# Queries that use approximation, models, decoding or ID generation are tested separately.
QUERIES_WITHOUT_SQL = {
    "approx_dwell_quantiles",
    "approx_frequent_words",
    "approx_unique_ips_by_url",
    "approx_weekly_referer_reach",
    "hourly_traffic_forecast",
    "human_page_views",
    "ip_range_dump_decode",
    "log_files_to_table_job",
    "page_rank",
    "page_recommendations",
    "range_dump_to_lookup_job",
    "robot_classifier",
    "station_zones",
    "subscriber_segments",
    "subscriber_station_forecast",
    "two_supplier_region_job",
    "unusual_subscriber_days",
    "user_agent_families",
    "visitor_sample",
}


def assert_matches_sql(spark, data_dir, connection, query_name):
    expected = connection.sql(
        load_sql_definition(SQL_STATEMENTS.get(query_name, query_name))
    )
    result_df = QUERIES[query_name](spark, data_dir)
    assert result_df.columns == expected.columns
    expected_rows = to_multiset(expected.fetchall())
    assert expected_rows
    assert to_multiset(result_df.collect()) == expected_rows
