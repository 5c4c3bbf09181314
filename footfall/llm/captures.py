"""Group WARC records into captures, regardless of their storage location or order.

Crawlers disagree on the direction of `WARC-Concurrent-To`: a request may reference its response or
vice versa, and metadata may reference either. Links are therefore treated as undirected and
traversed breadth-first from the responses. The traversal uses only IDs; payloads are shuffled
once, by capture.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    md5,
    sort_array,
    struct,
    to_json,
    when,
)

from footfall.operators.ranking import top_k
from footfall.storage.scratch import materialize, work_folder

CONTENT_TYPES = ("response", "revisit", "resource")
COMPANION_TYPES = ("request", "metadata")


def _resolve_capture_ids(records: DataFrame) -> DataFrame:
    """Map each request or metadata `record_id` reachable from a response to its `capture_id`."""
    link_ids = array_append(coalesce("record.concurrent_to", array()), col("record_id"))
    links = records.select("record_id", "is_content", explode(link_ids).alias("link"))
    frontier = links.filter("is_content").selectExpr("link", "record_id AS capture_id")
    unresolved = links.filter("NOT is_content").drop("is_content")
    assignments = None
    with work_folder(records.sparkSession) as temp_dir:
        while True:
            frontier = frontier.groupBy("link").agg(
                F.min("capture_id").alias("capture_id")
            )
            candidates = unresolved.join(frontier, "link", "left").groupBy("record_id")
            candidates = materialize(
                candidates.agg(F.min("capture_id").alias("capture_id"))
            )
            resolved = candidates.filter("capture_id IS NOT NULL")
            assignments = (
                resolved if assignments is None else assignments.union(resolved)
            )
            n_resolved, n_candidates = candidates.agg(
                count("capture_id"), count("*")
            ).first()
            if n_resolved in (0, n_candidates):
                return assignments
            frontier = unresolved.join(resolved, "record_id")
            unresolved = materialize(
                unresolved.join(resolved, "record_id", "anti"), temp_dir
            )


def assemble_captures(records: DataFrame) -> DataFrame:
    """Return one row per capture: `capture_id`, `response`, and `requests` and `metadata` arrays.

    `records` must have `record_id`, `record_type` and `concurrent_to`. All input columns are nested
    in the output, so prune unused ones first. Each response, revisit or resource forms a capture
    with its own ID. A record linked to several captures is assigned to the nearest, with ties
    broken by smallest ID. An unmatched record forms a capture with a null response. Records are
    deduplicated, a missing ID defaults to a content hash, and other record types, such as
    `warcinfo`, are dropped.
    """
    record_id = coalesce("record_id", md5(to_json(struct("*"))))
    records = records.filter(
        col("record_type").isin(*CONTENT_TYPES, *COMPANION_TYPES)
    ).select(
        record_id.alias("record_id"),
        col("record_type").isin(*CONTENT_TYPES).alias("is_content"),
        struct("*").alias("record"),
    )
    records = materialize(records)
    companions = top_k(records.filter("NOT is_content"), 1, ["record_id"], ["record"])
    companions = companions.join(_resolve_capture_ids(records), "record_id", "left")
    all_records = companions.unionByName(
        records.filter("is_content"), allowMissingColumns=True
    )

    def collect_records(record_type: str) -> Column:
        matching_record = when(col("record.record_type") == record_type, col("record"))
        return sort_array(collect_list(matching_record))

    return all_records.groupBy(
        coalesce("capture_id", "record_id").alias("capture_id")
    ).agg(
        F.min(when(col("is_content"), col("record"))).alias("response"),
        collect_records("request").alias("requests"),
        collect_records("metadata").alias("metadata"),
    )
