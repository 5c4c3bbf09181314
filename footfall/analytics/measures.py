"""Shared aggregate expressions for log analytics, with standard column aliases."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, count_if

from footfall.functions.columns import total

CLIENT_ERROR = 400
SERVER_ERROR = 500


def count(name: str) -> Column:
    """Return the row count, aliased as `name`."""
    return F.count("*").alias(name)


def unique_ips() -> Column:
    """Return the exact distinct count of raw client addresses."""
    return count_distinct("remote_addr").alias("unique_ips")


def total_bytes() -> Column:
    """Sum the bytes served, returning 0 if no response size could be parsed."""
    return total("body_bytes").alias("total_bytes")


def error_count(min_status: int = CLIENT_ERROR) -> Column:
    """Count hits with an HTTP status of at least `min_status`."""
    return count_if(col("status") >= min_status).alias("errors")


def sum_columns(*names: str) -> list[Column]:
    """Sum each column of partial aggregates, keeping its name."""
    return [F.sum(name).alias(name) for name in names]
