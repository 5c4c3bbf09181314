"""Readers for text files, as plain lines or as delimited fields with a declared schema."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    count,
    expr,
    get,
    monotonically_increasing_id,
    split,
    trim,
)
from pyspark.sql.types import (
    DataType,
    FractionalType,
    IntegralType,
    StructType,
    TimestampNTZType,
)

from footfall.functions import clock, numbers
from footfall.functions.columns import evaluate_once
from footfall.functions.text import null_if_empty
from footfall.operators.joins import dimension_join
from footfall.operators.scans import cumulative_sum
from footfall.storage.scratch import materialize

Paths = str | Sequence[str]

_SPLIT_KEYS = ["file_path", "file_block_start"]


def read_lines(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read files, directories or globs into a `line` column. Compressed files are supported."""
    return spark.read.text(paths if isinstance(paths, str) else list(paths)).toDF(
        "line"
    )


def _with_split_position(scan: DataFrame) -> DataFrame:
    return scan.select(
        *(f"_metadata.{name}" for name in _SPLIT_KEYS),
        col("value").alias("line"),
        monotonically_increasing_id().alias("place"),
    )


def measure_splits(scan: DataFrame) -> DataFrame:
    """Compute the line count (`lines`) and line ID offset (`shift`) of each input split."""
    aggs = count("*").alias("lines"), F.max("place").alias("last")
    splits = cumulative_sum(
        _with_split_position(scan).groupBy(_SPLIT_KEYS).agg(*aggs),
        "through",
        "lines",
        _SPLIT_KEYS,
    )
    return materialize(
        splits.select(*_SPLIT_KEYS, "lines", expr("through - 1 - last").alias("shift"))
    )


def number_lines(
    scan: DataFrame, start_id: int = 0, splits: DataFrame | None = None
) -> DataFrame:
    """Assign a sequential `line_id` from `start_id`, ordered by `file_path` and line position.

    A first pass counts the lines in each split, so the IDs do not depend on how files are split.
    To skip that pass, provide the result of `measure_splits` on the same scan as `splits`.
    """
    offsets = (measure_splits(scan) if splits is None else splits).drop("lines")
    line_id = (col("place") + col("shift") + start_id).alias("line_id")
    return dimension_join(_with_split_position(scan), offsets, _SPLIT_KEYS).select(
        line_id, "file_path", "line"
    )


def _cast_field(text: Column, data_type: DataType) -> Column:
    if isinstance(data_type, IntegralType):
        return numbers.parse_integer(text, data_type.simpleString())
    if isinstance(data_type, FractionalType):
        return numbers.parse_decimal(text, data_type.simpleString())
    if isinstance(data_type, TimestampNTZType):
        return evaluate_once(clock.parse_feed_time(text))
    return null_if_empty(text).try_cast(data_type)


def split_fields(lines: DataFrame, schema: str, sep: str) -> DataFrame:
    """Split each `line` into columns typed by `schema` and add its `field_count`.

    Empty, missing and unparseable fields become null. Extra fields are ignored, and quotes are
    treated as literal characters.
    """
    raw_fields = evaluate_once(split("line", re.escape(sep)))
    typed_fields = [
        _cast_field(get("_pieces", index), field.dataType).alias(field.name)
        for index, field in enumerate(StructType.fromDDL(schema))
    ]
    return lines.withColumn("_pieces", raw_fields).select(
        *lines.columns, *typed_fields, array_size("_pieces").alias("field_count")
    )


def parse_delimited(lines: DataFrame, schema: str, sep: str) -> DataFrame:
    """Parse each non-blank line into a typed row."""
    non_blank_lines = lines.select("line").filter(trim("line") != "")
    return split_fields(non_blank_lines, schema, sep).drop("line", "field_count")


def read_delimited(
    spark: SparkSession, paths: Paths, schema: str, sep: str
) -> DataFrame:
    """Read delimited text files without failing on malformed lines."""
    return parse_delimited(read_lines(spark, paths), schema, sep)
