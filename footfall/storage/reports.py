"""Readers and writers for delimited text reports."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat_ws,
    left,
    length,
    lit,
    monotonically_increasing_id,
    replace,
    substring_index,
    when,
)

from footfall.functions.text import empty_if_null
from footfall.storage import files

_BYTE_ORDER_MARK = "\ufeff"
_ROWS_PER_PARTITION = 1 << 33


def write_lines(df: DataFrame, line: Column, path: str) -> None:
    """Write lines to text files so that they round-trip exactly.

    Readers strip a byte order mark (BOM) at the start of a file, so an extra BOM is prepended
    when a file's first line starts with one.
    """
    is_first_line = monotonically_increasing_id() % _ROWS_PER_PARTITION == 0
    lines = df.select(line.alias("line"), is_first_line.alias("opens_file"))
    has_leading_bom = col("opens_file") & col("line").startswith(_BYTE_ORDER_MARK)
    bom_prefix = when(has_leading_bom, _BYTE_ORDER_MARK)
    lines.select(concat_ws("", bom_prefix, "line")).write.option(
        "maxRecordsPerFile", 0
    ).text(path)


def _format_field(name: str, data_type: str) -> Column:
    text = empty_if_null(col(name).cast("string"))
    if data_type == "double":
        # Readers accept only numeric literals, so write infinity as one that overflows when parsed.
        return replace(text, lit("Infinity"), lit("1E999"))
    return replace(replace(text, lit("\n"), lit(r"\n")), lit("\r"), lit(r"\r"))


def write_report(
    df: DataFrame, path: str, sort_keys: Sequence[str] = (), sep: str = "\t"
) -> None:
    """Write one delimited line per row, sorted by `sort_keys` across part files in name order.

    Nulls are written as empty fields, and line breaks within values are escaped as `\\n` or
    `\\r`. The output directory is published atomically. If it already exists, it is left untouched
    and `FileExistsError` is raised.
    """
    sorted_df = df.orderBy(*sort_keys) if sort_keys else df
    line = concat_ws(
        sep, *(_format_field(name, data_type) for name, data_type in df.dtypes)
    )
    with files.publishing(df.sparkSession, path) as staging_path:
        write_lines(sorted_df, line, staging_path)


def read_report(
    spark: SparkSession, path: str, key_col: str, metric_col: str
) -> DataFrame:
    """Read a tab-separated report of keys and integer metrics. Keys may contain tabs."""
    metric_text = substring_index("value", "\t", -1)
    return spark.read.text(path).select(
        left("value", length("value") - length(metric_text) - 1).alias(key_col),
        metric_text.cast("long").alias(metric_col),
    )
