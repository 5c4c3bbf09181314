"""Pass input columns through an operator without colliding with its intermediate columns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct

PASSTHROUGH_COLUMN = "carried"


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit(""))


def pack_passthrough(columns: Sequence[str] | None = None) -> Column:
    """Pack the given columns (all by default) into the passthrough struct."""
    return struct(*(columns or ["*"])).alias(PASSTHROUGH_COLUMN)


def select_passthrough(df: DataFrame) -> DataFrame:
    """Select only the original columns from the passthrough struct."""
    return df.select(f"{PASSTHROUGH_COLUMN}.*")


def unpack_passthrough(df: DataFrame) -> DataFrame:
    """Return the passthrough columns followed by the added ones, which win on a name conflict."""
    added_columns = [name for name in df.columns if name != PASSTHROUGH_COLUMN]
    input_columns = [
        name
        for name in df.schema[PASSTHROUGH_COLUMN].dataType.names
        if name.lower() not in added_columns
    ]
    return df.select(
        *(col(PASSTHROUGH_COLUMN)[name].alias(name) for name in input_columns),
        *added_columns,
    )
