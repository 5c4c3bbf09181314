"""Top-k rows, shares of total and exact percentiles within groups of any size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    exists,
    expr,
    row_number,
    shiftright,
    struct,
    try_divide,
    when,
)

from footfall.functions.columns import ColumnOrName
from footfall.operators.joins import lookup_join
from footfall.storage.scratch import materialize

_BAND_BITS = 16


def top_k(
    df: DataFrame, k: int, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the first `k` rows of each group, numbered by `position`. Ties add no extra rows.

    Spark also applies the limit before the shuffle, so a hot key shuffles only `k` rows per task.
    """
    position = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("position", position).filter(col("position") <= k)


def with_share(df: DataFrame, output_col: str, value_col: str, key: str) -> DataFrame:
    """Add `output_col` with each row's fraction of its group's `value_col` total.

    The totals are aggregated and joined back, as a window would put a whole group in one task.
    """
    # Wrap the key in a struct to make the join null-safe.
    keyed = materialize(df).withColumn("_key", struct(key))
    totals = keyed.groupBy("_key").agg(F.sum(value_col).alias("_total"))
    joined = lookup_join(keyed, totals, ["_key"])
    return joined.select(*df.columns, try_divide(value_col, "_total").alias(output_col))


def exact_percentiles(
    df: DataFrame, key: str, value_col: str, percentiles: Mapping[str, int]
) -> DataFrame:
    """Compute the `count` and named nearest-rank percentiles of a 32-bit integer column per key.

    Uses a histogram instead of a full sort. Counts per band of 65,536 values show which band holds
    each rank, and only those bands are searched, so no window has more than 65,536 rows.
    """
    non_null = df.filter(col(key).isNotNull() & col(value_col).isNotNull())
    histogram = materialize(
        non_null.groupBy(key, value_col).agg(count("*").alias("_rows"))
    )
    histogram = histogram.withColumn("_band", shiftright(value_col, _BAND_BITS))
    ranks = {
        name: expr(f"(`count` * {percent} + 99) div 100")
        for name, percent in percentiles.items()
    }

    key_window = Window.partitionBy(key)
    bands = histogram.groupBy(key, "_band").agg(F.sum("_rows").alias("_in_band"))
    bands = bands.withColumns(
        {
            "count": F.sum("_in_band").over(key_window),
            "_through": F.sum("_in_band").over(key_window.orderBy("_band")),
        }
    ).withColumn("_before", col("_through") - col("_in_band"))
    contains_rank = exists(
        array(*ranks.values()),
        lambda rank: rank.between(col("_before") + 1, col("_through")),
    )

    band_window = Window.partitionBy(key, "_band").orderBy(value_col)
    ranked = histogram.join(bands.filter(contains_rank), [key, "_band"]).withColumn(
        "_rank", col("_before") + F.sum("_rows").over(band_window)
    )
    percentile_cols = [
        F.min(when(col("_rank") >= rank, col(value_col))).alias(name)
        for name, rank in ranks.items()
    ]
    return ranked.groupBy(key, "count").agg(*percentile_cols)
