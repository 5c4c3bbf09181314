"""Running aggregates that avoid processing an entire key or table in a single task."""

from collections.abc import Callable, Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, lit, spark_partition_id

from footfall.functions.columns import ColumnOrName, as_column
from footfall.storage.scratch import materialize


def with_running_aggregate(
    df: DataFrame,
    output_col: str,
    agg_func: Callable[[str], Column],
    value_col: ColumnOrName,
    keys: Sequence[str],
    levels: Sequence[Sequence[ColumnOrName]],
) -> DataFrame:
    """Add `output_col`, aggregating `value_col` over the key's strictly preceding rows, or null.

    `levels` is the sort order, split from coarse to fine, such as `[["day"], ["second"]]`. Each
    chunk of the coarser levels is a separate window partition, starting with a carry-in row that
    holds the aggregate of all earlier chunks. `agg_func` must therefore be its own combiner: sum,
    min or max. Taking the max of a struct that starts with the sort columns gives an as-of join.

    `df` is read twice and should be cheap to recompute.
    """
    *outer_levels, order_by = levels
    partition_cols = [*keys, *chain.from_iterable(outer_levels)]
    df = df.withColumns({"_value": as_column(value_col), "_carried": lit(False)})
    if outer_levels:
        totals = df.groupBy(*partition_cols).agg(agg_func("_value").alias("_total"))
        carry_in = (
            with_running_aggregate(
                totals, "_before", agg_func, "_total", keys, outer_levels
            )
            .filter(col("_before").isNotNull())
            .select(
                *partition_cols,
                col("_before").alias("_value"),
                lit(True).alias("_carried")
            )
        )
        df = df.unionByName(carry_in, allowMissingColumns=True)
    preceding_window = (
        Window.partitionBy(*partition_cols)
        .orderBy(desc("_carried"), *order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    aggregated = df.withColumn(output_col, agg_func("_value").over(preceding_window))
    return aggregated.filter(~col("_carried")).drop("_value", "_carried")


def cumulative_sum(
    df: DataFrame,
    output_col: str,
    value_col: ColumnOrName,
    order_by: Sequence[ColumnOrName],
    scratch_dir: str | None = None,
) -> DataFrame:
    """Add `output_col` with the global running sum of `value_col`, including the current row.

    The result reads a range-partitioned copy of `df`, materialized under `scratch_dir` if given.
    """
    # Range boundaries are sampled, so materialize the partitioning to keep both reads consistent.
    partitioned = materialize(
        df.repartitionByRange(*order_by).withColumn("_range", spark_partition_id()),
        scratch_dir,
    )
    prefix_sums = with_running_aggregate(
        partitioned,
        output_col,
        F.sum,
        value_col,
        keys=[],
        levels=[["_range"], order_by],
    )
    return prefix_sums.withColumn(
        output_col, coalesce(output_col, lit(0)) + as_column(value_col)
    ).drop("_range")


def running_distinct(df: DataFrame, key: str, value_col: str) -> DataFrame:
    """Compute the cumulative distinct count of `value_col` for each key, in ascending key order."""
    # Grouping sets give both the distinct keys and each value's first key in one pass.
    first_seen = df.groupingSets([[key], [value_col]], key, value_col).agg(
        F.min(key).alias("_first")
    )
    new_counts = first_seen.groupBy(col("_first").alias(key)).agg(
        count(value_col).alias("_new")
    )
    return cumulative_sum(new_counts, "running_distinct", "_new", [key]).drop("_new")
