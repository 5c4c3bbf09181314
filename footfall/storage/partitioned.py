"""Partitioned Parquet writers that avoid small files and single-task writes of large partitions."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, spark_partition_id

_SALT_BUCKETS = 16
_ROWS_PER_PAGE = 1000


def write_partitioned(df: DataFrame, path: str, *partition_cols: str) -> None:
    """Write a DataFrame as Parquet, partitioned by `partition_cols`.

    Late-arriving data spreads each input split over many days, so rows are rebalanced to avoid
    small files. Spark splits skewed partitions only by compressed size, which underestimates runs
    of identical rows, so the shuffle key is also salted. Small shuffle partitions are coalesced.
    """
    salted = df.withColumn("_lane", pmod(spark_partition_id(), lit(_SALT_BUCKETS)))
    rebalanced = salted.hint("rebalance", *partition_cols, "_lane").drop("_lane")
    rebalanced.write.partitionBy(*partition_cols).parquet(path)


def write_clustered(
    df: DataFrame, path: str, cluster_col: str, *partition_cols: str
) -> None:
    """Write partitioned Parquet with rows clustered by `cluster_col` in small pages.

    Parquet stores min/max statistics per page, so filters on that column skip non-matching pages.
    """
    sorted_df = df.hint("rebalance", *partition_cols, cluster_col).sortWithinPartitions(
        *partition_cols, cluster_col
    )
    writer = sorted_df.write.option("parquet.page.row.count.limit", _ROWS_PER_PAGE)
    writer.partitionBy(*partition_cols).parquet(path)
