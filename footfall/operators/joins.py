"""Skew-aware joins that salt hot keys.

Adaptive query execution (AQE) splits a partition by its compressed input size. That misses keys
with small input but huge output, and large numbers of duplicate rows, which compress to almost
nothing. These joins salt a hot key's left rows and replicate its right rows for every salt value.
"""

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    to_json,
    when,
    xxhash64,
)

from footfall.storage.scratch import materialize

JOIN_ROWS_PER_SHARD = 512
LOOKUP_ROWS_PER_SHARD = 200
MAX_HOT_KEYS = 1000
MAX_SHARDS = 10_000
MAX_BROADCAST_BYTES = 64 * 1024 * 1024


def _salt_hot_keys(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    hot_keys: DataFrame,
    salt: Column,
) -> tuple[DataFrame, DataFrame]:
    """Salt `left` and replicate `right` by `_shard`, given each hot key's number of `_shards`."""
    num_shards = coalesce("_shards", lit(1))
    salted = left.join(hot_keys, list(keys), "left").select(
        *left.columns, pmod(salt, num_shards).alias("_shard")
    )
    replicated = right.join(hot_keys, list(keys), "left").select(
        *right.columns, explode(sequence(lit(0), num_shards - 1)).alias("_shard")
    )
    return salted, replicated


def balanced_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    rows_per_shard: int = JOIN_ROWS_PER_SHARD,
) -> DataFrame:
    """Join many-to-many, matching each right row with about `rows_per_shard` left rows per task.

    `left` must have distinct rows. It is read more than once and should be cheap to recompute.
    """
    hot_keys = (
        left.groupBy(*keys)
        .agg(ceil(F.count("*") / rows_per_shard).alias("_shards"))
        .filter(col("_shards") > 1)
    )
    if hot_keys.isEmpty():
        return left.join(right, list(keys))
    salted, replicated = _salt_hot_keys(
        left, right, keys, materialize(hot_keys), xxhash64(*left.columns)
    )
    # An explicit partition count stops AQE from coalescing the shards.
    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted_keys = [*keys, "_shard"]
    return (
        salted.repartition(num_partitions, *salted_keys)
        .join(replicated.repartition(num_partitions, *salted_keys), salted_keys)
        .drop("_shard")
    )


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    counts: DataFrame | None = None,
    rows_per_shard: int = LOOKUP_ROWS_PER_SHARD,
    how: str = "inner",
) -> DataFrame:
    """Run a many-to-one inner or left join that salts hot keys, spreading even duplicate rows.

    `counts` holds the row `count` per key. If it is omitted, `df` is read twice and should be cheap
    to recompute. Only the top `MAX_HOT_KEYS` keys are salted, which bounds the list of hashes
    embedded in the query plan; any other key has under 0.1% of the rows.
    """
    if counts is None:
        counts = df.groupBy(*keys).count()
    hash_expr = xxhash64(*(col(key).cast(dict(lookup.dtypes)[key]) for key in keys))
    hot_keys = counts.filter(col("count") > rows_per_shard).select(hash_expr, "count")
    hashes_by_shard_count = defaultdict(list)
    for key_hash, count in (
        hot_keys.orderBy(desc("count")).limit(MAX_HOT_KEYS).collect()
    ):
        hashes_by_shard_count[
            min(1 << (count // rows_per_shard).bit_length(), MAX_SHARDS)
        ].append(key_hash)
    if not hashes_by_shard_count:
        return df.join(lookup, list(keys), how)

    shard_cases = (
        when(hash_expr.isin(hashes), n) for n, hashes in hashes_by_shard_count.items()
    )
    num_shards = coalesce(*shard_cases, lit(1))
    salt = xxhash64(spark_partition_id(), *df.columns)
    salted = df.withColumn("_shard", pmod(salt, num_shards).cast("int"))
    replicated = lookup.withColumn("_shard", explode(sequence(lit(0), num_shards - 1)))
    return salted.join(replicated, [*keys, "_shard"], how).drop("_shard")


def dimension_join(
    df: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    max_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Join many-to-one: broadcast `dimension` if it fits in `max_bytes`, else use `lookup_join`."""
    row_bytes = octet_length(to_json(struct("*")))
    if (dimension.agg(F.sum(row_bytes)).first()[0] or 0) <= max_bytes:
        return df.join(broadcast(dimension), list(keys))
    return lookup_join(materialize(df), dimension, keys)
