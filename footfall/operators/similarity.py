"""Exact Jaccard similarity self-join, using prefix filtering to prune candidate pairs."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    least,
    lit,
    row_number,
    xxhash64,
)

from footfall.operators.joins import balanced_join, lookup_join
from footfall.storage.scratch import materialize, work_folder

# Sets up to this size use item-pair signatures, which are far more selective than single
# items. Larger sets would generate too many pairs.
SMALL_SET_SIZE = 32


def _suffix_columns(df: DataFrame, suffix: str, *keep: str) -> DataFrame:
    return df.toDF(
        *(name if name in keep else f"{name}_{suffix}" for name in df.columns)
    )


def _meets_jaccard_threshold(overlap: Column, threshold: Fraction) -> Column:
    union_size = col("size_a") + col("size_b") - overlap
    return overlap * threshold.denominator >= union_size * threshold.numerator


def _rank_items_by_rarity(
    members: DataFrame, owners: DataFrame, work_dir: str
) -> DataFrame:
    """Rank the items of each distinct set by ascending global frequency, as `place`."""
    item_counts = materialize(members.groupBy("item").count(), work_dir)
    items = members.join(owners, "owner").select("set", "size", "item").distinct()
    rarity_window = Window.partitionBy("set").orderBy("count", "item")
    return lookup_join(items, item_counts, ["item"], item_counts).select(
        "set", "size", "item", row_number().over(rarity_window).alias("place")
    )


def _prefix_signatures(
    items: DataFrame, threshold: Fraction, small_set_size: int
) -> DataFrame:
    """Build candidate join keys by hashing one or two items from each set's prefix.

    Similar sets are guaranteed to share the signature of their one or two rarest common items.
    `at_most` is an upper bound on the overlap of two sets whose common items start with the
    signature.
    """
    size = col("size")

    def prefix_items(signature_length: int) -> DataFrame:
        bounded = items.withColumn("at_most", size - col("place") + signature_length)
        return bounded.filter(
            col("at_most") * threshold.denominator >= size * threshold.numerator
        )

    preceding_window = (
        Window.partitionBy("set")
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    pair_signatures = (
        prefix_items(2)
        .filter(size <= small_set_size)
        .withColumn("rarer", collect_list("item").over(preceding_window))
        .withColumn("first", explode("rarer"))
        .select(xxhash64("first", "item").alias("signature"), "set", "size", "at_most")
    )
    may_match_large = (
        size * threshold.denominator > small_set_size * threshold.numerator
    )
    single_signatures = (
        prefix_items(1)
        .filter(may_match_large)
        .select(xxhash64("item"), "set", "size", "at_most")
    )
    return pair_signatures.union(single_signatures)


def _similar_distinct_sets(
    items: DataFrame, threshold: Fraction, small_set_size: int, work_dir: str
) -> DataFrame:
    signatures = materialize(
        _prefix_signatures(items, threshold, small_set_size), work_dir
    )
    pair_cols = ["set_a", "set_b", "size_a", "size_b"]
    # The smaller set must be able to match a set of its own size, so index a much shorter prefix.
    size = col("size")
    max_overlap = col("at_most")
    in_index_prefix = (
        max_overlap * threshold.denominator
        >= (2 * size - max_overlap) * threshold.numerator
    )
    index_signatures = _suffix_columns(
        signatures.filter(in_index_prefix), "a", "signature"
    )
    candidates = (
        balanced_join(
            _suffix_columns(signatures, "b", "signature"),
            index_signatures,
            ["signature"],
        )
        .filter("size_a < size_b OR (size_a = size_b AND set_a < set_b)")
        .filter(_meets_jaccard_threshold(least("at_most_a", "at_most_b"), threshold))
        .select(*pair_cols)
        .distinct()
    )
    return (
        candidates.join(items.selectExpr("set AS set_a", "item"), "set_a")
        .join(items.selectExpr("set AS set_b", "item"), ["set_b", "item"])
        .groupBy(*pair_cols)
        .agg(count("*").alias("shared"))
        .filter(_meets_jaccard_threshold(col("shared"), threshold))
    )


def similar_sets(
    members: DataFrame,
    threshold: float,
    min_size: int,
    small_set_size: int = SMALL_SET_SIZE,
) -> DataFrame:
    """Return all owner pairs whose item sets have a Jaccard similarity of at least `threshold`.

    `members` has `owner` and `item` columns. The result has `owner_a` < `owner_b`, the `shared`
    item count and the `similarity`. Identical sets are deduplicated by a 128-bit fingerprint and
    compared once. With prefix filtering, a frequent item generates a candidate pair only if the
    smaller set consists almost entirely of items that are at least as frequent.
    """
    exact_threshold = Fraction(str(threshold))
    if not 1 < exact_threshold * min_size or exact_threshold > 1:
        raise ValueError(
            "threshold must be at most 1, and threshold times min_size above 1"
        )
    fingerprint_parts = [F.hex(bit_xor(xxhash64(lit(seed), "item"))) for seed in (0, 1)]
    with work_folder(members.sparkSession) as work_dir:
        members = materialize(
            members.select("owner", "item").dropna().distinct(), work_dir
        )
        owners = materialize(
            members.groupBy("owner")
            .agg(
                concat_ws(":", *fingerprint_parts).alias("set"),
                count("*").alias("size"),
            )
            .filter(col("size") >= min_size)
        )
        duplicate_sets = owners.groupBy("set", "size").count().filter("count > 1")
        identical_pairs = duplicate_sets.select("set", "set", "size", "size", "size")
        items = materialize(_rank_items_by_rarity(members, owners, work_dir), work_dir)
        set_pairs = materialize(
            _similar_distinct_sets(
                items, exact_threshold, small_set_size, work_dir
            ).union(identical_pairs)
        )

    owners_a, owners_b = (_suffix_columns(owners.drop("size"), side) for side in "ab")
    owner_pairs = balanced_join(
        owners_b, balanced_join(owners_a, set_pairs, ["set_a"]), ["set_b"]
    )
    return owner_pairs.filter("set_a != set_b OR owner_a < owner_b").selectExpr(
        "least(owner_a, owner_b) AS owner_a",
        "greatest(owner_a, owner_b) AS owner_b",
        "shared",
        "shared / (size_a + size_b - shared) AS similarity",
    )
