"""Near-duplicate detection using LSH banding of DartMinHash signatures.

Each text is represented as a weighted set of lowercase word shingles. A shingle that occurs n
times has weight 1 + ln n, so a repeated line cannot dominate. Two texts share an edge if their
weighted Jaccard similarity meets the threshold, and each connected component is a duplicate class.
Signatures only generate candidate pairs: every edge is verified against the full texts.

Buckets are never capped or expanded into all pairs:

1. Exact duplicates are collapsed before banding.
2. Bucket members are compared with a representative member (the pivot), resolving most classes.
3. If a bucket still contains several classes, an exact prefix filter finds the edges between
   them. It skips pairs from the same class and pairs with too little overlap.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_xor,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    first,
    length,
    make_valid_utf8,
    struct,
    xxhash64,
)

from footfall.llm.batches import limit_arrow_batch_size
from footfall.llm.dart_minhash import compute_signatures
from footfall.llm.rows import (
    PASSTHROUGH_COLUMN,
    pack_passthrough,
    select_passthrough,
    text_or_empty,
)
from footfall.llm.words import (
    as_bytes,
    ngram_hashes,
    group_indices,
    splitmix64,
    batch_slices,
    split_words,
)
from footfall.operators.communities import connected_components
from footfall.operators.joins import balanced_join, lookup_join
from footfall.operators.ranking import top_k
from footfall.storage.scratch import materialize, work_folder

MAX_BROADCAST_IDS = 4_000_000
_FLOAT_TOLERANCE = 1e-9

WeightedShingles = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and MinHash signature settings for near-duplicate detection.

    Uses the largest band size whose false negative rate at the threshold is at most `miss_rate`.
    The defaults give 32 bands of 5 hash values.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    signature_size: int = 160
    miss_rate: float = 1e-5

    def band_size(self) -> int:
        """Return the number of hash values per LSH band."""
        for size in range(self.signature_size, 0, -1):
            if (1 - self.threshold**size) ** (
                self.signature_size // size
            ) <= self.miss_rate:
                return size
        raise ValueError("the signature is too short for this threshold and miss rate")

    def bags(self, texts: pa.Array) -> list[WeightedShingles]:
        """Return each text's sorted shingle hashes and their weights.

        A non-empty text with fewer than `shingle_words` words becomes a single shingle.
        """
        words = split_words(as_bytes(pc.utf8_lower(texts)))
        *_, ngrams = ngram_hashes(words, self.shingle_words)
        doc_ngrams = np.split(ngrams, np.cumsum(words.lengths)[:-1])
        doc_shingles = (
            hashes[min(self.shingle_words, len(hashes)) - 1 :] for hashes in doc_ngrams
        )
        shingle_counts = (
            np.unique(hashes, return_counts=True) for hashes in doc_shingles
        )
        return [(shingles, 1 + np.log(counts)) for shingles, counts in shingle_counts]

    def sketch(self, text: Column) -> Column:
        """Return a struct of the weighted shingle set's 128-bit `digest` and its LSH `buckets`."""
        band_size = self.band_size()
        bands = self.signature_size // band_size

        def compute_sketches(texts: pa.Array) -> pa.Array:
            digests, buckets = [], []
            for chunk in batch_slices(texts, size=1 << 18, row_cost=4096):
                bags = self.bags(texts[chunk])
                digests += [xxhash.xxh3_128_digest(b"".join(bag)) for bag in bags]
                hashes = compute_signatures(*_flatten(bags), bands * band_size)
                buckets += list(
                    splitmix64(hashes.view("u8")).reshape(-1, bands, band_size).sum(2)
                )
            buckets = pa.array([doc_buckets.view(np.int64) for doc_buckets in buckets])
            return pa.StructArray.from_arrays(
                [pa.array(digests), buckets], ["digest", "buckets"]
            )

        return arrow_udf(compute_sketches, "digest binary, buckets array<bigint>")(text)

    def between(self, left: Column, right: Column) -> Column:
        """Return the exact weighted Jaccard similarity of two texts, or 1 if neither has words."""

        def compute_similarities(
            left_texts: pa.Array, right_texts: pa.Array
        ) -> pa.Array:
            scores = []
            for chunk in batch_slices(left_texts, row_cost=4096):
                scores += map(
                    _jaccard,
                    self.bags(left_texts[chunk]),
                    self.bags(right_texts[chunk]),
                )
            return pa.array(scores, pa.float64())

        return arrow_udf(compute_similarities, "double")(left, right)


def _flatten(bags: list[WeightedShingles]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    shingles, weights = zip(*bags)
    return (
        np.concatenate(shingles),
        np.concatenate(weights),
        np.array(list(map(len, shingles))),
    )


def _jaccard(left: WeightedShingles, right: WeightedShingles) -> float:
    _, l_idx, r_idx = np.intersect1d(
        left[0], right[0], assume_unique=True, return_indices=True
    )
    intersection = np.minimum(left[1][l_idx], right[1][r_idx]).sum()
    union = left[1].sum() + right[1].sum() - intersection
    return intersection / union if union else 1.0


def _bucket_members(distinct: DataFrame, folder: str) -> DataFrame:
    """Return `bucket`, `node` and `pivot` for every member of a bucket with multiple nodes.

    The pivot is the member whose buckets have the largest total size. This favours the least
    edited copy or, among texts that share a passage, the one with the least additional content.
    """
    banded = distinct.select("node", explode("buckets").alias("bucket"))
    shared_buckets = materialize(
        banded.groupBy("bucket").count().filter("count > 1"), folder
    )
    nodes = lookup_join(banded, shared_buckets, ["bucket"], shared_buckets).groupBy(
        "node"
    )
    nodes = nodes.agg(
        collect_list("bucket").alias("buckets"), F.sum("count").alias("company")
    )
    members = materialize(nodes, folder).withColumn("bucket", explode("buckets"))
    pivots = members.groupBy("bucket").agg(
        F.max(struct("company", "node")).node.alias("pivot")
    )
    members = lookup_join(
        members.select("bucket", "node"), pivots, ["bucket"], shared_buckets
    )
    return materialize(members, folder)


def _materialize_node_texts(
    texts: DataFrame, nodes: DataFrame, folder: str
) -> DataFrame:
    """Materialize the texts of `nodes`, broadcasting small ID sets to avoid a corpus shuffle."""
    nodes = materialize(nodes.select("node").distinct(), folder)
    if nodes.count() <= MAX_BROADCAST_IDS:
        nodes = broadcast(nodes)
    return materialize(texts.join(nodes, "node", "semi").distinct(), folder)


def _confirmed(
    pairs: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Filter distinct candidate pairs (`a`, `b`) to those that meet the similarity threshold."""
    joined = pairs
    for key, text_col in (("a", "left"), ("b", "right")):
        joined = lookup_join(
            joined, texts.toDF(key, text_col), [key], pairs.groupBy(key).count()
        )
    score = similarity.between(col("left"), col("right"))
    return joined.filter(score >= similarity.threshold - _FLOAT_TOLERANCE).select(
        "a", "b"
    )


def _unresolved_nodes(members: DataFrame, roots: DataFrame) -> DataFrame:
    """Return `node` and `root` for nodes that share a bucket with a node from another class.

    Pivots are excluded because they have already been compared with every member of their bucket.
    """
    labelled = members.filter("node != pivot").join(roots, "node", "left")
    labelled = labelled.select("bucket", "node", coalesce("root", "node").alias("root"))
    bucket_stats = labelled.groupBy("bucket").agg(
        count("*").alias("count"), (F.min("root") < F.max("root")).alias("mixed")
    )
    unresolved = lookup_join(
        labelled, bucket_stats.filter("mixed"), ["bucket"], bucket_stats
    )
    return unresolved.select("node", "root").distinct()


def _explode_shingles(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Explode each text into one row per shingle, including the text's `total` weight."""

    def explode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in batch_slices(batch["text"]):
                shingles, weights, lengths = _flatten(
                    similarity.bags(batch["text"][chunk])
                )
                doc_indices = group_indices(lengths)
                yield pa.record_batch(
                    {
                        "node": batch["node"][chunk].take(doc_indices),
                        "root": batch["root"][chunk].take(doc_indices),
                        "total": np.bincount(doc_indices, weights)[doc_indices].astype(
                            float
                        ),
                        "shingle": shingles.view(np.int64),
                        "weight": weights,
                    }
                )

    schema = "node bigint, root bigint, total double, shingle bigint, weight double"
    return texts.mapInArrow(explode_batches, schema)


def _build_prefix_index(
    shingles: DataFrame, threshold: float, folder: str
) -> DataFrame:
    """Index each node by the passages that could be the rarest one it shares with a similar node.

    A `passage` groups all shingles that occur in the same set of nodes. Only passages spanning
    multiple classes are considered. `reach` is the maximum total weight another node can have and
    still meet the threshold, assuming the two share no rarer passage.
    """
    shingle_stats = shingles.groupBy("shingle").agg(
        count("*").alias("count"),
        bit_xor(xxhash64("node")).alias("passage"),
        (F.min("root") < F.max("root")).alias("mixed"),
    )
    shingle_stats = materialize(shingle_stats.filter("count > 1"), folder)
    cross_class = lookup_join(
        shingles, shingle_stats.filter("mixed"), ["shingle"], shingle_stats
    )
    passages = cross_class.repartition("node").groupBy(
        "node", "root", "total", "count", "passage"
    )
    frequency_window = Window.partitionBy("node", "total").orderBy(
        desc("count"), "passage"
    )
    suffix_weight = F.sum(F.sum("weight")).over(frequency_window) * (
        1 + _FLOAT_TOLERANCE
    )
    return (
        passages.agg(suffix_weight.alias("rest"))
        .filter(col("rest") >= threshold * col("total"))
        .withColumn("reach", col("rest") * (1 + 1 / threshold) - col("total"))
        .select("passage", "node", "root", "total", "reach")
    )


def _cross_class_pairs(prefixes: DataFrame, folder: str) -> DataFrame:
    """Generate candidate pairs of nodes from different classes that share a passage.

    Each node's total weight must be within the other's `reach`. Only nodes outside a passage's
    largest class are used on the probe side of the join.
    """
    class_stats = prefixes.groupBy("passage", "root").agg(
        count("*").alias("count"),
        F.min("total").alias("total"),
        F.max("reach").alias("reach"),
    )
    passage_stats = class_stats.groupBy("passage").agg(
        F.max(struct("count", "root")).root.alias("largest"),
        F.min("total").alias("lightest"),
        F.max("reach").alias("widest"),
    )
    candidates = lookup_join(prefixes, passage_stats, ["passage"])
    candidates = materialize(
        candidates.filter("reach >= lightest AND total <= widest"), folder
    )
    probes = candidates.filter("root != largest").select(
        "passage", struct("node", "root", "total", "reach").alias("seeker")
    )
    return (
        balanced_join(candidates, probes, ["passage"])
        .filter("root = largest OR root < seeker.root")
        .filter("total <= seeker.reach AND seeker.total <= reach")
        .selectExpr("node AS a", "seeker.node AS b")
        .distinct()
    )


def _find_class_roots(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Map each non-root `node` to its `root`, the smallest node ID in its duplicate class."""
    with work_folder(texts.sparkSession) as folder, limit_arrow_batch_size(
        texts.sparkSession
    ):
        sketches = texts.select("node", similarity.sketch(col("text")).alias("sketch"))
        sketches = materialize(sketches, folder).select("node", "sketch.*")
        distinct_sketches = sketches.groupBy("digest").agg(
            F.min("node").alias("node"),
            first("buckets").alias("buckets"),
            count("*").alias("count"),
        )
        distinct_sketches = materialize(distinct_sketches, folder)
        dup_groups = distinct_sketches.filter("count > 1").selectExpr(
            "digest", "node AS b", "count"
        )
        dup_edges = lookup_join(
            sketches.selectExpr("digest", "node AS a"),
            dup_groups,
            ["digest"],
            dup_groups,
        )

        members = _bucket_members(distinct_sketches, folder)
        texts = _materialize_node_texts(texts, members, folder)
        pivot_pairs = members.filter("node != pivot").selectExpr(
            "node AS a", "pivot AS b"
        )
        edges = _confirmed(
            materialize(pivot_pairs.distinct(), folder), texts, similarity
        )
        roots = connected_components(edges.union(dup_edges.select("a", "b")))

        unresolved = materialize(_unresolved_nodes(members, roots), folder)
        if unresolved.isEmpty():
            return roots
        shingles = materialize(
            _explode_shingles(texts.join(unresolved, "node"), similarity), folder
        )
        prefixes = materialize(
            _build_prefix_index(shingles, similarity.threshold, folder), folder
        )
        candidate_pairs = materialize(_cross_class_pairs(prefixes, folder), folder)
        edges = materialize(_confirmed(candidate_pairs, texts, similarity), folder)
        return roots if edges.isEmpty() else connected_components(edges.union(roots))


def _assign_node_ids(docs: DataFrame) -> DataFrame:
    node = col("doc_id").cast("bigint").alias("node")
    texts = docs.select(node, make_valid_utf8(text_or_empty()).alias("text"))
    return texts.filter("node IS NOT NULL")


def duplicate_classes(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's `doc_id` and `class_id`, the smallest ID in its duplicate class.

    The similarity threshold is inclusive. All texts with no words, including nulls, form one
    class, as do rows that share an ID. Rows with a null ID get a null `class_id`.
    """
    roots = _find_class_roots(_assign_node_ids(docs), similarity).toDF("doc_id", "root")
    classes = docs.select("doc_id").join(roots, "doc_id", "left")
    return classes.select("doc_id", coalesce("root", "doc_id").alias("class_id"))


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest ID in each duplicate class, preserving the input columns.

    Ties on ID are broken by the longest text. Rows with a null ID are always kept.
    """
    duplicate_ids = _find_class_roots(_assign_node_ids(docs), similarity).selectExpr(
        "node AS doc_id"
    )
    packed_df = docs.select(
        "doc_id", length(text_or_empty()).alias("length"), pack_passthrough()
    )
    canonical_df = packed_df.filter("doc_id IS NOT NULL").join(
        duplicate_ids, "doc_id", "anti"
    )
    order_by = [desc("length"), col(PASSTHROUGH_COLUMN)["text"]]
    null_id_df = packed_df.filter("doc_id IS NULL")
    return select_passthrough(top_k(canonical_df, 1, ["doc_id"], order_by)).union(
        select_passthrough(null_id_df)
    )
