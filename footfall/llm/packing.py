"""Pack document pieces into training sequences with minimal padding.

Only the length histogram is collected to the driver. The resulting plan maps the n-th piece of
each length to a position, so placement only needs a ranking and a broadcast join with the plan.
"""

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    row_number,
    rpad,
    sort_array,
    struct,
    when,
    xxhash64,
)

from footfall.functions.columns import nested_literal
from footfall.llm.batches import limit_arrow_batch_size
from footfall.llm.packing_plan import Layout, plan_layouts
from footfall.llm.rows import PASSTHROUGH_COLUMN, pack_passthrough, unpack_passthrough
from footfall.llm.tokens import ID_BYTES
from footfall.storage.scratch import materialize

WINDOW = 2048

_PIECES_PER_SHARD = 200
_MAX_SHARDS = 100_000
_RUN_COLUMNS = (
    "length",
    "first_rank",
    "n_pieces",
    "per_sequence",
    "first_sequence",
    "first_offset",
)


def _iter_layout_runs(layouts: list[Layout]) -> Iterator[dict]:
    """Yield the rank range and starting position for each piece length in each layout."""
    next_rank, sequence_id = Counter(), 0
    for piece_counts, repeats in layouts:
        offset = 0
        for length, count in piece_counts.items():
            run = length, next_rank[length], count * repeats, count, sequence_id, offset
            yield dict(zip(_RUN_COLUMNS, run))
            next_rank[length] += count * repeats
            offset += count * length
        sequence_id += repeats


def _rank_pieces(pieces: DataFrame, histogram: np.ndarray) -> DataFrame:
    """Add a zero-based `rank` within each length, sharding frequent lengths to avoid skew."""
    shards_per_length = (
        (histogram // _PIECES_PER_SHARD + 1).clip(max=_MAX_SHARDS).tolist()
    )
    shard = pmod("lot", nested_literal(shards_per_length, "array<int>")[col("length")])
    pieces = pieces.withColumn("shard", shard)
    running_total = F.sum("count").over(Window.partitionBy("length").orderBy("shard"))
    shard_sizes = pieces.groupBy("length", "shard").count()
    shard_offsets = shard_sizes.select(
        "length", "shard", (running_total - col("count")).alias("earlier")
    )
    rank_in_shard = row_number().over(
        Window.partitionBy("length", "shard").orderBy("lot", PASSTHROUGH_COLUMN)
    )
    ranked = pieces.join(shard_offsets, ["length", "shard"])
    return ranked.withColumn("rank", col("earlier") + rank_in_shard - 1)


def pack_pieces(
    pieces: DataFrame, window: int = WINDOW, depth: int = 4, sizes: int = 256
) -> DataFrame:
    """Assign each piece a zero-based `sequence_id` and an `offset` within it, leaving no gaps.

    Raises ValueError if any `length` is null or outside 1 to `window`. Pieces of equal length are
    assigned by row hash, so the result is independent of input order. Duplicate rows each get
    their own position. `depth` and `sizes` bound the combinations that the solver considers.
    """
    row_hash = xxhash64(struct("*")).alias("lot")
    with limit_arrow_batch_size(pieces.sparkSession):
        pieces = materialize(
            pieces.select(pack_passthrough(), col("length").cast("bigint"), row_hash)
        )
    length_or_zero = when(col("length").between(1, window), col("length")).otherwise(0)
    histogram = np.zeros(window + 1, np.int64)
    for length, count in pieces.groupBy(length_or_zero).count().collect():
        histogram[length] = count
    if histogram[0]:
        raise ValueError(f"{histogram[0]} pieces have no length from 1 to {window}")

    solved, residual = plan_layouts(histogram, depth, sizes)
    schema = pa.schema(dict.fromkeys(_RUN_COLUMNS, pa.int64()))
    runs = pa.Table.from_pylist(list(_iter_layout_runs(solved + residual)), schema)
    runs = broadcast(pieces.sparkSession.createDataFrame(runs))
    placed = _rank_pieces(pieces, histogram).join(runs, "length")
    placed = placed.filter("rank - first_rank BETWEEN 0 AND n_pieces - 1").selectExpr(
        PASSTHROUGH_COLUMN,
        "first_sequence + (rank - first_rank) div per_sequence AS sequence_id",
        "first_offset + (rank - first_rank) % per_sequence * length AS offset",
    )
    return unpack_passthrough(placed)


def assemble_sequences(
    packed_pieces: DataFrame, window: int = WINDOW, pad_id: int = 0
) -> DataFrame:
    """Build one training row per sequence: `ids` padded to `window`, `doc_ids` and `lengths`."""
    parts = sort_array(collect_list(struct("offset", "doc_id", "length", "ids")))
    sequences = packed_pieces.groupBy("sequence_id").agg(parts.alias("parts"))
    ids = aggregate("parts.ids", lit(b""), lambda acc, piece: concat(acc, piece))
    padded = rpad(ids, window * ID_BYTES, lit(pad_id.to_bytes(ID_BYTES, "little")))
    return sequences.select(
        "sequence_id",
        padded.alias("ids"),
        col("parts.doc_id").alias("doc_ids"),
        col("parts.length").alias("lengths"),
    )
