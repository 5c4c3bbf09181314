"""Stupid Backoff scoring (Brants et al., "Large Language Models in Machine Translation", 2007).

The model is a count table partitioned by n-gram hash, so no task has to load all of it. Scoring
is a join against that table:

1. Documents are hash-partitioned into blocks. Each block is exploded into n-grams and
   pre-aggregated, so even the most frequent n-gram is shuffled only once per block.
2. The n-grams are shuffled to shards by hash. Each shard aggregates its partition of the count
   table and joins it to each block's n-grams.
3. The joined counts are shuffled back to their blocks, where scores are summed per document.

The n-grams for each (block, shard) pair are packed into one row of compressed columns, since one
row per n-gram would be several times larger. Block and shard sizes stay fixed as the corpus grows,
so with many thousands of each, packed rows would shrink to single n-grams. At that scale,
intermediate aggregators (relays) are added. A relay aggregates a coarse hash range over a fixed
number of blocks and looks up the counts for them, which bounds every group's fan-in and fan-out.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    octet_length,
    pmod,
    shiftright,
    spark_partition_id,
    try_divide,
    xxhash64,
)

from footfall.llm.rows import text_or_empty
from footfall.llm.words import (
    Words,
    as_bytes,
    ngram_hashes,
    group_indices,
    offsets_in_group,
    split_words,
)

_NGRAM_SCHEMA = "shard bigint, block bigint, keys array<binary>, counts array<binary>"
_PACKED_TYPE = pa.list_(pa.binary())
_NGRAM_ARROW_SCHEMA = pa.schema(
    {
        "shard": pa.int64(),
        "block": pa.int64(),
        "keys": _PACKED_TYPE,
        "counts": _PACKED_TYPE,
    }
)
_SCORE_SCHEMA = "doc_id bigint, n_words bigint, n_unknown bigint, n_backed_off bigint, log_score double"
_ROW_BYTES = 32


def _compress_byte_planes(values: np.ndarray) -> list[bytes]:
    """Compress each byte plane separately, since high-order bytes compress to almost nothing."""
    planes = values.astype("<u8").view(np.uint8).reshape(-1, 8).T
    num_planes = (int(values.max()).bit_length() + 7) // 8 or 1
    compressor = zstandard.ZstdCompressor(level=1)
    return [compressor.compress(plane.tobytes()) for plane in planes[:num_planes]]


def _decompress_byte_planes(planes: list[bytes]) -> np.ndarray:
    decompressor = zstandard.ZstdDecompressor()
    raw_planes = (
        np.frombuffer(decompressor.decompress(plane), np.uint8) for plane in planes
    )
    return sum(plane.astype(np.int64) << 8 * i for i, plane in enumerate(raw_planes))


def _run_starts(sorted_values: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.diff(sorted_values, prepend=-1))


def _encode_row(
    shard: int, block: int | None, keys: np.ndarray, counts: np.ndarray | None
) -> dict:
    """Pack sorted keys and optional counts into a compressed row, delta-encoding the keys."""
    packed_counts = None if counts is None else _compress_byte_planes(counts)
    packed_deltas = _compress_byte_planes(np.diff(keys, prepend=0))
    return {
        "shard": shard,
        "block": block,
        "keys": packed_deltas,
        "counts": packed_counts,
    }


def _decode_keys(row: dict) -> np.ndarray:
    return np.cumsum(_decompress_byte_planes(row["keys"]))


def _sum_shard(rows: list[dict]) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Return a shard's distinct keys, their total counts, and each row's indices into the keys."""
    keys = [_decode_keys(row) for row in rows]
    distinct_keys, indices = np.unique(np.concatenate(keys), return_inverse=True)
    indices = np.split(indices, np.cumsum(list(map(len, keys)))[:-1])
    counts = np.zeros(len(distinct_keys), np.int64)
    for row, idx in zip(rows, indices):
        if row["counts"]:
            counts[idx] += _decompress_byte_planes(row["counts"])
    return distinct_keys, counts, indices


def _count_shard(shard: pa.Table) -> pa.Table:
    keys, counts, _ = _sum_shard(shard.to_pylist())
    return pa.Table.from_pylist(
        [_encode_row(shard["shard"][0].as_py(), None, keys, counts)],
        _NGRAM_ARROW_SCHEMA,
    )


def _build_count_responses(
    rows: list[dict], counts: np.ndarray, indices: list[np.ndarray]
) -> pa.Table:
    """Build one response per request row, with counts in the order of the requested keys."""
    responses = [
        {
            "shard": row["shard"],
            "block": row["block"],
            "counts": _compress_byte_planes(counts[idx]),
        }
        for row, idx in zip(rows, indices)
        if row["block"] is not None
    ]
    return pa.Table.from_pylist(responses, _NGRAM_ARROW_SCHEMA)


def _decode_count_responses(answers: pa.Table, keys: np.ndarray) -> np.ndarray:
    """Decode lookup responses into counts aligned with the sorted `keys`."""
    shard_counts = map(
        _decompress_byte_planes, answers.sort_by("shard")["counts"].to_pylist()
    )
    counts = np.concatenate([np.zeros(0, np.int64), *shard_counts])
    if len(counts) != len(keys):
        raise RuntimeError(
            "the documents changed between being counted and being scored"
        )
    return counts


def _join_shard(shard: pa.Table) -> pa.Table:
    rows = shard.to_pylist()
    _, counts, indices = _sum_shard(rows)
    return _build_count_responses(rows, counts, indices)


def _route_count_responses(asked: pa.Table, answers: pa.Table) -> pa.Table:
    requests = asked.to_pylist()
    keys, _, indices = _sum_shard(requests)
    return _build_count_responses(
        requests, _decode_count_responses(answers, keys), indices
    )


def _factorize_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    distinct_keys, codes = np.unique(keys, return_inverse=True)
    return distinct_keys, codes.astype(np.int32)


def _in_document_counts(codes: np.ndarray, doc_indices: np.ndarray) -> np.ndarray:
    """Return the within-document frequency at each position of a block's factorized n-grams."""
    sort_keys = np.sort(codes.astype(np.int64) << 32 | np.arange(len(codes)))
    positions = sort_keys.astype(np.int32)
    sort_keys += doc_indices[positions] - positions
    run_lengths = np.diff(_run_starts(sort_keys), append=len(codes))
    counts = np.empty_like(codes)
    counts[positions] = np.repeat(run_lengths, run_lengths)
    return counts


@dataclass(frozen=True)
class BackoffModel:
    """N-gram model of the given `order` that scales scores by `backoff` per dropped context word.

    N-grams are keyed by `key_bits` bits of their hash (at most 62). An unseen n-gram collides with
    a seen one with probability (distinct n-grams) / 2**`key_bits`. Each block holds about
    `block_bytes` of text, and each relay has a fan-in of 2**`relay_bits`.
    """

    order: int = 3
    backoff: float = 0.4
    key_bits: int = 52
    block_bytes: int = 6 << 20
    relay_bits: int = 11

    def count(self, docs: DataFrame) -> DataFrame:
        """Build the n-gram count table (one row per shard) to persist and pass to `score`."""
        blocks, num_blocks = self._blocks(docs)
        first_level, *finer_levels = self._levels(num_blocks)
        ngrams = self._explode(blocks, first_level, counted=True)
        for bits in finer_levels:
            ngrams = self._pass_on(ngrams, bits)
        return ngrams.groupBy("shard").applyInArrow(_count_shard, _NGRAM_SCHEMA)

    def score(self, docs: DataFrame, counts: DataFrame | None = None) -> DataFrame:
        """Score each document against the n-gram counts.

        Returns `doc_id`, `n_words`, `n_unknown`, `n_backed_off`, `log_score` and `perplexity`.
        Without `counts`, scoring is leave-one-out: each row is scored against all other rows,
        including its duplicates.

        `log_score` is the sum of the log10 word scores. Leading words use the available context,
        and an unknown word scores `backoff` times as much as a word seen once. A text with no
        words scores 0 and has null perplexity. IDs are passed through, even if null or duplicated.
        """
        blocks, num_blocks = self._blocks(docs)
        held_out = counts is None
        levels = self._levels(num_blocks, min_shards=1 if held_out else counts.count())
        joined = self._look_up(
            self._explode(blocks, levels[0], counted=held_out), levels, counts
        )
        cogrouped = blocks.groupBy("block").cogroup(joined.groupBy("block"))
        scores = cogrouped.applyInArrow(
            lambda block, answers: self._score_block(block, answers, held_out),
            _SCORE_SCHEMA,
        )
        return scores.withColumn(
            "perplexity", F.pow(10.0, -try_divide("log_score", "n_words"))
        )

    def _blocks(self, docs: DataFrame) -> tuple[DataFrame, int]:
        """Return the documents with an assigned `block` column, and the number of blocks."""
        texts = docs.select(col("doc_id").cast("bigint"), text_or_empty().alias("text"))
        num_bytes = texts.agg(
            F.sum(octet_length("text").cast("bigint") + _ROW_BYTES)
        ).first()[0]
        num_blocks = (num_bytes or 0) // self.block_bytes + 1
        # Salt with the partition ID so a heavily duplicated row does not skew a single block.
        block = pmod(xxhash64("doc_id", "text", spark_partition_id()), lit(num_blocks))
        return texts.withColumn("block", block), num_blocks

    def _levels(self, num_blocks: int, min_shards: int = 1) -> list[int]:
        """Return the key prefix length in bits for each relay level, then for the final shards."""
        bits = (num_blocks - 1).bit_length()
        relay_levels = range(self.relay_bits, bits, self.relay_bits)
        return [*relay_levels, max(bits, (min_shards - 1).bit_length())]

    def _look_up(
        self, ngrams: DataFrame, levels: list[int], counts: DataFrame | None
    ) -> DataFrame:
        """Look up each row's key counts, summed over all of `ngrams` and any stored `counts`."""
        bits, *finer_levels = levels
        if not finer_levels:
            combined = (
                ngrams if counts is None else ngrams.union(self._reshard(counts, bits))
            )
            return combined.groupBy("shard").applyInArrow(_join_shard, _NGRAM_SCHEMA)
        responses = self._look_up(
            self._pass_on(ngrams, finer_levels[0]), finer_levels, counts
        )
        responses = responses.withColumn(
            "coarse", shiftright("shard", finer_levels[0] - bits)
        )
        cogrouped = self._relays(ngrams).cogroup(responses.groupBy("coarse", "block"))
        return cogrouped.applyInArrow(_route_count_responses, _NGRAM_SCHEMA)

    def _relays(self, ngrams: DataFrame) -> GroupedData:
        with_relay = ngrams.withColumn("relay", shiftright("block", self.relay_bits))
        return with_relay.groupBy("shard", "relay")

    def _pass_on(self, ngrams: DataFrame, bits: int) -> DataFrame:
        def merge_requests(asked: pa.Table) -> pa.Table:
            keys, counts, _ = _sum_shard(asked.to_pylist())
            return self._by_shard(asked["relay"][0].as_py(), keys, counts, bits)

        return self._relays(ngrams).applyInArrow(merge_requests, _NGRAM_SCHEMA)

    def _keys(self, words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield a mask of n-gram end positions and the n-gram keys, for n from 0 to `order`.

        The empty n-gram has key 0 and ends at every word, so its count is the corpus word count.
        """
        offsets = offsets_in_group(words.lengths)
        yield offsets >= 0, np.zeros(len(offsets), np.int64)
        for context_length, hashes in enumerate(ngram_hashes(words, self.order)):
            mask = offsets >= context_length
            yield mask, (hashes[mask] >> np.uint64(64 - self.key_bits)).view(
                np.int64
            ).clip(min=1)

    def _by_shard(
        self, block: int | None, keys: np.ndarray, counts: np.ndarray | None, bits: int
    ) -> pa.Table:
        shard_ids = keys >> (self.key_bits - bits)
        runs = (
            slice(*bounds) for bounds in pairwise([*_run_starts(shard_ids), len(keys)])
        )
        rows = [
            _encode_row(
                int(shard_ids[run.start]),
                block,
                keys[run],
                None if counts is None else counts[run],
            )
            for run in runs
        ]
        return pa.Table.from_pylist(rows, _NGRAM_ARROW_SCHEMA)

    def _explode(self, blocks: DataFrame, bits: int, counted: bool) -> DataFrame:
        def explode_block(block: pa.Table) -> pa.Table:
            ngrams = [
                keys for _, keys in self._keys(split_words(as_bytes(block["text"])))
            ]
            keys, counts = np.unique(np.concatenate(ngrams), return_counts=True)
            block_id = block["block"][0].as_py()
            return self._by_shard(block_id, keys, counts if counted else None, bits)

        return blocks.groupBy("block").applyInArrow(explode_block, _NGRAM_SCHEMA)

    def _reshard(self, counts: DataFrame, bits: int) -> DataFrame:
        def split_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for row in (row for batch in batches for row in batch.to_pylist()):
                shards = self._by_shard(
                    None,
                    _decode_keys(row),
                    _decompress_byte_planes(row["counts"]),
                    bits,
                )
                yield from shards.to_batches()

        return counts.select("keys", "counts").mapInArrow(split_shards, _NGRAM_SCHEMA)

    def _score_block(
        self, block: pa.Table, answers: pa.Table, held_out: bool
    ) -> pa.Table:
        words = split_words(as_bytes(block["text"]))
        doc_indices = group_indices(words.lengths).astype(np.int32)
        masks, keys, codes = zip(
            *((mask, *_factorize_keys(k)) for mask, k in self._keys(words))
        )
        lookup_keys = np.sort(np.concatenate(keys))
        lookup_keys = lookup_keys[np.diff(lookup_keys, prepend=-1) > 0]
        counts = _decode_count_responses(answers, lookup_keys)
        counts = [
            counts[np.searchsorted(lookup_keys, ngram_keys)] for ngram_keys in keys
        ]
        del lookup_keys, keys

        def get_ngram_counts(n: int) -> np.ndarray:
            in_doc_counts = (
                _in_document_counts(codes[n], doc_indices[masks[n]]) if held_out else 0
            )
            ngram_counts = np.zeros(len(doc_indices), np.int64)
            ngram_counts[masks[n]] = counts[n][codes[n]] - in_doc_counts
            return ngram_counts

        context_counts = get_ngram_counts(0).clip(min=1)
        scores = 1 / context_counts
        is_backed_off = np.zeros(len(doc_indices), bool)
        for n in range(1, self.order + 1):
            ngram_counts = get_ngram_counts(n)
            is_unseen = masks[n] & (ngram_counts == 0)
            if n == 1:
                is_unknown_word = is_unseen
            is_backed_off |= is_unseen
            scores[is_unseen] *= self.backoff
            np.divide(ngram_counts, context_counts, out=scores, where=ngram_counts > 0)
            context_counts = np.roll(ngram_counts, 1).clip(min=1)

        def sum_by_document(values: np.ndarray, dtype: type) -> np.ndarray:
            return np.bincount(doc_indices, values, len(words.lengths)).astype(dtype)

        return pa.table(
            {
                "doc_id": block["doc_id"],
                "n_words": words.lengths,
                "n_unknown": sum_by_document(is_unknown_word, np.int64),
                "n_backed_off": sum_by_document(is_backed_off, np.int64),
                "log_score": sum_by_document(np.log10(scores), np.float64),
            }
        )
