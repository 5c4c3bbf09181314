"""Vectorized word splitting and n-gram hashing over text batches, for use in executor tasks."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

_MAX_VECTORIZED_BYTES = 24
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class Words(NamedTuple):
    """Flat arrays of the words in a text batch, in order, with the word count of each text."""

    data: np.ndarray
    starts: np.ndarray
    hashes: np.ndarray
    lengths: np.ndarray


def as_bytes(texts: pa.Array) -> list[bytes]:
    """Return the UTF-8 bytes of each text, treating nulls as empty."""
    return (
        texts.cast(pa.large_binary())
        .fill_null(b"")
        .to_numpy(zero_copy_only=False)
        .tolist()
    )


def batch_slices(
    texts: pa.Array, size: int = 1 << 19, row_cost: int = 256
) -> Iterator[slice]:
    """Return contiguous row slices of about `size` bytes, exceeding it by less than one text."""
    row_sizes = (
        pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + row_cost
    )
    batch_ids = (np.cumsum(row_sizes) - row_sizes) // size
    starts = np.flatnonzero(np.diff(batch_ids, prepend=-1)).tolist()
    return (slice(*bounds) for bounds in zip(starts, [*starts[1:], len(texts)]))


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply one step of the SplitMix64 generator, using its published constants."""
    mixed = values + np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(30)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def _hash_spans(padded: bytes, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Hash each span to 64 bits in vectorized 8-byte steps, or individually for rare long spans."""
    uint64_view = np.ndarray(len(padded) - 7, "<u8", padded, strides=1)
    hashes = splitmix64(
        splitmix64(uint64_view[starts] & _LOW_BYTE_MASKS[sizes.clip(max=8)])
        + sizes.view("u8")
    )
    for offset in range(8, _MAX_VECTORIZED_BYTES, 8):
        remaining = np.flatnonzero(sizes > offset)
        chunk = (
            uint64_view[starts[remaining] + offset]
            & _LOW_BYTE_MASKS[(sizes[remaining] - offset).clip(max=8)]
        )
        hashes[remaining] = splitmix64(hashes[remaining] ^ chunk)
    for span in np.flatnonzero(sizes > _MAX_VECTORIZED_BYTES):
        hashes[span] = xxhash.xxh3_64_intdigest(
            padded[starts[span] : starts[span] + sizes[span]]
        )
    return hashes


def split_words(texts: list[bytes]) -> Words:
    """Split on ASCII whitespace. `starts` are byte offsets into `data`, the space-joined texts."""
    padded = b" ".join([b"", *texts, b" " * 8])
    data = np.frombuffer(padded, np.uint8)
    is_space = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    starts, ends = (np.flatnonzero(is_space[1:] != is_space[:-1]) + 1).reshape(-1, 2).T
    text_ends = np.cumsum([0, *(len(text) + 1 for text in texts)])
    lengths = np.diff(np.searchsorted(starts, text_ends))
    return Words(data, starts, _hash_spans(padded, starts, ends - starts), lengths)


def group_indices(lengths: np.ndarray) -> np.ndarray:
    """Return each item's group index, given the lengths of contiguous groups."""
    return np.repeat(np.arange(len(lengths)), lengths)


def offsets_in_group(lengths: np.ndarray) -> np.ndarray:
    """Return each item's zero-based offset in its group, given the lengths of contiguous groups."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)


def ngram_hashes(words: Words, order: int) -> Iterator[np.ndarray]:
    """Yield the hashes of the n-grams ending at each word, for n from 1 to `order`.

    N-grams near the start of a text are truncated to the available words.
    """
    text_starts = (np.cumsum(words.lengths) - words.lengths)[words.lengths > 0]
    hashes = words.hashes
    yield hashes
    for _ in range(1, order):
        prefix_hashes = splitmix64(np.roll(hashes, 1))
        prefix_hashes[text_starts] = 0
        hashes = prefix_hashes + words.hashes
        yield hashes
