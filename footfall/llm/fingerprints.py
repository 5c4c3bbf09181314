"""Locality-sensitive text fingerprints: similar texts produce similar digests.

Based on Oliver, Cheng and Chen, "TLSH: A Locality Sensitive Hash" (2013), but with different hash
functions. Byte triplets from a sliding window are hashed into buckets, and each bucket is encoded
as the quartile of its count. A digest is a hex string containing a checksum, a length bin, two
quartile ratios and the two-bit bucket codes. All operations are row-wise and need no shuffle.
"""

import math
import zlib
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, when

from footfall.functions.columns import ColumnOrName, as_column
from footfall.llm.words import as_bytes, splitmix64, batch_slices

BUCKETS = 256
MAX_DIFFERENCE = 2 * BUCKETS

_HEADER_BYTES = 4
_DIGEST_BYTES = _HEADER_BYTES + BUCKETS // 4
_LENGTH_STEP = 1.2
_RATIO_STEPS = 16
_HEADER_PENALTY = 12
_WINDOW_BATCH_SIZE = 1 << 13

# Masks and hash multipliers for the six triplets that include a five-byte window's first byte.
_TRIPLETS = np.array(
    [[0xFF | 0xFF << 8 * i | 0xFF << 8 * j] for i, j in combinations(range(1, 5), 2)],
    np.uint64,
)
_MULTIPLIERS = splitmix64(_TRIPLETS) | np.uint64(1)
_SHIFTS = np.array([6, 4, 2, 0], np.uint8)
# Distance penalty for buckets that are 0, 1, 2 or 3 quartiles apart.
_QUARTILE_COSTS = np.array([0, 1, 2, 6], np.int16)


def _bucket_counts(text: bytes) -> np.ndarray:
    windows = np.ndarray(len(text), "<u8", text + bytes(8), strides=1)
    counts = np.zeros(BUCKETS, np.int64)
    for start in range(0, len(text), _WINDOW_BATCH_SIZE):
        hashes = windows[start : start + _WINDOW_BATCH_SIZE].copy() & _TRIPLETS
        hashes *= _MULTIPLIERS
        hashes >>= np.uint64(56)
        counts += np.bincount(hashes.view(np.int64).ravel(), minlength=BUCKETS)
    return counts


def _encode_digests(texts: list[bytes]) -> list[str]:
    counts = np.stack([_bucket_counts(text) for text in texts])
    quartiles = np.sort(counts)[:, BUCKETS // 4 - 1 : -1 : BUCKETS // 4]
    codes = (counts[:, :, None] > quartiles[:, None, :]).sum(axis=2)
    digests = np.column_stack(
        [
            [zlib.crc32(text) & 0xFF for text in texts],
            [int(math.log(len(text) + 1, _LENGTH_STEP)) for text in texts],
            _RATIO_STEPS * quartiles[:, :2] // quartiles[:, 2:].clip(min=1),
            (codes.reshape(len(texts), -1, 4) << _SHIFTS).sum(axis=2),
        ]
    )
    return [digest.tobytes().hex() for digest in digests.astype(np.uint8)]


def _compute_fingerprints(texts: pa.Array) -> pa.Array:
    digests = [
        digest
        for chunk in batch_slices(texts)
        for digest in _encode_digests(as_bytes(texts[chunk]))
    ]
    return pa.array(digests, pa.string())


def _decode_digests(digests: pa.Array) -> np.ndarray:
    """Decode each digest into a row of header values followed by bucket codes."""
    hex_string = b"".join(as_bytes(digests.fill_null("00" * _DIGEST_BYTES))).decode()
    raw_bytes = np.frombuffer(bytes.fromhex(hex_string), np.uint8).reshape(
        -1, _DIGEST_BYTES
    )
    codes = (raw_bytes[:, _HEADER_BYTES:, None] >> _SHIFTS & 3).reshape(-1, BUCKETS)
    return np.hstack([raw_bytes[:, :_HEADER_BYTES], codes]).astype(np.int16)


def _compute_differences(left: pa.Array, right: pa.Array) -> pa.Array:
    diffs = np.abs(_decode_digests(left) - _decode_digests(right))
    checksum_diffs, header_diffs, code_diffs = np.split(
        diffs, [1, _HEADER_BYTES], axis=1
    )
    # One extra byte can move a value into an adjacent bin, so only penalize larger gaps heavily.
    header_diffs = np.maximum(header_diffs, _HEADER_PENALTY * (header_diffs - 1))
    scores = np.hstack(
        [checksum_diffs > 0, header_diffs, _QUARTILE_COSTS[code_diffs]]
    ).sum(axis=1)
    null_mask = np.logical_or(left.is_null(), right.is_null())
    return pa.array(scores.clip(max=MAX_DIFFERENCE), pa.int32(), mask=null_mask)


def fingerprint(text: ColumnOrName) -> Column:
    """Return the digest of the full text as a 136-character hex string.

    The digest is deterministic and never null. Null or empty text produces an all-zero digest.
    """
    return arrow_udf(_compute_fingerprints, "string")(as_column(text).cast("string"))


def difference(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return the distance between two digests, from 0 (identical) to `MAX_DIFFERENCE`.

    The result is null if either digest is null or malformed.
    """
    pattern = rf"\A[0-9a-f]{{{2 * _DIGEST_BYTES}}}\z"
    valid_digests = [
        when(col.rlike(pattern), col) for col in map(as_column, (left, right))
    ]
    return arrow_udf(_compute_differences, "int")(*valid_digests)


def digest_similarity(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return the similarity of two digests, from 0 (maximum distance) to 1 (identical)."""
    return 1 - difference(left, right) / MAX_DIFFERENCE
