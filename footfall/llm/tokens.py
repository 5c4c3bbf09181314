"""Tokenize documents and split them into chunks that fit a training context window."""

from collections.abc import Iterator
from itertools import pairwise
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from footfall.llm.rows import text_or_empty
from footfall.llm.words import as_bytes, batch_slices

ID_BYTES = 4
_ID_TYPE = "<u4"
_MAX_WORDS = 800_000
_BYTES_AT_ONCE = 2 << 20
_WORD_BATCH_SIZE = 256
_WORD_SEPARATOR = "~"
_PIECE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "length": pa.int64(),
        "doc_tokens": pa.int64(),
        "ids": pa.binary(),
    }
)


class _Encoder:
    """Encodes texts as token IDs packed into bytes.

    A tokenizer with an end-of-word suffix drops whitespace, so a word's IDs do not depend on its
    context. In that case words are kept in an LRU cache, which is several times faster.
    The cache is an Arrow table, which uses a quarter of the memory of a dict.
    """

    def __init__(self, tokenizer: Tokenizer, cache: SimpleNamespace):
        self.tokenizer = tokenizer
        self.memory = cache
        self.divider = self._ids(_WORD_SEPARATOR.encode())
        has_word_suffix = bool(getattr(tokenizer.model, "end_of_word_suffix", None))
        self.by_word = (
            has_word_suffix and len(self.divider) == 1 and not len(self._ids(b" \n"))
        )

    def _ids(self, text: bytes) -> np.ndarray:
        decoded = [text.decode(errors="replace")]
        (encoded,) = self.tokenizer.encode_batch_fast(decoded, add_special_tokens=False)
        return np.array(encoded.ids, _ID_TYPE)

    def _encode_words(self, words: pa.Array) -> Iterator[bytes]:
        """Encode each batch as one joined text, or word by word if any contains the separator."""
        for offset in range(0, len(words), _WORD_BATCH_SIZE):
            batch = as_bytes(words[offset : offset + _WORD_BATCH_SIZE])
            ids = self._ids(f" {_WORD_SEPARATOR} ".encode().join([*batch, b""]))
            data, ends = (
                ids.tobytes(),
                (np.flatnonzero(ids == self.divider) * ID_BYTES).tolist(),
            )
            if len(ends) == len(batch):
                yield from (
                    data[a + ID_BYTES : b] for a, b in pairwise([-ID_BYTES, *ends])
                )
            else:
                yield from (self._ids(word).tobytes() for word in batch)

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return the token IDs of distinct words and move them to the front of the LRU cache."""
        cached = self.memory.words
        indices = pc.index_in(cached["word"], value_set=words)
        hit_indices = indices.drop_null().to_numpy()
        miss_indices = np.flatnonzero(
            np.bincount(hit_indices, minlength=len(words)) == 0
        )
        new_ids = pa.array(self._encode_words(words.take(miss_indices)), pa.binary())
        ids = pa.concat_arrays(
            [*cached["ids"].filter(indices.is_valid()).chunks, new_ids]
        )
        ids = ids.take(np.argsort(np.concatenate([hit_indices, miss_indices])))
        latest = pa.table([words, ids], schema=cached.schema)
        self.memory.words = pa.concat_tables(
            [latest, cached.filter(indices.is_null())]
        )[:_MAX_WORDS]
        return ids

    def encode(self, texts: pa.Array) -> list[bytes]:
        if not self.by_word:
            return [self._ids(text).tobytes() for text in as_bytes(texts)]
        word_lists = pc.ascii_split_whitespace(texts)
        dict_encoded = word_lists.flatten().dictionary_encode()
        ids = self._look_up(dict_encoded.dictionary).take(dict_encoded.indices)
        return as_bytes(
            pc.binary_join(pa.ListArray.from_arrays(word_lists.offsets, ids), b"")
        )


def tokenize_documents(
    docs: DataFrame, tokenizer_path: str, window: int, end_id: int
) -> DataFrame:
    """Return one row per token chunk: `doc_id`, `start`, `length`, `doc_tokens` and `ids`.

    Each document is tokenized, terminated with `end_id` and split every `window` tokens, so null or
    empty text yields one single-token chunk. `ids` holds the token IDs as little-endian uint32.
    Rows are chunked independently, regardless of `doc_id`. `tokenizer_path` is a local
    `tokenizers` JSON file, which is broadcast to the executors.
    """
    tokenizer = Tokenizer.from_str(Path(tokenizer_path).read_text(encoding="utf-8"))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    # Workers reuse broadcast values across tasks, so the word cache persists between tasks too.
    empty_cache = pa.schema({"word": pa.string(), "ids": pa.binary()}).empty_table()
    broadcast_state = docs.sparkSession.sparkContext.broadcast(
        (tokenizer, SimpleNamespace(words=empty_cache))
    )
    end_bytes = np.array([end_id], _ID_TYPE).tobytes()

    def iter_chunks(doc_id: int | None, ids: bytes) -> Iterator[tuple]:
        num_tokens = len(ids) // ID_BYTES
        for start in range(0, num_tokens, window):
            chunk = ids[start * ID_BYTES : (start + window) * ID_BYTES]
            yield doc_id, start, len(chunk) // ID_BYTES, num_tokens, chunk

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _Encoder(*broadcast_state.value)
        for batch in batches:
            for row_slice in batch_slices(batch["text"], _BYTES_AT_ONCE):
                encoded = encoder.encode(batch["text"][row_slice])
                encoded_docs = zip(batch["doc_id"][row_slice].to_pylist(), encoded)
                rows = [
                    row
                    for doc_id, ids in encoded_docs
                    for row in iter_chunks(doc_id, ids + end_bytes)
                ]
                yield pa.record_batch(list(zip(*rows)), schema=_PIECE_SCHEMA)

    texts = docs.select(col("doc_id").cast("bigint"), text_or_empty().alias("text"))
    schema = "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary"
    return texts.mapInArrow(tokenize_batches, schema)
