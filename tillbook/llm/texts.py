"""Batch texts into size-bounded chunks for tasks, and tokenize them into words."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.text import as_column
from tillbook.llm.arrays import (
    flatten_binary_array,
    lengths_to_offsets,
    release_spare_memory,
    iter_batch_slices,
    to_binary_array,
)

CHUNK_BYTES = 4 << 20

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
# Per-row overhead added to each text's length, so that a chunk's row count is also bounded.
_BYTES_PER_ROW = 64

# Word separator sets: ASCII whitespace, and all non-alphanumeric ASCII bytes.
WHITE_SPACE = b" \t\n\v\f\r"
NON_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())


def text_bytes(text: Column | str = "text") -> Column:
    """Cast a text column to UTF-8 bytes for Python workers, treating null as empty.

    Also caps the session's Arrow batch size to fit in a chunk, unless a limit is already set. Each
    batch is held several times in off-heap executor memory, and Spark's default is sixteen chunks.
    """
    conf = SparkSession.active().conf
    if conf.get(_BATCH_BYTES_SETTING, None) is None:
        conf.set(_BATCH_BYTES_SETTING, CHUNK_BYTES * 7 // 8)
    return F.coalesce(as_column(text).cast("binary"), F.lit(b""))


def corpus_bytes(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    return docs.select(
        F.col("doc_id").cast("long"), text_bytes().alias("text"), *extra_cols
    )


def text_slices(texts: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield slices of whole texts up to ``max_bytes``. An oversized text gets its own slice."""
    yield from iter_batch_slices(
        pc.binary_length(texts).to_numpy() + _BYTES_PER_ROW, max_bytes
    )
    release_spare_memory()


def chunks(
    batches: Iterable[pa.RecordBatch], max_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows using :func:`text_slices`, regardless of the input batch boundaries."""
    pending = []
    for batch in filter(len, batches):
        rows = pa.concat_batches([*pending, batch])
        *full_slices, last_slice = text_slices(rows["text"], max_bytes)
        yield from (rows[row_slice] for row_slice in full_slices)
        pending = [rows[last_slice]]
    yield from pending


def numbered_chunks(
    batches: Iterable[pa.RecordBatch], max_bytes: int = CHUNK_BYTES
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Pair each chunk with an id that is unique across partitions.

    A retried task may chunk its rows differently, so persist all data keyed by the id in one write.
    """
    return enumerate(chunks(batches, max_bytes), TaskContext.get().partitionId() << 32)


def concat_texts(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated texts, each followed by one space, and their start offsets."""
    empty = pa.scalar(b"", texts.type)
    space = pa.scalar(b" ", texts.type)
    data, offsets = flatten_binary_array(
        pc.binary_join_element_wise(texts, empty, space)
    )
    return data.tobytes(), offsets


class Words(NamedTuple):
    """Dictionary-encoded texts: the vocabulary, each word's index in it, and words per text."""

    vocabulary: pa.BinaryArray
    codes: np.ndarray
    lengths: np.ndarray


def split_words(texts: pa.Array, separators: bytes, keep_case: bool = False) -> Words:
    """Split texts into words on separator bytes, lowercasing ASCII letters unless ``keep_case``."""
    data, offsets = concat_texts(texts)
    in_word = np.frombuffer(
        data.translate(bytes(b not in separators for b in range(256))), bool
    )
    boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
    starts, stops = boundaries[0::2], boundaries[1::2]
    word_bytes = data.translate(
        None if keep_case else bytes(range(256)).lower(), separators
    )
    encoded = to_binary_array(
        word_bytes, lengths_to_offsets(stops - starts)
    ).dictionary_encode()
    word_counts = np.diff(np.searchsorted(starts, offsets))
    return Words(encoded.dictionary, encoded.indices.to_numpy(), word_counts)


def hash_words(words: pa.Array) -> np.ndarray:
    hashes = map(xxhash.xxh3_64_intdigest, words.to_numpy(zero_copy_only=False))
    return np.fromiter(hashes, np.uint64, len(words))
