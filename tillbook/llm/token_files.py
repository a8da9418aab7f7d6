"""Write a corpus as bit-packed token files for a training data loader, and read them back.

The output directory contains the files in ``tokens/``, in the :mod:`tillbook.llm.bitpacking`
format, and a Parquet ``manifest``. Files not in the manifest are ignored. Each task attempt uses
unique file names and Spark commits the manifest, so failed or retried tasks cannot corrupt the
output.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator
from functools import partial
from itertools import batched, chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillbook import storage
from tillbook.llm.arrays import to_list_array, iter_batch_slices
from tillbook.llm.bitpacking import TokenReader, TokenWriter, required_bit_width
from tillbook.llm.frames import cache_per_worker, get_shuffle_partitions
from tillbook.llm.pieces import PieceEncoder, load_tokenizer
from tillbook.llm.texts import chunks, corpus_bytes
from tillbook.sources.access import open_root

FILE_IDS = 1 << 28

_MANIFEST_SCHEMA = "file string, n_tokens long"
_CACHE_BYTES = 32 << 20
_PIECE_BATCH_SIZE = 4096
_ID_BATCH_SIZE = 1 << 20


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_json: str,
    end_id: int,
    file_ids: int = FILE_IDS,
) -> None:
    """Tokenize each row's text, append ``end_id``, and write the token ids ordered by ``doc_id``.

    Null or empty text produces only ``end_id``, and long text is never truncated. Rows with a null
    ``doc_id`` sort first, and rows with duplicate ids are all written in a deterministic order.
    Extra columns are ignored, and empty input produces an empty manifest.

    A file is closed once it reaches ``file_ids`` tokens. ``path`` must not already have a manifest.
    """
    root = storage.qualify_path(docs.sparkSession, path)
    storage.make_folder(docs.sparkSession, f"{root}/tokens")
    bit_width = required_bit_width(
        max(*load_tokenizer(tokenizer_json).get_vocab().values(), end_id) + 1
    )
    get_encoder = cache_per_worker(partial(_library_encoder, tokenizer_json))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk_iter = chunks(batches)
        for file_index, first_chunk in enumerate(chunk_iter):
            fs, base_dir = open_root(root)
            file_name = f"{TaskContext.get().partitionId():08d}-{file_index:06d}-{uuid.uuid4().hex}.bin"
            with fs.open_output_stream(f"{base_dir}/tokens/{file_name}") as output:
                writer = TokenWriter(output, bit_width)
                for chunk in chain([first_chunk], chunk_iter):
                    encoded = get_encoder()(chunk["text"])
                    offsets = encoded.offsets.to_numpy()
                    ids = np.insert(encoded.values.to_numpy(), offsets[1:], end_id)
                    writer.add(chunk["doc_id"], ids, np.diff(offsets) + 1)
                    if writer.id_count >= file_ids:
                        break
                writer.finish()
            yield pa.record_batch({"file": [file_name], "n_tokens": [writer.id_count]})

    keyed_df = corpus_bytes(docs).withColumn("tie", F.xxhash64("text"))
    sorted_df = keyed_df.repartitionByRange("doc_id", "tie").sortWithinPartitions(
        "doc_id", "tie"
    )
    sorted_df.mapInArrow(write_partition, _MANIFEST_SCHEMA).write.parquet(
        f"{root}/manifest"
    )


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Return each ``file`` with its ``n_tokens`` and its global token offset, ``start``."""
    preceding_files = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    manifest = spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{path}/manifest")
    return manifest.withColumn(
        "start", F.coalesce(F.sum("n_tokens").over(preceding_files), F.lit(0))
    )


def read_token_files(
    spark: SparkSession, path: str, with_ids: bool = True
) -> DataFrame:
    """Return each document's ``doc_id``, ``start``, ``n_tokens``, ``ids_crc32`` and ``ids``.

    ``start`` is the document's global token offset. The checksum covers the unpacked ids as
    little-endian 32-bit integers, so files can be verified without transferring the ids.
    """
    root = storage.qualify_path(spark, path)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base_dir = open_root(root)
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with fs.open_input_file(f"{base_dir}/tokens/{entry['file']}") as file:
                for batch in _read_document_batches(TokenReader(file), entry["start"]):
                    yield batch if with_ids else batch.drop_columns("ids")

    base_schema = "doc_id long, start long, n_tokens long, ids_crc32 long"
    manifest = read_manifest(spark, root)
    repartitioned_df = manifest.repartition(get_shuffle_partitions(manifest))
    return repartitioned_df.mapInArrow(
        read_partition, f"{base_schema}, ids array<int>" if with_ids else base_schema
    )


def _read_document_batches(
    reader: TokenReader, file_start: int
) -> Iterator[pa.RecordBatch]:
    lengths = np.diff(reader.starts)
    for batch_slice in iter_batch_slices(lengths, _ID_BATCH_SIZE):
        ids = reader.documents(batch_slice.start, batch_slice.stop)
        values, offsets = (
            ids.values.to_numpy().astype("<u4", copy=False),
            ids.offsets.to_pylist(),
        )
        checksums = [
            zlib.crc32(values[start:stop]) for start, stop in zip(offsets, offsets[1:])
        ]
        yield pa.record_batch(
            {
                "doc_id": reader.doc_ids[batch_slice],
                "start": reader.starts[batch_slice] + file_start,
                "n_tokens": lengths[batch_slice],
                "ids_crc32": checksums,
                "ids": ids.view(pa.list_(pa.int32())),
            }
        )


def _library_encoder(tokenizer_json: str) -> PieceEncoder:
    encode = partial(_encode_pieces, load_tokenizer(tokenizer_json))
    return PieceEncoder(tokenizer_json, encode, _CACHE_BYTES)


def _encode_pieces(tokenizer: Tokenizer, pieces: list[str]) -> pa.ListArray:
    """Encode pieces independently, batched as pre-tokenized input to reduce per-call overhead."""
    ids = [np.empty(0, np.int32)]
    lengths = [np.empty(0, np.int64)]
    for batch in batched(pieces, _PIECE_BATCH_SIZE):
        encoding = tokenizer.encode(
            batch, is_pretokenized=True, add_special_tokens=False
        )
        ids.append(np.array(encoding.ids, np.int32))
        lengths.append(
            np.bincount(np.array(encoding.word_ids, np.int64), minlength=len(batch))
        )
    return to_list_array(np.concatenate(ids), np.concatenate(lengths))
