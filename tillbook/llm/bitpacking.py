"""A file format for token ids, bit-packed at the minimum width that the vocabulary allows.

All numbers are little-endian 64-bit integers. A file contains, in order:

* the blocks: at most ``IDS_PER_BLOCK`` ids each, packed LSB first and padded to a multiple of 64 ids;
* each block's byte offset, then the end offset of the last block;
* each block's token offset, then the total token count;
* each document's token offset, then the total token count;
* the document ids, with null ids first and stored as zero;
* the bit width, block count, document count and null document id count;
* ``MAGIC``.
"""

from __future__ import annotations

from typing import BinaryIO

import numpy as np
import pyarrow as pa

from tillbook.llm.arrays import to_list_array, lengths_to_offsets

MAGIC = b"TOKBITS1"
IDS_PER_BLOCK = 4096

# A group of 64 ids always ends on a word boundary, regardless of bit width.
_LANES = 64
_INT64_DTYPE = np.dtype("<i8")
_FOOTER_BYTES = 4 * _INT64_DTYPE.itemsize + len(MAGIC)


def required_bit_width(vocabulary_size: int) -> int:
    return max((vocabulary_size - 1).bit_length(), 1)


def pack(ids: np.ndarray, bit_width: int) -> bytes:
    if len(ids) and not 0 <= ids.min() <= ids.max() < 1 << bit_width:
        raise ValueError(f"an id does not fit in {bit_width} bits")
    lanes = (
        np.pad(ids, (0, -len(ids) % _LANES))
        .reshape(-1, _LANES)
        .T.astype(np.uint64, "C")
    )
    words = np.zeros((bit_width, lanes.shape[1]), "<u8")
    for lane, values in enumerate(lanes):
        word, shift = divmod(lane * bit_width, 64)
        words[word] |= values << shift
        if shift + bit_width > 64:
            words[word + 1] |= values >> (64 - shift)
    return words.T.copy().tobytes()


def unpack(data: bytes, bit_width: int) -> np.ndarray:
    """Decode the ids encoded by :func:`pack`, including the trailing padding."""
    words = np.frombuffer(data, "<u8").reshape(-1, bit_width).T.copy()
    lanes = np.empty((_LANES, words.shape[1]), np.uint32)
    for lane in range(_LANES):
        word, shift = divmod(lane * bit_width, 64)
        values = words[word] >> shift
        if shift + bit_width > 64:
            values |= words[word + 1] << (64 - shift)
        lanes[lane] = values & ((1 << bit_width) - 1)
    return lanes.T.ravel()


class TokenWriter:
    """Streaming writer for a token file. Call :meth:`finish` after adding the last document."""

    def __init__(self, output: BinaryIO, bit_width: int):
        self._output, self._bits = output, bit_width
        self._block_offsets, self._block_starts = [0], [0]
        self._doc_ids: list[int | None] = []
        self._lengths: list[int] = []

    @property
    def id_count(self) -> int:
        return self._block_starts[-1]

    def add(self, doc_ids: pa.Array, ids: np.ndarray, lengths: np.ndarray) -> None:
        self._output.write(pack(ids, self._bits))
        for start in range(0, len(ids), IDS_PER_BLOCK):
            count = min(IDS_PER_BLOCK, len(ids) - start)
            padded_count = count + -count % _LANES
            self._block_starts.append(self._block_starts[-1] + count)
            self._block_offsets.append(
                self._block_offsets[-1] + padded_count * self._bits // 8
            )
        self._doc_ids += doc_ids.to_pylist()
        self._lengths += lengths.tolist()

    def finish(self) -> None:
        num_blocks = len(self._block_starts) - 1
        num_docs = len(self._doc_ids)
        for section in (
            self._block_offsets,
            self._block_starts,
            lengths_to_offsets(np.array(self._lengths, np.int64)),
            [doc_id or 0 for doc_id in self._doc_ids],
            [self._bits, num_blocks, num_docs, self._doc_ids.count(None)],
        ):
            self._output.write(np.array(section, _INT64_DTYPE).tobytes())
        self._output.write(MAGIC)


class TokenReader:
    """Random-access reader for a token file. Each call reads only the blocks that it needs."""

    def __init__(self, file: BinaryIO):
        self._file = file
        footer_offset = file.seek(0, 2) - _FOOTER_BYTES
        footer = self._read(footer_offset, _FOOTER_BYTES) if footer_offset >= 0 else b""
        if not footer.endswith(MAGIC):
            raise ValueError("not a complete token file")
        self.bits, num_blocks, num_docs, num_null_doc_ids = np.frombuffer(
            footer, _INT64_DTYPE, 4
        ).tolist()
        section_ends = np.cumsum(
            [num_blocks + 1, num_blocks + 1, num_docs + 1, num_docs]
        )
        index_size = int(section_ends[-1]) * _INT64_DTYPE.itemsize
        index = np.split(
            np.frombuffer(
                self._read(footer_offset - index_size, index_size), _INT64_DTYPE
            ),
            section_ends[:-1],
        )
        self._block_offsets, self._block_starts, self.starts, doc_ids = index
        self.doc_ids = pa.array(doc_ids, mask=np.arange(num_docs) < num_null_doc_ids)

    def _read(self, offset: int, size: int) -> bytes:
        self._file.seek(offset)
        return self._file.read(size)

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids at positions ``[start, stop)``, ignoring document boundaries."""
        if not 0 <= start <= stop <= self.starts[-1]:
            raise IndexError(f"the file has no ids from {start} to {stop}")
        start_block = np.searchsorted(self._block_starts, start, "right") - 1
        stop_block = np.searchsorted(self._block_starts, stop)
        offsets = self._block_offsets[start_block : stop_block + 1]
        starts = self._block_starts[start_block : stop_block + 1]
        padded_ids = unpack(
            self._read(int(offsets[0]), int(offsets[-1] - offsets[0])), self.bits
        )
        positions = (offsets - offsets[0]) * 8 // self.bits
        blocks = [
            padded_ids[pos : pos + count]
            for pos, count in zip(positions, np.diff(starts))
        ]
        return np.concatenate(blocks or [padded_ids])[
            start - starts[0] : stop - starts[0]
        ]

    def documents(self, start: int, stop: int) -> pa.ListArray:
        """Return the token ids of each document in the index range ``[start, stop)``."""
        starts = self.starts[start : stop + 1]
        return to_list_array(self.ids(starts[0], starts[-1]), np.diff(starts))
