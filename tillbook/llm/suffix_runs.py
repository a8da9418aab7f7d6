"""Executor-side helpers to build sorted suffix runs, split them for the shuffle and merge them."""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import compress, count, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard

from tillbook.llm import sorted_runs
from tillbook.llm.arrays import lengths_to_offsets, run_start_mask
from tillbook.llm.suffixes import SortPlan, iter_anchored_suffixes, repeated_windows
from tillbook.llm.texts import concat_texts

PARTS_SCHEMA = "bucket int, suffixes long, rows binary, content binary, settled binary"
RUN_SUFFIXES = 1 << 17

# Each suffix is prefixed with its bucket id for sorting. Front coding removes the overhead.
_BUCKET_BYTES = 4

# A text is identified by its id and hash. Rows that match on both have the same repeated spans.
_POSITION_FIELDS = [("doc", "<i8"), ("digest", "<i8"), ("start", "<i4")]
_SPAN_DTYPE = np.dtype([*_POSITION_FIELDS, ("stop", "<i4")])
_ROW_DTYPE = np.dtype(
    [*_POSITION_FIELDS, ("lead", "<u2"), ("length", "<u2"), ("shared", "<u2")]
)


class Run(NamedTuple):
    """Sorted suffixes with their leads (left context) and positions, plus known repeated spans."""

    suffixes: list[bytes]
    leads: list[bytes]
    rows: np.ndarray
    settled: np.ndarray


def build_sorted_runs(chunk: pa.RecordBatch, plan: SortPlan) -> Iterator[Run]:
    """Yield sorted runs of a chunk's anchored suffixes.

    A duplicate within a run is dropped, and both occurrences are marked as repeated.
    """
    data, offsets = concat_texts(chunk["text"])
    starts: dict[tuple[bytes, bytes], int] = {}
    is_repeated = np.zeros(len(data), bool)

    def resolve_positions(positions: np.ndarray) -> np.ndarray:
        rows = np.zeros(len(positions), _ROW_DTYPE)
        text_idx = offsets.searchsorted(positions, "right") - 1
        rows["doc"], rows["digest"] = chunk["doc"].take(text_idx), chunk["digest"].take(
            text_idx
        )
        rows["start"] = positions - offsets[text_idx]
        return rows

    def finish_run() -> Run:
        sorted_entries = sorted(starts)
        boundaries = np.flatnonzero(np.diff(is_repeated, prepend=False))
        spans = _spans(
            resolve_positions(boundaries[0::2]), 0, boundaries[1::2] - boundaries[0::2]
        )
        return _build_run(
            sorted_entries,
            resolve_positions(np.array([starts[entry] for entry in sorted_entries])),
            spans,
        )

    for key, start, anchor, stop in iter_anchored_suffixes(data, offsets, plan):
        entry = (
            plan.bucket(key).to_bytes(_BUCKET_BYTES) + data[anchor:stop],
            data[start:anchor],
        )
        if (first_start := starts.setdefault(entry, start)) != start:
            is_repeated[start:stop] = is_repeated[
                first_start : first_start + stop - start
            ] = True
        elif len(starts) == RUN_SUFFIXES:
            yield finish_run()
            starts, is_repeated[:] = {}, False
    if starts:
        yield finish_run()


def _build_run(
    entries: list[tuple[bytes, bytes]], rows: np.ndarray, settled: np.ndarray
) -> Run:
    suffixes = [suffix for suffix, _ in entries]
    leads = [lead for _, lead in entries]
    rows["lead"], rows["length"] = list(map(len, leads)), list(map(len, suffixes))
    rows["shared"] = sorted_runs.common_prefix_lengths(suffixes)
    return Run(suffixes, leads, rows, settled)


def _spans(rows: np.ndarray, begin: np.ndarray | int, end: np.ndarray) -> np.ndarray:
    """Build spans from byte offsets ``begin`` and ``end``, relative to each row's start."""
    spans = np.zeros(len(rows), _SPAN_DTYPE)
    spans["doc"], spans["digest"] = rows["doc"], rows["digest"]
    spans["start"], spans["stop"] = rows["start"] + begin, rows["start"] + end
    return spans


def cut(run: Run, width: int) -> pa.RecordBatch:
    """Split a run into one front-coded part per group of ``width`` consecutive buckets.

    Each part is hashed to one bucket in its group. Known repeated spans are split evenly among
    the parts.
    """
    group_ids = (
        np.array(run.suffixes, f"S{_BUCKET_BYTES}").view(f">u{_BUCKET_BYTES}") // width
    )
    group_starts = np.flatnonzero(run_start_mask(group_ids))
    parts = [
        slice(*bounds) for bounds in pairwise([*group_starts.tolist(), len(group_ids)])
    ]
    rows = run.rows.copy()
    zstd_compress = zstandard.ZstdCompressor(level=1).compress
    rows["shared"][group_starts] = 0

    def encode_content(part: slice) -> bytes:
        encoded = sorted_runs.front_code(
            run.suffixes[part], rows["shared"][part].tolist()
        )
        return zstd_compress(b"".join([*run.leads[part], encoded]))

    compressed_rows = [zstd_compress(rows[part].tobytes()) for part in parts]
    buckets = (
        group_ids[group_starts] * width
        + np.array(list(map(zlib.crc32, compressed_rows))) % width
    )
    return pa.record_batch(
        {
            "bucket": buckets.astype(np.int32),
            "suffixes": np.diff(group_starts, append=len(group_ids)),
            "rows": compressed_rows,
            "content": list(map(encode_content, parts)),
            "settled": [
                spans.tobytes() for spans in np.array_split(run.settled, len(parts))
            ],
        }
    )


def merge(parts: pa.Table) -> Run:
    """Merge the parts into a single run. The result does not depend on their input order."""
    parts = parts.sort_by("rows")
    decompress = zstandard.ZstdDecompressor().decompress
    row_arrays, leads, decoded_runs = [], [], []
    for compressed_rows, content in zip(
        parts["rows"].to_pylist(), parts["content"].to_pylist()
    ):
        rows, content = np.frombuffer(
            decompress(compressed_rows), _ROW_DTYPE
        ), decompress(content)
        lead_offsets, indices = lengths_to_offsets(rows["lead"]).tolist(), count(
            len(leads)
        )
        lcps = rows["shared"].tolist()
        lengths = rows["length"].tolist()
        decoded_runs.append(
            sorted_runs.front_decode(
                content[lead_offsets[-1] :], lcps, lengths, indices
            )
        )
        leads += [content[start:stop] for start, stop in pairwise(lead_offsets)]
        row_arrays.append(rows)

    merged = list(sorted_runs.merge(decoded_runs))
    suffixes, lcps, order = ([entry[field] for entry in merged] for field in range(3))
    rows = np.concatenate(row_arrays)[order]
    rows["shared"] = lcps
    known_spans = np.frombuffer(
        b"".join(sorted(parts["settled"].to_pylist())), _SPAN_DTYPE
    )
    return Run(suffixes, [leads[i] for i in order], rows, known_spans)


def deduplicate_suffixes(run: Run) -> Run:
    """Drop duplicate (suffix, lead) pairs so they cannot accumulate, and record their spans."""
    entries = list(zip(run.suffixes, run.leads))
    seen = {}
    first_idx = np.array([seen.setdefault(entry, i) for i, entry in enumerate(entries)])
    duplicates = run.rows[np.bincount(first_idx)[first_idx] > 1]
    is_first = first_idx == np.arange(len(first_idx))
    spans = _spans(
        duplicates,
        0,
        duplicates["lead"].astype(int) + duplicates["length"] - _BUCKET_BYTES,
    )
    return _build_run(
        list(compress(entries, is_first)),
        run.rows[is_first],
        np.concatenate([run.settled, spans]),
    )


def repeated_spans(run: Run, plan: SortPlan) -> pa.StructArray:
    """Return all repeated spans in a bucket's fully merged run. The spans may overlap."""
    lcps = run.rows["shared"].astype(int) - _BUCKET_BYTES
    matches_prev_key = lcps >= plan.key_sizes[0]
    has_duplicate_key = matches_prev_key | np.roll(matches_prev_key, -1)
    leads = list(compress(run.leads, has_duplicate_key))
    rows = run.rows[has_duplicate_key]
    nearest, farthest = repeated_windows(lcps[has_duplicate_key], leads, plan.window)
    spans = _spans(rows, rows["lead"] - farthest, rows["lead"] - nearest + plan.window)
    spans = np.concatenate([spans[nearest >= 0], run.settled])
    return pa.StructArray.from_arrays(
        [spans[name].copy() for name in _SPAN_DTYPE.names], _SPAN_DTYPE.names
    )
