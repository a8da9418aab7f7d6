"""Load tokenizer files and encode texts piece by piece, caching the ids of repeated words."""

from __future__ import annotations

import json
import os
import string
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tillbook.llm.arrays import (
    MEMO_CACHE_BYTES,
    MemoCache,
    flatten_binary_array,
    to_binary_array,
)

# Normalizer and pre-tokenizer steps under which no token spans this module's split points.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_SPLITTERS = (
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True},
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
)
_LOCAL_STEPS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "ByteLevel", "add_prefix_space": False},
)

# Split before a space or newline that follows non-whitespace, and before a period or comma that
# follows an ASCII letter.
_BLANKS, _STOPS = b" \n", b".,"
_SPACE_ENDINGS = {
    chr(codepoint).encode()[-1]
    for codepoint in range(0x3001)
    if chr(codepoint).isspace()
}
_LETTERS = string.ascii_letters.encode()
_BEFORE_CUT = bytes(
    (b not in _SPACE_ENDINGS) | (b in _LETTERS) << 1 for b in range(256)
)
_AFTER_CUT = bytes((b in _BLANKS) | (b in _STOPS) << 1 for b in range(256))


def read_tokenizer(filename: str, directory: str | None = None) -> str:
    """Read a tokenizer's JSON text from ``directory``, which defaults to ``$TOKENIZER_DIR``.

    Operators ship the JSON with their tasks, so executors do not need a copy of the file.
    """
    return Path(directory or os.environ["TOKENIZER_DIR"], filename).read_text(
        encoding="utf-8"
    )


def load_tokenizer(tokenizer_json: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def splits_into_words(tokenizer_json: str) -> bool:
    """Return whether piecewise encoding is known to give the same ids as encoding the full text."""
    spec = json.loads(tokenizer_json)
    steps = _flatten_steps(spec["normalizer"], "normalizers")
    steps += _flatten_steps(spec["pre_tokenizer"], "pretokenizers")

    def matches_any(step: dict, patterns: tuple[dict, ...]) -> bool:
        return any(
            all(step.get(key) == pattern[key] for key in pattern)
            for pattern in patterns
        )

    def is_split_safe(token: dict) -> bool:
        depends_on_context = token["lstrip"] or token["rstrip"] or token["single_word"]
        return not depends_on_context and set(token["content"].encode()).isdisjoint(
            _BLANKS + _STOPS
        )

    return (
        any(matches_any(step, _WORD_SPLITTERS) for step in steps)
        and all(matches_any(step, _WORD_SPLITTERS + _LOCAL_STEPS) for step in steps)
        and all(map(is_split_safe, spec["added_tokens"]))
    )


def _flatten_steps(component: dict | None, sequence_key: str) -> list[dict]:
    return component.get(sequence_key, [component]) if component else []


class PieceEncoder:
    """Encode texts to token ids, calling ``encode`` only for uncached pieces.

    If the tokenizer is not known to split on word boundaries, each text is a single piece. Invalid
    UTF-8 bytes are decoded as the replacement character.
    """

    def __init__(
        self,
        tokenizer_json: str,
        encode: Callable[[list[str]], pa.ListArray],
        capacity: int = MEMO_CACHE_BYTES,
    ):
        self._cuts = splits_into_words(tokenizer_json)
        self._ids = MemoCache(
            lambda misses: encode([p.decode(errors="replace") for p in misses]),
            capacity,
        )

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        data, offsets = flatten_binary_array(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._cuts:
            before_flags, after_flags = (
                np.frombuffer(data.tobytes().translate(table), np.uint8)
                for table in (_BEFORE_CUT, _AFTER_CUT)
            )
            is_boundary[1:-1] = before_flags[:-1] & after_flags[1:]
        is_boundary[offsets] = True
        piece_offsets = np.flatnonzero(is_boundary)
        ids = self._ids(to_binary_array(data, piece_offsets))
        return pa.ListArray.from_arrays(
            ids.offsets.take(piece_offsets.searchsorted(offsets)), ids.values
        )
