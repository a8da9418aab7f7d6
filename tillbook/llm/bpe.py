"""Byte-pair encoding (BPE) using segment trees, and the matching decoder.

Each word has a segment tree over the merge ranks of its adjacent pairs. The root holds the leftmost
pair with the lowest rank. Merging that pair updates three leaves, each in O(log n) time, and this
repeats until no mergeable pair remains. Words of similar length are batched and merged with
vectorized array operations.

Text is split into words by the tokenizer file's own normalizer and pre-tokenizer, since they
determine which Unicode version applies.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    reduce_lists,
    iter_batch_slices,
)
from tillbook.llm.frames import cache_per_worker
from tillbook.llm.pieces import PieceEncoder, load_tokenizer
from tillbook.llm.texts import chunks, corpus_bytes, text_bytes, text_slices

_GAP = -1
_NO_MERGE = (1 << 31) - 1
_POSITION_BITS = 32
_SYMBOL_BATCH_SIZE = 1 << 17
_MIN_VECTORIZED_WORDS = 12
_ID_BATCH_SIZE = 1 << 20

_UNSUPPORTED_MODEL_OPTIONS = (
    "dropout",
    "unk_token",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
_UNSUPPORTED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")


def encode(text: Column | str, tokenizer_json: str) -> Column:
    """Encode the full text as token ids without adding special tokens. Null text yields no ids.

    A special token that appears literally in the text is mapped to its own id.
    """
    _check_supported(tokenizer_json)
    get_encoder = cache_per_worker(partial(text_encoder, tokenizer_json))

    def encode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for batch_slice in text_slices(texts):
                yield get_encoder()(texts[batch_slice])

    return F.arrow_udf(encode_batches, "array<int>")(text_bytes(text))


def decode(ids: Column | str, tokenizer_json: str) -> Column:
    """Decode token ids to text, including special tokens. Null and unknown ids are skipped."""
    _check_supported(tokenizer_json)
    get_decoder = cache_per_worker(partial(Decoder, tokenizer_json))

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for rows in batches:
            for batch_slice in iter_batch_slices(_list_lengths(rows), _ID_BATCH_SIZE):
                yield get_decoder()(rows[batch_slice])

    return F.arrow_udf(decode_batches, "string")(ids)


def round_trip(docs: DataFrame, tokenizer_json: str) -> DataFrame:
    """Encode and decode each row in one pass, returning ``doc_id``, ``ids`` and ``decoded``.

    Null or empty text yields no ids, and long text is never truncated. Duplicate rows and rows with
    a null ``doc_id`` are preserved. Extra columns are ignored, and empty input returns no rows.
    """
    _check_supported(tokenizer_json)
    get_codecs = cache_per_worker(
        lambda: (text_encoder(tokenizer_json), Decoder(tokenizer_json))
    )

    def round_trip_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            encoder, decoder = get_codecs()
            ids = encoder(chunk["text"])
            yield pa.record_batch(
                {"doc_id": chunk["doc_id"], "ids": ids, "decoded": decoder(ids)}
            )

    return corpus_bytes(docs).mapInArrow(
        round_trip_batches, "doc_id long, ids array<int>, decoded string"
    )


def text_encoder(tokenizer_json: str) -> PieceEncoder:
    return PieceEncoder(tokenizer_json, Encoder(tokenizer_json))


def _check_supported(tokenizer_json: str) -> None:
    spec = json.loads(tokenizer_json)
    model = spec["model"]
    decoder = spec["decoder"]
    added_tokens = spec["added_tokens"]
    unsupported = [name for name in _UNSUPPORTED_MODEL_OPTIONS if model.get(name)]
    unsupported += [
        name
        for name in _UNSUPPORTED_TOKEN_OPTIONS
        if any(t[name] for t in added_tokens)
    ]
    if model["type"] != "BPE":
        unsupported.append(model["type"])
    if decoder and decoder["type"] != "ByteLevel":
        unsupported.append(decoder["type"])
    if unsupported:
        raise ValueError(f"tokenizers with {', '.join(unsupported)} are not supported")


def _list_lengths(rows: pa.ListArray) -> np.ndarray:
    return pc.list_value_length(rows).fill_null(0).to_numpy()


class RankTree:
    """A min segment tree whose leaves pack a pair's rank (high bits) and position (low bits).

    The root holds the minimum leaf, which is therefore the leftmost pair with the lowest rank.
    """

    def __init__(self, ranks: list[int]):
        self._width = len(ranks)
        leaves = [
            rank << _POSITION_BITS | position for position, rank in enumerate(ranks)
        ]
        self._nodes = nodes = [0] * len(leaves) + leaves
        for node in reversed(range(1, len(leaves))):
            nodes[node] = min(nodes[2 * node], nodes[2 * node + 1])

    def lowest(self) -> tuple[int, int]:
        return divmod(self._nodes[1], 1 << _POSITION_BITS)

    def update(self, position: int, rank: int) -> None:
        nodes = self._nodes
        node = self._width + position
        min_key = rank << _POSITION_BITS | position
        while node and nodes[node] != min_key:
            nodes[node] = min_key
            node, min_key = node >> 1, min(min_key, nodes[node ^ 1])


class BatchedRankTree:
    """A vectorized :class:`RankTree` with one tree per word.

    Words are padded to ``width``, a power of two, and stored contiguously. Each level is half the
    length of the one below it, and the top level holds one root per word.
    """

    def __init__(self, ranks: np.ndarray, width: int):
        level = ranks << _POSITION_BITS | np.arange(len(ranks))
        self._leaves, self._levels = level, []
        for _ in range(width.bit_length() - 1):
            left, right = level[0::2], level[1::2]
            level = np.minimum(left, right)
            self._levels.append((level, left, right))
        self._roots = level

    def lowest(
        self, word_indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the indices of still-mergeable words, with each next merge's rank and position."""
        word_indices = word_indices[
            self._roots[word_indices] < _NO_MERGE << _POSITION_BITS
        ]
        return word_indices, *np.divmod(self._roots[word_indices], 1 << _POSITION_BITS)

    def update(self, positions: np.ndarray, ranks: np.ndarray) -> None:
        self._leaves[positions] = ranks << _POSITION_BITS | positions
        for level, left, right in self._levels:
            positions = positions >> 1
            level[positions] = np.minimum(left[positions], right[positions])


class Encoder:
    """Encodes a list of texts as lists of token ids."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        empty_model = {
            "added_tokens": [],
            "model": {"type": "BPE", "vocab": {}, "merges": []},
        }
        tokenizer = load_tokenizer(json.dumps(spec | empty_model))
        self._normalizer = tokenizer.normalizer
        self._pre_tokenizer = tokenizer.pre_tokenizer
        self._special = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        longest_first = sorted(self._special, key=len, reverse=True)
        self._special_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

        model = spec["model"]
        vocab = spec["model"]["vocab"]
        self._inner = _build_character_lookup(vocab, "")
        self._final = _build_character_lookup(
            vocab, model.get("end_of_word_suffix") or ""
        )
        merges = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        ranks = {
            vocab[left] << 32 | vocab[right]: rank
            for rank, (left, right) in enumerate(merges)
        }
        self._ranks = _VectorizedLookup(ranks, _NO_MERGE)
        self._merged = np.array(
            [vocab[left + right] for left, right in merges], np.int64
        )

    def __call__(self, texts: list[str]) -> pa.ListArray:
        words, special_ids, word_counts = self._split(texts)
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        offsets = lengths_to_offsets(lengths)
        code_points = np.frombuffer("".join(words).encode("utf-32-le"), "<u4").astype(
            np.int64
        )
        symbols = self._inner(code_points)
        symbols[offsets[1:] - 1] = self._final(code_points[offsets[1:] - 1])
        symbols[offsets[list(special_ids)]] = list(special_ids.values())

        symbols, lengths = _remove_gaps(symbols, lengths)
        symbols, lengths = _remove_gaps(self._merge_words(symbols, lengths), lengths)
        return to_list_array(
            symbols.astype(np.int32), reduce_lists(np.add, lengths, word_counts)
        )

    def _split(self, texts: list[str]) -> tuple[list[str], dict[int, int], np.ndarray]:
        """Return all words, special token ids by placeholder index, and word counts per text."""
        words, special_ids, offsets = [], {}, [0]
        for text in texts:
            for part in self._special_pattern.split(text):
                if part in self._special:
                    special_ids[len(words)] = self._special[part]
                    words.append("?")
                else:
                    words += self._words(part)
            offsets.append(len(words))
        return words, special_ids, np.diff(offsets)

    def _words(self, text: str) -> list[str]:
        if self._normalizer is not None:
            text = self._normalizer.normalize_str(text)
        if self._pre_tokenizer is None:
            return [text] if text else []
        return [word for word, _ in self._pre_tokenizer.pre_tokenize_str(text)]

    def _merge_words(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Apply merges in place, replacing the right symbol of each merged pair with ``_GAP``."""
        starts = lengths_to_offsets(lengths)[:-1]
        widths = 1 << np.frexp(lengths)[1]
        for width in np.unique(widths[lengths > 1]).tolist():
            bucket = np.flatnonzero(widths == width)
            for batch_slice in iter_batch_slices(widths[bucket], _SYMBOL_BATCH_SIZE):
                word_indices = bucket[batch_slice]
                source = concat_ranges(starts[word_indices], lengths[word_indices])
                target = concat_ranges(
                    np.arange(len(word_indices)) * width, lengths[word_indices]
                )
                padded = np.full(len(word_indices) * width, _GAP)
                padded[target] = symbols[source]
                if len(word_indices) >= _MIN_VECTORIZED_WORDS:
                    merged = self._merge_together(padded, width)
                else:
                    merged = np.ravel(
                        [*map(self._merge_alone, padded.reshape(-1, width).tolist())]
                    )
                symbols[source] = merged[target]
        return symbols

    def _merge_together(self, symbols: np.ndarray, width: int) -> np.ndarray:
        """Merge a batch of padded words. Each ends in a gap, which prevents cross-word merges."""
        positions = np.arange(len(symbols))
        prev_pos = np.roll(positions, 1)
        next_pos = np.roll(positions, -1)

        def rank_at(left: np.ndarray) -> np.ndarray:
            return self._ranks(symbols[left] << 32 | symbols[next_pos[left]])

        trees = BatchedRankTree(rank_at(positions), width)
        active_words, rank, left = trees.lowest(np.arange(len(symbols) // width))
        while len(active_words):
            right = next_pos[left]
            symbols[left], symbols[right] = self._merged[rank], _GAP
            next_pos[left] = next_pos[right]
            prev_pos[next_pos[right]] = left
            changed = np.concatenate([prev_pos[left], left, right])
            trees.update(changed, rank_at(changed))
            active_words, rank, left = trees.lowest(active_words)
        return symbols

    def _merge_alone(self, symbols: list[int]) -> list[int]:
        """Merge one padded word. Used for small batches, where NumPy overhead would dominate."""
        width = len(symbols)
        get_rank = self._ranks.entries.get
        prev_pos = [width - 1, *range(width - 1)]
        next_pos = [*range(1, width), 0]

        def rank_at(left: int) -> int:
            return get_rank(symbols[left] << 32 | symbols[next_pos[left]], _NO_MERGE)

        tree = RankTree(list(map(rank_at, range(width))))
        while (best_pair := tree.lowest())[0] != _NO_MERGE:
            rank, left = best_pair
            right = next_pos[left]
            symbols[left], symbols[right] = int(self._merged[rank]), _GAP
            next_pos[left] = next_pos[right]
            prev_pos[next_pos[right]] = left
            for changed in (prev_pos[left], right, left):
                tree.update(changed, rank_at(changed))
        return symbols


class Decoder:
    """Decodes lists of token ids. Joins tokens with spaces if the tokenizer file has no decoder."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        self._byte_level = spec["decoder"] is not None
        id_to_token = {
            token_id: token for token, token_id in spec["model"]["vocab"].items()
        }
        id_to_token |= {token["id"]: token["content"] for token in spec["added_tokens"]}
        alphabet = _byte_alphabet() if self._byte_level else {}

        def token_to_bytes(token: str) -> bytes:
            is_byte_level = alphabet.keys() >= set(token)
            return bytes(map(alphabet.get, token)) if is_byte_level else token.encode()

        self._tokens = pa.array(map(token_to_bytes, id_to_token.values()), pa.binary())
        self._numbers = pd.Index(list(id_to_token))

    def __call__(self, rows: pa.ListArray) -> pa.StringArray:
        indices = self._numbers.get_indexer(
            rows.flatten().fill_null(_GAP).to_numpy().astype(int)
        )
        indices, lengths = _remove_gaps(indices, _list_lengths(rows))
        tokens = to_list_array(self._tokens.take(indices), lengths)
        if not self._byte_level:
            return pc.binary_join(tokens, b" ").cast(pa.string())
        texts = pc.binary_join(tokens, b"").to_pylist()
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())


class _VectorizedLookup:
    """An integer-to-integer mapping with vectorized key lookups."""

    def __init__(self, entries: dict[int, int], default: int):
        self.entries = entries
        self._keys = pd.Index(list(entries), dtype=np.int64)
        self._values = np.array([*entries.values(), default], np.int64)

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        return self._values[self._keys.get_indexer(keys)]


def _build_character_lookup(vocab: dict[str, int], suffix: str) -> _VectorizedLookup:
    return _VectorizedLookup(
        {ord(t[0]): token_id for t, token_id in vocab.items() if t and t[1:] == suffix},
        _GAP,
    )


def _remove_gaps(
    symbols: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    present = symbols != _GAP
    return symbols[present], reduce_lists(np.add, present, lengths)


def _byte_alphabet() -> dict[str, int]:
    """Map byte-level characters to bytes. Visible bytes map to themselves; others use U+0100 up."""
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and chr(byte) != " "
    ]
    remapped = sorted(set(range(256)) - set(printable))
    return {chr(byte): byte for byte in printable} | {
        chr(256 + n): b for n, b in enumerate(remapped)
    }
