"""Train the two zstandard dictionaries used to distinguish toxic text from ordinary text.

Most of a toxic document is ordinary language. zstandard's built-in trainer would fill both
dictionaries with it, crowding out the few discriminative passages. Each dictionary is therefore
built from content selected for its class:

* The ordinary dictionary holds the ordinary language that most resembles toxic language.
* The toxic dictionary holds words and passages that are far more frequent in toxic text, followed by
  the same ordinary language. A window with no toxic content thus compresses equally well with both.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

from tillbook.llm.arrays import (
    dense_ranks,
    mix64,
    parent_indices,
    reduce_lists,
    run_start_mask,
    stable_argsort,
)
from tillbook.llm.texts import NON_ALPHANUMERIC, Words, split_words

# Shorter matches are mostly noise. Words are padded to this length, including two enclosing spaces.
MIN_MATCH_LENGTH = 6

_MIN_DICTIONARY_BYTES = 32 << 10
_MAX_TOXIC_WORDS = 4000
_MAX_LOOKALIKE_WORDS = 1500
_STEM_BYTES = (5, 6, 7, 8)
_SEED_NGRAM_SIZES = (2, 3, 4)
_MAX_SEEDS = 200
_MAX_EXTENSION_WORDS = 16
_MIN_PASSAGE_DOC_FREQUENCY = 5
_MIN_ENRICHMENT = 8
_MIN_LOG_LIKELIHOOD_RATIO = 9

# zstandard leaves very short input uncompressed and skips matching in the last eight bytes.
_PADDING = bytes(24)


@dataclass(frozen=True)
class Dictionaries:
    toxic: bytes
    ordinary: bytes


def extract_padded_words(texts: pa.Array) -> Words:
    """Split texts into words, dropping punctuation and padding short words with underscores."""
    words = split_words(texts, NON_ALPHANUMERIC)
    pad_lengths = np.maximum(
        MIN_MATCH_LENGTH - 2 - pc.binary_length(words.vocabulary).to_numpy(), 0
    )
    padded = pc.binary_join_element_wise(
        words.vocabulary, pc.binary_repeat(b"_", pad_lengths), b""
    )
    return words._replace(vocabulary=padded)


def make_compressor(
    content: bytes, least_match: int = MIN_MATCH_LENGTH
) -> Callable[[Iterable[bytes]], np.ndarray]:
    """Return a function that computes each window's compressed length using this dictionary."""
    params = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_LAZY,
        min_match=least_match,
        window_log=17,
        hash_log=16,
        chain_log=16,
        search_log=6,
    )
    # Pad both ends: zstandard shrinks its tables for small dictionaries and never indexes the tail.
    padded = content.rjust(_MIN_DICTIONARY_BYTES, b"#") + b"#" * 8
    dictionary = zstandard.ZstdCompressionDict(
        padded, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    compress = zstandard.ZstdCompressor(
        dict_data=dictionary, compression_params=params
    ).compress
    return lambda windows: np.array(
        [len(compress(window + _PADDING)) for window in windows], np.int64
    )


def fit(texts: pa.Array, is_toxic: np.ndarray) -> Dictionaries:
    """Train on full texts. Both dictionaries are empty if no text is toxic."""
    words = extract_padded_words(texts)
    vocabulary = words.vocabulary.to_numpy(zero_copy_only=False)
    toxic_mask = np.repeat(is_toxic, words.lengths)
    toxic_counts, ordinary_counts = _class_counts(
        words.codes, _deduplicate_by_context(words.codes, 1), toxic_mask
    )
    word_scores = _find_discriminative_words(vocabulary, toxic_counts, ordinary_counts)
    passages = _find_discriminative_passages(words, toxic_mask, word_scores > 0)
    toxic_content = [
        b" ".join(vocabulary[list(passage)]) for passage in sorted(set(passages))
    ]
    toxic_content = b"".join(
        map(
            _pad_with_spaces,
            [
                *toxic_content,
                *vocabulary[_top_k_ascending(word_scores, _MAX_TOXIC_WORDS)],
            ],
        )
    )

    candidate_ids = np.flatnonzero((ordinary_counts > 1) & (word_scores == 0))
    candidates = list(map(_pad_with_spaces, vocabulary[candidate_ids]))
    bytes_saved = make_compressor(b"", least_match=4)(candidates) - make_compressor(
        toxic_content, least_match=4
    )(candidates)
    candidate_scores = (ordinary_counts[candidate_ids] - 1) * np.maximum(
        bytes_saved - 1, 0
    ) ** 2
    lookalikes = b"".join(
        map(
            _pad_with_spaces,
            vocabulary[
                candidate_ids[_top_k_ascending(candidate_scores, _MAX_LOOKALIKE_WORDS)]
            ],
        )
    )
    return Dictionaries(toxic_content + lookalikes, lookalikes)


def _pad_with_spaces(passage: bytes) -> bytes:
    return b" %b " % passage


def _top_k_ascending(scores: np.ndarray, k: int) -> np.ndarray:
    """Return indices of the top ``k`` positive scores, best last: a dictionary's tail is cheapest to reference."""
    positive_indices = np.flatnonzero(scores > 0)
    return positive_indices[np.argsort(scores[positive_indices], kind="stable")[-k:]]


def _find_discriminative_words(
    vocabulary: np.ndarray, toxic_counts: np.ndarray, ordinary_counts: np.ndarray
) -> np.ndarray:
    scores = _enrichment(toxic_counts, ordinary_counts)
    for stem_length in _STEM_BYTES:
        stems = pa.array([word[:stem_length] for word in vocabulary], pa.binary())
        stem_ids = stems.dictionary_encode().indices.to_numpy()
        # Cap each word form's count at two so that one toxic word cannot flag all words with its stem.
        stem_scores = _enrichment(
            *(
                np.bincount(stem_ids, np.minimum(n, 2))
                for n in (toxic_counts, ordinary_counts)
            )
        )
        scores = np.maximum(
            scores, stem_scores[stem_ids] * (toxic_counts > ordinary_counts)
        )
    return scores


def _find_discriminative_passages(
    words: Words, toxic_mask: np.ndarray, is_discriminative: np.ndarray
) -> Iterator[tuple[int, ...]]:
    """Extend seed n-grams into passages that recur in toxic texts with no discriminative word."""
    codes = words.codes
    doc_indices = parent_indices(words.lengths)
    has_discriminative_word = (
        reduce_lists(np.add, is_discriminative[codes], words.lengths)[doc_indices] > 0
    )
    ngram_ids = codes.astype(np.int64)
    is_eligible = ~(toxic_mask & has_discriminative_word)
    for ngram_size in _SEED_NGRAM_SIZES:
        ngram_ids = dense_ranks(
            ngram_ids * len(is_discriminative) + np.roll(codes, 1 - ngram_size)
        )
        positions = _deduplicate_by_context(codes, ngram_size)
        positions = positions[is_eligible[positions]]
        unique_per_doc = positions[
            _first_occurrence_indices(
                ngram_ids[positions] * len(words.lengths) + doc_indices[positions]
            )
        ]
        toxic_counts, ordinary_counts = _class_counts(
            ngram_ids, unique_per_doc, toxic_mask
        )
        # Phrases far outnumber words, so some would pass the single-word threshold by chance.
        scores = _enrichment(toxic_counts, ordinary_counts, strictness=2) * (
            toxic_counts >= _MIN_PASSAGE_DOC_FREQUENCY
        )
        for seed in _top_k_ascending(scores, _MAX_SEEDS):
            starts = np.flatnonzero((ngram_ids == seed) & toxic_mask)
            before = _find_majority_extension(codes, starts, -1)
            after = _find_majority_extension(codes, starts + ngram_size - 1, 1)
            # Reaching the limit in both directions indicates a duplicated text, not a shared passage.
            if min(len(before), len(after)) < _MAX_EXTENSION_WORDS:
                yield *before[::-1], *codes.take(
                    starts[0] + np.arange(ngram_size), mode="wrap"
                ), *after


def _find_majority_extension(
    codes: np.ndarray, positions: np.ndarray, step: int
) -> list[int]:
    """Return the continuation shared by a majority of ``positions`` in the direction of ``step``."""
    extension = []
    for distance in range(1, _MAX_EXTENSION_WORDS + 1):
        words, counts = np.unique_counts(
            codes.take(positions + distance * step, mode="wrap")
        )
        if 2 * counts.max() <= len(positions):
            break
        extension.append(words[counts.argmax()])
    return extension


def _first_occurrence_indices(keys: np.ndarray) -> np.ndarray:
    order = stable_argsort(keys)
    return order[run_start_mask(keys[order])]


def _deduplicate_by_context(codes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Return each n-gram's first position per pair of adjacent words, so duplicates count once."""
    context_hashes = np.zeros(len(codes), np.uint64)
    for offset in range(-1, ngram_size + 1):
        context_hashes = mix64(
            context_hashes + np.roll(codes, -offset).astype(np.uint64) + 1
        )
    return _first_occurrence_indices(context_hashes >> 24)


def _class_counts(
    ngram_ids: np.ndarray, positions: np.ndarray, toxic_mask: np.ndarray
) -> list[np.ndarray]:
    num_ngrams = ngram_ids.max(initial=-1) + 1
    return [
        np.bincount(
            ngram_ids[positions[toxic_mask[positions] == label]], minlength=num_ngrams
        )
        for label in (1, 0)
    ]


def _enrichment(
    toxic_counts: np.ndarray, ordinary_counts: np.ndarray, strictness: int = 1
) -> np.ndarray:
    """Return the log-likelihood ratio for terms significantly enriched in toxic text, otherwise 0."""
    toxic_prior = (toxic_counts.sum() + 1) / (
        toxic_counts.sum() + ordinary_counts.sum() + 2
    )
    total_counts = np.maximum(toxic_counts + ordinary_counts, 1)
    llr = sum(
        count * np.log(np.maximum(count, 1) / (total_counts * prior))
        for count, prior in (
            (toxic_counts, toxic_prior),
            (ordinary_counts, 1 - toxic_prior),
        )
    )
    is_enriched = toxic_counts / toxic_prior >= _MIN_ENRICHMENT * ordinary_counts / (
        1 - toxic_prior
    )
    return np.where(
        is_enriched & (llr >= strictness * _MIN_LOG_LIKELIHOOD_RATIO), llr, 0
    )
