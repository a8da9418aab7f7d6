"""A Katz back-off language model (Katz, 1987), stored and queried as partitioned tables.

The probability of an n-gram seen in training is its Good-Turing discounted count divided by its
context's total. An unseen n-gram gets the probability of the (n-1)-gram times its context's back-off
weight. That weight redistributes exactly the discounted mass, so every distribution sums to one.
Discounted unigram mass is split across an estimated number of unknown words. Nothing is pruned.

The counts table is sharded by an n-gram's last two words (Brants et al., 2007), which co-locates it
with its back-off n-grams; unigram counts are derived from word ids. The contexts table is sharded
by the full context. Each block of text looks up its distinct n-grams, then the contexts of any
tokens that cannot be scored from counts alone. The words of an n-gram are stored in reverse order.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm import ngram_tables, varints
from tillbook.llm.arrays import (
    lengths_to_offsets,
    one_list,
    concat_ranges,
    reduce_lists,
)
from tillbook.llm.frames import LARGE_CELL_PARQUET_OPTIONS, cogroup
from tillbook.llm.ngram_tables import CountTableSpec, distinct
from tillbook.llm.routing import FAN_OUT, MESSAGE_SCHEMA, Route
from tillbook.llm.word_ids import END, NO_WORD, START, EncodedCorpus, Vocabulary
from tillbook.workspace import materialize, working_space

TOKENS_PER_SHARD = 1 << 19

# Counts above this threshold are considered reliable and share one undiscounted class.
_MAX_DISCOUNTED_COUNT = 5
_NUM_COUNT_CLASSES = _MAX_DISCOUNTED_COUNT + 2

_METADATA_SCHEMA = (
    "word_shards long, documents long, shards long, fan_out long, "
    "orders array<struct<seen_times array<long>, ngrams long, total long>>"
)
_SCORE_COLUMN_TYPES = {
    "doc_id": "long",
    "trained": "boolean",
    "n_tokens": "long",
    "n_known": "long",
    "base_score": "double",
    "score": "double",
}


@dataclass(frozen=True)
class Discounts:
    """Good-Turing discounts, derived from the counts of counts for one n-gram order."""

    seen_times: tuple[int, ...]
    distinct: int
    total: int

    @classmethod
    def of(cls, stats: Sequence[int | None]) -> Discounts:
        *count_of_counts, num_distinct, total = (int(value or 0) for value in stats)
        return cls(tuple(count_of_counts), num_distinct, total)

    def ratios(self) -> np.ndarray:
        """Return the fraction retained for each count, or 1 where the estimate is outside (0, 1)."""
        ratios = np.ones(_NUM_COUNT_CLASSES)
        count_of_counts = self.seen_times
        cutoff_term = (
            (_MAX_DISCOUNTED_COUNT + 1)
            * count_of_counts[_MAX_DISCOUNTED_COUNT + 1]
            / max(count_of_counts[1], 1)
        )
        for count in range(1, _MAX_DISCOUNTED_COUNT + 1):
            if count_of_counts[count] and cutoff_term < 1:
                adjusted_count = (
                    (count + 1) * count_of_counts[count + 1] / count_of_counts[count]
                )
                ratio = (adjusted_count / count - cutoff_term) / (1 - cutoff_term)
                ratios[count] = ratio if 0 < ratio < 1 else 1
        return ratios

    def kept(self, counts: np.ndarray) -> np.ndarray:
        return counts * self.ratios().take(counts, mode="clip")

    def unseen(self) -> int:
        """Return Chao's estimate of the number of unseen n-grams, floored at the number observed."""
        _, singletons, doubletons, *_ = self.seen_times
        return max(
            singletons * (singletons - 1) // (2 * doubletons + 2), self.distinct, 1
        )

    def word_probabilities(self, counts: np.ndarray) -> tuple[np.ndarray, int]:
        """Return the unigram probabilities for ``counts`` and the total used as their denominator."""
        low_counts = np.arange(len(self.seen_times))
        total, reserved_mass = _total_with_reserve(
            self.total, (low_counts - self.kept(low_counts)) @ self.seen_times
        )
        return (
            np.where(counts > 0, self.kept(counts), reserved_mass / self.unseen())
            / total,
            total,
        )


@dataclass(frozen=True)
class ShardLayout:
    """Sharding and routing configuration for the tables of a model of the given ``order``."""

    order: int
    shards: int
    fan_out: int

    @property
    def counted_widths(self) -> range:
        """The n-gram lengths whose counts are available within a shard."""
        return range(min(self.order, 2), self.order + 1)

    @property
    def context_words(self) -> int:
        return max(self.order - 1, 1)

    def to_counts(self, sums: int = 0) -> Route:
        return Route(
            CountTableSpec(self.order, sums, self.counted_widths[0]),
            self.shards,
            self.fan_out,
        )

    def to_contexts(self, more_keys: int = 0, sums: int = 0) -> Route:
        num_words = self.context_words
        return Route(
            CountTableSpec(num_words + more_keys, sums, num_words),
            self.shards,
            self.fan_out,
        )

    def context(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the context keys of ``ngrams``, padded to the maximum context length."""
        pad_length = self.context_words + 1 - len(ngrams)
        return np.vstack([ngrams[1:], np.full((pad_length, ngrams.shape[1]), NO_WORD)])


@dataclass(frozen=True)
class KatzModel:
    """``counts`` and ``contexts`` have one row per shard; ``discounts`` has one entry per order.

    ``replies`` caches the count lookups computed for each block of ``corpus`` during training, so
    scoring the same corpus does not repeat them.
    """

    vocabulary: Vocabulary
    layout: ShardLayout
    counts: DataFrame
    contexts: DataFrame
    discounts: tuple[Discounts, ...]
    corpus: EncodedCorpus | None = None
    replies: DataFrame | None = None

    @property
    def train_tokens(self) -> int:
        return self.discounts[0].total


def train(
    corpus: EncodedCorpus,
    order: int = 3,
    shard_tokens: int = TOKENS_PER_SHARD,
    fan_out: int = FAN_OUT,
) -> KatzModel:
    """Count all n-grams up to ``order`` in the training documents and compute back-off weights.

    A document's tokens are its words plus an end token. With no training documents, every token maps
    to a single unknown word with probability one. Unigram counts come from the vocabulary, so the
    corpus must have been encoded with its own vocabulary.
    """
    if not corpus.made_vocabulary:
        raise ValueError("train on a corpus that was encoded with its own vocabulary")
    token_count_row = (
        corpus.blocks.select(F.explode("lengths").alias("n"))
        .agg(F.sum(F.col("n") + 1))
        .first()
    )
    layout = ShardLayout(order, (token_count_row[0] or 0) // shard_tokens + 1, fan_out)
    spark = corpus.blocks.sparkSession
    vocabulary = corpus.vocabulary
    counts, replies = _count_ngrams(corpus.blocks, layout)

    sum_exprs = (
        F.sum(F.col("tally")[n])
        for n in range(len(layout.counted_widths) * (_NUM_COUNT_CLASSES + 2))
    )
    ngram_stats = np.reshape(
        counts.select(*sum_exprs).first(), (-1, _NUM_COUNT_CLASSES + 2)
    )
    discounts = tuple(
        map(
            Discounts.of,
            [_discount_statistics(*vocabulary.frequencies.value), *ngram_stats],
        )
    )[:order]
    counts = counts.select("shard", "packed")
    with working_space(spark, "katz-contexts") as persist:
        contexts = persist(
            _compute_backoff_weights(counts, layout, vocabulary, discounts),
            LARGE_CELL_PARQUET_OPTIONS,
        )
    return KatzModel(vocabulary, layout, counts, contexts, discounts, corpus, replies)


def score(corpus: EncodedCorpus, model: KatzModel) -> DataFrame:
    """Score each document of a corpus that was encoded with the model's vocabulary.

    Returns ``doc_id``, ``trained`` (whether it was marked for training), ``n_tokens``, ``n_known``
    (tokens seen in training), ``score`` (the text's log10 probability) and ``base_score`` (the same
    under an add-one smoothed unigram model). Null or empty text is scored as a single end token, and
    long text is not truncated. Duplicate rows and null ids are scored like any other row. An empty
    corpus returns no rows.
    """
    with working_space(corpus.blocks.sparkSession, "scores") as persist:
        replies = (
            model.replies
            if corpus is model.corpus
            else _lookup_counts(corpus.blocks, model)
        )
        partial_scores = _score_by_counts(corpus.blocks, replies, model)
        return persist(
            _score_by_contexts(
                materialize(
                    partial_scores, "begun", options=LARGE_CELL_PARQUET_OPTIONS
                ),
                model,
            )
        )


def save(model: KatzModel, path: str) -> None:
    """Save a model to a new ``path``. An unsaved model lasts only as long as the Spark application."""
    vocabulary = model.vocabulary
    layout = model.layout
    tables = {
        "counts": model.counts,
        "contexts": model.contexts,
        "vocabulary": vocabulary.table,
    }
    for name, table in tables.items():
        table.write.options(**LARGE_CELL_PARQUET_OPTIONS).parquet(f"{path}/{name}")
    sizes = vocabulary.shards, vocabulary.documents, layout.shards, layout.fan_out
    metadata = [(*sizes, list(map(astuple, model.discounts)))]
    model.counts.sparkSession.createDataFrame(metadata, _METADATA_SCHEMA).write.json(
        f"{path}/about"
    )


def load(spark: SparkSession, path: str) -> KatzModel:
    metadata = spark.read.schema(_METADATA_SCHEMA).json(f"{path}/about").first()
    return KatzModel(
        Vocabulary.of(
            spark.read.parquet(f"{path}/vocabulary"),
            metadata.word_shards,
            metadata.documents,
        ),
        ShardLayout(len(metadata.orders), metadata.shards, metadata.fan_out),
        spark.read.parquet(f"{path}/counts"),
        spark.read.parquet(f"{path}/contexts"),
        tuple(
            Discounts(tuple(count_of_counts), *totals)
            for count_of_counts, *totals in metadata.orders
        ),
    )


def _total_with_reserve(total, reserved_mass):
    """Reserve one pseudo-count for unseen events where discounting frees no mass."""
    return total + (reserved_mass == 0), reserved_mass + (reserved_mass == 0)


def _discount_statistics(counts: np.ndarray, num_ngrams: np.ndarray) -> list[int]:
    """Compute the :class:`Discounts` statistics, where ``num_ngrams[i]`` n-grams occur ``counts[i]`` times."""
    num_ngrams = num_ngrams * (counts > 0)
    count_of_counts = np.bincount(
        np.minimum(counts, _NUM_COUNT_CLASSES), num_ngrams, _NUM_COUNT_CLASSES
    )[:_NUM_COUNT_CLASSES]
    return [*map(int, count_of_counts), int(num_ngrams.sum()), int(counts @ num_ngrams)]


def _list_column_to_numpy(block: pa.Table, name: str) -> np.ndarray:
    return block[name][0].values.to_numpy(zero_copy_only=False)


def _ngrams(block: pa.Table, width: int) -> np.ndarray:
    """Return the n-gram ending at each token of a block."""
    lengths = _list_column_to_numpy(block, "lengths")
    starts = lengths_to_offsets(lengths + width)[:-1] + width - 1
    padded = np.full(lengths.sum() + width * len(lengths), START)
    padded[concat_ranges(starts, lengths)] = varints.unpack(block["ids"])[0]
    padded[starts + lengths] = END
    positions = concat_ranges(starts, lengths + 1)
    return np.stack([padded[positions - lag] for lag in range(width)])


def _suffix_counts(table: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Group a shard by ``width``-word suffix and return the group starts and each row's suffix count."""
    starts = np.flatnonzero(ngram_tables.flag_key_changes(table[:width]))
    lengths = np.diff(starts, append=table.shape[1])
    return starts, np.diff(
        lengths_to_offsets(table[-1])[lengths_to_offsets(lengths)]
    ).repeat(lengths)


def _count_ngrams(
    blocks: DataFrame, layout: ShardLayout
) -> tuple[DataFrame, DataFrame]:
    """Return the counts table, with per-shard statistics in ``tally``, and each block's lookup replies.

    N-grams outside the training set are sent with a count of zero so that they also get a reply.
    """
    route = layout.to_counts(sums=1)

    def count_block(block: pa.Table) -> np.ndarray:
        in_training = _list_column_to_numpy(block, "training").repeat(
            _list_column_to_numpy(block, "lengths") + 1
        )
        return route.cargo.add_up(
            np.vstack([_ngrams(block, layout.order), in_training])
        )[0]

    def aggregate_shard(messages: pa.Table) -> pa.Table:
        merged = route.cargo.merge(messages["packed"])
        suffix_counts = [
            _suffix_counts(merged.rows, width) for width in layout.counted_widths
        ]
        stats = [
            _discount_statistics(counts[starts], np.ones_like(starts))
            for starts, counts in suffix_counts
        ]
        packed = ngram_tables.pack(merged.rows.compress(merged.rows[-1] > 0, axis=1))
        shard = {
            "shard": messages["shard"][:1],
            "packed": packed,
            "tally": one_list(np.ravel(stats)),
        }
        replies = merged.reply(
            messages, np.stack([counts for _, counts in suffix_counts])
        )
        return pa.concat_tables([replies, pa.table(shard)], promote_options="default")

    with working_space(blocks.sparkSession, "katz-counts") as persist:
        messages, route_back = route.send(blocks, count_block)
        combined = messages.groupBy("shard").applyInArrow(
            aggregate_shard, f"{MESSAGE_SCHEMA}, tally array<long>"
        )
        combined, is_reply = (
            persist(combined, LARGE_CELL_PARQUET_OPTIONS),
            F.col("block").isNotNull(),
        )
        shard_replies = combined.filter(is_reply).drop("tally")
        replies = route_back(shard_replies)
        return combined.filter(~is_reply), (
            shard_replies
            if replies is shard_replies
            else persist(replies, LARGE_CELL_PARQUET_OPTIONS)
        )


def _compute_backoff_weights(
    counts: DataFrame,
    layout: ShardLayout,
    vocabulary: Vocabulary,
    discounts: Sequence[Discounts],
) -> DataFrame:
    """Build the table of context totals and back-off weights.

    The weight is the mass *reserved* by discounting in the context, divided by the lower-order mass
    not assigned to words *seen* in it. The reserved and seen masses are dictionary-encoded as indices
    into the shard's ``masses`` list, because they repeat far more often than their ratio does. Counts
    are summed as integers per pair of discount classes, so rounding is independent of sharding.
    """
    route = layout.to_contexts(more_keys=1, sums=2)
    num_words = layout.context_words
    frequencies = vocabulary.frequencies
    ratios = np.stack([discount.ratios() for discount in discounts])

    def count_continuations(shard: pa.Table) -> np.ndarray:
        table = ngram_tables.unpack(shard["packed"], layout.order + 1)[0]
        rows = [np.empty((num_words + 3, 0), np.int64)]
        lower_counts = frequencies.value.of(table[0])
        for width in range(2, layout.order + 1):
            starts, ngram_counts = _suffix_counts(table, width)
            sums = np.stack([ngram_counts[starts], lower_counts[starts]])
            ngram_class, lower_class = np.minimum(sums, _NUM_COUNT_CLASSES - 1)
            context = layout.context(table[:width].take(starts, axis=1))
            rows.append(
                np.vstack(
                    [context, ngram_class * _NUM_COUNT_CLASSES + lower_class, sums]
                )
            )
            lower_counts = ngram_counts
        return route.cargo.add_up(np.hstack(rows))[0]

    def aggregate_contexts(messages: pa.Table) -> pa.Table:
        rows = route.cargo.merge(messages["packed"]).rows
        contexts, (classes, ngram_counts, lower_counts) = (
            rows[:num_words],
            rows[num_words:],
        )
        starts = np.flatnonzero(ngram_tables.flag_key_changes(contexts))
        width = (contexts != NO_WORD).sum(0)
        reserved_mass = np.add.reduceat(
            ngram_counts * (1 - ratios[width, classes // _NUM_COUNT_CLASSES]), starts
        )
        seen_mass = np.add.reduceat(
            lower_counts * ratios[width - 1, classes % _NUM_COUNT_CLASSES], starts
        )
        total, reserved_mass = _total_with_reserve(
            np.add.reduceat(ngram_counts, starts), reserved_mass
        )
        # Put zero at index 0 so that contexts missing from the table resolve to zero mass.
        masses = pa.array(
            np.concatenate([[0], reserved_mass, seen_mass])
        ).dictionary_encode()
        mass_indices = masses.indices.to_numpy()[1:].reshape(2, -1)
        packed = ngram_tables.pack(
            np.vstack([contexts.take(starts, axis=1), total, mass_indices])
        )
        shard = messages["shard"][:1]
        return pa.table(
            {"shard": shard, "packed": packed, "masses": one_list(masses.dictionary)}
        )

    messages = route.send(
        counts.withColumnRenamed("shard", "block"), count_continuations
    ).messages
    schema = "shard long, packed array<binary>, masses array<double>"
    return messages.groupBy("shard").applyInArrow(aggregate_contexts, schema)


def _lookup_counts(blocks: DataFrame, model: KatzModel) -> DataFrame:
    layout = model.layout
    route = model.layout.to_counts()

    def lookup_in_shard(requests: pa.Table, shard: pa.Table) -> pa.Table:
        merged = route.cargo.merge(requests["packed"])
        results = []
        table = ngram_tables.unpack(shard["packed"], layout.order + 1)[0]
        for width in layout.counted_widths:
            starts, counts = _suffix_counts(table, width)
            suffix_table = np.vstack([table[:width], counts]).take(starts, axis=1)
            results.append(
                ngram_tables.lookup_values(suffix_table, merged.rows[:width])
            )
        return merged.reply(requests, np.vstack(results))

    messages, route_back = route.send(
        blocks, lambda block: distinct(_ngrams(block, layout.order))[0]
    )
    replies = cogroup(messages, model.counts, "shard").applyInArrow(
        lookup_in_shard, MESSAGE_SCHEMA
    )
    return materialize(
        route_back(replies), "counts", options=LARGE_CELL_PARQUET_OPTIONS
    )


def _score_by_counts(
    blocks: DataFrame, replies: DataFrame, model: KatzModel
) -> DataFrame:
    """Return each block's partial scores, with the contexts and counts of its unresolved tokens.

    If an n-gram is discounted, its context has no reserved pseudo-count. The context's total then
    equals its count, which was already fetched for the previous token.
    """
    layout = model.layout
    discounts = model.discounts
    frequencies = model.vocabulary.frequencies

    def compute_partial_scores(block: pa.Table, block_replies: pa.Table) -> pa.Table:
        ngrams = _ngrams(block, layout.order)
        lengths = _list_column_to_numpy(block, "lengths") + 1
        keys, inverse = distinct(ngrams)
        counts = layout.to_counts().read(
            block_replies, keys, len(layout.counted_widths)
        )
        counts = np.vstack([frequencies.value.of(keys[0]), counts])[: layout.order]
        counts = counts.take(inverse, axis=1)

        is_unresolved = np.ones(len(inverse), bool)
        probs = np.ones(len(inverse))
        if layout.order > 1:
            discounted_counts = discounts[-1].kept(counts[-1])
            is_unresolved = (discounted_counts == counts[-1]) | (ngrams[1] == START)
            np.divide(
                discounted_counts,
                np.roll(counts[-2], 1),
                out=probs,
                where=~is_unresolved,
            )
        base_probs = (counts[0] + 1) / (discounts[0].total + discounts[0].distinct + 1)
        token_metrics = {
            "n_known": counts[0] > 0,
            "base_score": np.log10(base_probs),
            "score": np.log10(probs),
            "n_open": is_unresolved,
        }
        return pa.table(
            {
                "block": block["block"],
                "doc_id": block["doc_ids"],
                "trained": block["training"],
                "n_tokens": one_list(lengths),
                **{
                    name: one_list(reduce_lists(np.add, token_metrics[name], lengths))
                    for name in token_metrics
                },
                "contexts": varints.pack_columns(
                    layout.context(ngrams.compress(is_unresolved, axis=1))
                ),
                "counts": varints.pack_columns(counts.compress(is_unresolved, axis=1)),
            }
        )

    score_fields = ", ".join(
        f"{name} array<{data_type}>" for name, data_type in _SCORE_COLUMN_TYPES.items()
    )
    unresolved_fields = (
        "n_open array<long>, contexts array<binary>, counts array<binary>"
    )
    return cogroup(blocks, replies, "block").applyInArrow(
        compute_partial_scores, f"block long, {score_fields}, {unresolved_fields}"
    )


def _score_by_contexts(partial_scores: DataFrame, model: KatzModel) -> DataFrame:
    layout = model.layout
    discounts = model.discounts
    route = model.layout.to_contexts()

    def get_context_keys(block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct contexts of all lengths and each token's indices into them, shortest first."""
        full_contexts = varints.unpack_columns(block["contexts"], layout.context_words)[
            0
        ]
        lags, widths = np.ogrid[: layout.context_words, 1 : layout.order]
        contexts = np.where((lags < widths)[..., None], full_contexts[:, None], NO_WORD)
        keys, inverse = distinct(contexts.reshape(len(full_contexts), -1))
        return keys, inverse.reshape(contexts.shape[1:])

    def lookup_in_shard(requests: pa.Table, shard: pa.Table) -> pa.Table:
        merged = route.cargo.merge(requests["packed"])
        table = ngram_tables.unpack(shard["packed"], layout.context_words + 3)[0]
        context_stats = ngram_tables.lookup_values(table, merged.rows)
        masses = np.append(pc.list_flatten(shard["masses"]).to_numpy(), 0.0)
        context_stats[1:] = masses.view(np.int64)[context_stats[1:]]
        return merged.reply(requests, context_stats)

    def compute_final_scores(block: pa.Table, block_replies: pa.Table) -> pa.Table:
        keys, inverse = get_context_keys(block)
        context_stats = route.read(block_replies, keys, 3)
        counts = varints.unpack_columns(block["counts"], layout.order)[0]
        probs, _ = _probabilities(
            counts,
            [context_stats.take(indices, axis=1) for indices in inverse],
            discounts,
        )
        remaining_scores = reduce_lists(
            np.add, np.log10(probs), _list_column_to_numpy(block, "n_open")
        )
        scores = {name: block[name][0].values for name in _SCORE_COLUMN_TYPES}
        return pa.table(
            scores | {"score": _list_column_to_numpy(block, "score") + remaining_scores}
        )

    messages, route_back = route.send(
        partial_scores.select("block", "contexts"),
        lambda block: get_context_keys(block)[0],
    )
    replies = cogroup(messages, model.contexts, "shard").applyInArrow(
        lookup_in_shard, MESSAGE_SCHEMA
    )
    replies = materialize(
        route_back(replies), "contexts", options=LARGE_CELL_PARQUET_OPTIONS
    )
    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in _SCORE_COLUMN_TYPES.items()
    )
    return cogroup(partial_scores, replies, "block").applyInArrow(
        compute_final_scores, schema
    )


def _probabilities(
    counts: np.ndarray,
    context_stats: Sequence[np.ndarray],
    discounts: Sequence[Discounts],
) -> tuple[np.ndarray, np.ndarray | int]:
    """Return each token's probability and context total. Inputs run from lowest to highest order."""
    if len(counts) == 1:
        return discounts[0].word_probabilities(counts[0])
    lower_probs, lower_total = _probabilities(
        counts[:-1], context_stats[:-1], discounts
    )
    total, (reserved_mass, seen_mass) = np.maximum(
        context_stats[-1][0], 1
    ), context_stats[-1][1:].view(float)
    remaining_mass = np.maximum(1 - seen_mass / lower_total, np.finfo(float).eps)
    backoff_weight = np.where(
        reserved_mass > 0, reserved_mass / total / remaining_mass, 1
    )
    discounted_probs = discounts[len(counts) - 1].kept(counts[-1]) / total
    return (
        np.where(counts[-1] > 0, discounted_probs, backoff_weight * lower_probs),
        total,
    )
