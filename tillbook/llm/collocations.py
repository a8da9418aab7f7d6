"""Mine collocations: phrases whose words co-occur far more often than expected by chance.

A phrase is only as cohesive as its weakest split, so it gets the minimum score over all two-way
splits. Counts come from a de Bruijn graph of the whole corpus, and all arithmetic is exact.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.llm import de_bruijn
from tillbook.llm.de_bruijn import PHRASE_KEY, first_words, last_words
from tillbook.llm.frames import get_shuffle_partitions
from tillbook.operators.relational import lookup
from tillbook.workspace import materialize, working_space


@dataclass(frozen=True)
class CollocationRules:
    """Criteria for selecting which phrases to report.

    Attributes:
        most_words: Maximum number of words in a candidate. The minimum is two.
        least_count: Minimum number of occurrences of a candidate.
        nested_percent: A candidate is dropped if a single longer candidate accounts for at least
            this percentage of its occurrences.
        top: Maximum number of phrases returned per language.
    """

    most_words: int = 5
    least_count: int = 100
    nested_percent: int = 100
    top: int = 2000


def collocations(
    docs: DataFrame, rules: CollocationRules = CollocationRules()
) -> DataFrame:
    """Return the top-scoring phrases per ``lang``. See :func:`de_bruijn.build` for tokenization.

    Returns ``lang``, ``rank``, ``phrase``, its count ``a``, the counts ``l`` and ``r`` of the two
    sides of its weakest split, the language's total word count ``n``, and the ``score``
    floor(1000 * a * n / (l * r)). Ties between splits go to the first. Equal scores are ordered by
    descending count, then by the phrase's bytes. For maximum-length phrases, ``path_words`` is the
    length of the fixed passage they always occur in, which helps identify boilerplate.

    Null and empty texts contribute no words, and long texts are not truncated. Duplicate rows are
    each counted. Ids and extra columns are ignored, and empty input returns no rows.
    """
    with working_space(docs.sparkSession, "collocations") as persist_result:
        return persist_result(
            rank_phrases(
                de_bruijn.build(docs, rules.most_words, rules.least_count), rules
            )
        )


def rank_phrases(graph: de_bruijn.PhraseGraph, rules: CollocationRules) -> DataFrame:
    """Compute the output of :func:`collocations` from a prebuilt graph.

    The rules must not request longer or rarer phrases than the graph was built for.
    """
    if rules.most_words > graph.edge_words or rules.least_count < graph.least_count:
        raise ValueError(
            "the graph lacks phrases as long or as rare as the rules ask for"
        )
    is_eligible = (F.col("size") <= rules.most_words) & (
        F.col("weight") >= rules.least_count
    )
    phrases = materialize(graph.phrases().filter(is_eligible), "phrases")
    candidates = _drop_nested_phrases(
        phrases.filter(F.col("size") > 1), rules.nested_percent
    )
    scored = _find_weakest_splits(lookup(candidates, graph.totals, ["lang"]), phrases)
    # Take the top phrases per salted partition first, so no single task ranks a whole language.
    salt = F.pmod(F.xxhash64("phrase"), F.lit(get_shuffle_partitions(scored)))
    ranked = _select_top_phrases(
        _select_top_phrases(scored, rules.top, "lang", salt), rules.top, "lang"
    )
    return ranked.select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score", "path_words"
    )


def _multiply_as_decimal(left_col: str, right_col: str) -> Column:
    """Multiply two counts as a decimal of up to 38 digits, as the product may overflow 64 bits."""
    return F.col(left_col).cast("decimal(19,0)") * F.col(right_col).cast(
        "decimal(19,0)"
    )


def _drop_nested_phrases(candidates: DataFrame, nested_percent: int) -> DataFrame:
    """Drop candidates with at least ``nested_percent`` of their occurrences in one longer phrase.

    A phrase is never more frequent than its subphrases, so checking one-word extensions is enough.
    """
    sub_size = F.col("size") - 1
    subphrases = F.explode(
        F.array(first_words("phrase", sub_size), last_words("phrase", sub_size))
    )
    extensions = candidates.filter(sub_size > 1).select(
        "lang", subphrases.alias("phrase"), "weight"
    )
    max_extension_counts = extensions.groupBy(*PHRASE_KEY).agg(
        F.max("weight").alias("longer")
    )
    is_standalone = F.col("longer").isNull() | (
        100 * F.col("longer") < nested_percent * F.col("weight")
    )
    return (
        candidates.join(max_extension_counts, PHRASE_KEY, "left")
        .filter(is_standalone)
        .drop("longer")
    )


def _find_weakest_splits(candidates: DataFrame, phrases: DataFrame) -> DataFrame:
    split_pos = F.col("cut")
    splits = (
        candidates.withColumnRenamed("weight", "a")
        .withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
        .withColumn("head", first_words("phrase", split_pos))
        .withColumn("tail", last_words("phrase", F.col("size") - split_pos))
    )
    counts = phrases.select(*PHRASE_KEY, "weight")
    for side_col, count_col in (("head", "l"), ("tail", "r")):
        splits = lookup(
            splits, counts.toDF("lang", side_col, count_col), ["lang", side_col]
        )
    score = F.call_function(
        "div", 1000 * _multiply_as_decimal("a", "n"), _multiply_as_decimal("l", "r")
    )
    weakest_split = F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias(
        "worst"
    )
    group_cols = [*PHRASE_KEY, "a", "n", "path_words"]
    return splits.groupBy(*group_cols).agg(weakest_split).select(*group_cols, "worst.*")


def _select_top_phrases(
    scored: DataFrame, top_n: int, *partition_cols: Column | str
) -> DataFrame:
    rank_window = Window.partitionBy(*partition_cols).orderBy(
        F.desc("score"), F.desc("a"), "phrase"
    )
    ranked = scored.withColumn("rank", F.row_number().over(rank_window).cast("long"))
    return ranked.filter(F.col("rank") <= top_n)
