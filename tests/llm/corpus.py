"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column names the operators use internally, added to test inputs to expose name collisions.
CONFLICTING_COLUMNS = (
    "score predicted spans kept doc digest start stop row rest word shard slot segment place "
    "component_id n_shingles one other block training tie ids token pattern host vector node"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "x",
    "Déjà vu, DÉJÀ VU.\u00a0Ｗide\u2003space \u0085",
    "İstanbul ΟΔΟΣ e\u0301 \U0001f469\u200d\U0001f52c",
    "it's they're  we'll\n\n'd 12,345.6 ... a.b,c \x00\x1c <|endoftext|> <|startoftext|>x",
    "日本語の文章には空白がありません。",
]


def prose(seed: int, words: int) -> str:
    """Generate random words of two to four syllables with a skewed frequency distribution."""
    rng = random.Random(seed)
    syllables = "ba ko mi ne ru sa te vo lin dor wen gal pe xi".split()
    return " ".join(
        "".join(
            rng.choices(syllables, range(len(syllables), 0, -1), k=rng.randint(2, 4))
        )
        for _ in range(words)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMNS})


def documents(
    spark: SparkSession, rows: Iterable[tuple], num_partitions: int = 3
) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text)`` rows and add ``CONFLICTING_COLUMNS``."""
    df = spark.createDataFrame(list(rows), "doc_id long, text string")
    return with_conflicting_columns(df.coalesce(num_partitions))


def make_edge_case_rows(texts: Sequence[str | None]) -> list[tuple]:
    """Assign ids to ``texts`` and ``EDGE_CASE_TEXTS``, then add a duplicate and a null-id row."""
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS]))
    return [*rows, rows[0], (None, prose(-1, 30))]


def reference_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            components.update(dict.fromkeys(components[dst], components[src]))
    return {node: min(members) for node, members in components.items()}
