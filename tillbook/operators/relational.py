"""Skew-resistant joins and deduplication."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.workspace import materialize

_FILTER_WORDS = 1 << 20


def parse_or_drop(df: DataFrame, **parse_exprs: Column) -> DataFrame:
    """Set columns from expensive parse expressions and drop rows where any result is null.

    Predicate pushdown would inline the expression into every filter on its result. A one-element
    ``explode`` prevents that, so it runs once per row; filters on other columns still push down.
    """
    for name, expr in parse_exprs.items():
        df = df.withColumn(name, F.explode(F.array(expr))).filter(
            F.col(name).isNotNull()
        )
    return df


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep the row with the lowest ``order_by`` per key. Duplicates are reduced map-side."""
    return _one_per_key(df, keys, order_by, F.min)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep the row with the highest ``order_by`` per key. Duplicates are reduced map-side."""
    return _one_per_key(df, keys, order_by, F.max)


def _one_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], agg_func
) -> DataFrame:
    value_cols = [name for name in df.columns if name not in (*keys, *order_by)]
    deduplicated = df.groupBy(*keys).agg(
        agg_func(F.struct(*order_by, *value_cols)).alias("_winner")
    )
    return deduplicated.select(*keys, "_winner.*").select(*df.columns)


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, based on input file sizes. Does not trigger a job."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def _broadcast_limit(df: DataFrame) -> int:
    return (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size of ``df`` is within the session's broadcast threshold."""
    return estimated_bytes(df) <= _broadcast_limit(df)


def broadcast_or_materialize(table: DataFrame) -> DataFrame:
    """Prepare the smaller side of a join: broadcast it if it fits, otherwise materialize it.

    A table whose inputs are within ``spark.sql.autoBroadcastJoinThreshold`` is broadcast directly.
    Otherwise it is materialized and its size rechecked. If it now fits, the larger side still avoids
    a shuffle. If not, a regular shuffle join is used and adaptive query execution splits the skewed
    partitions, which it cannot do for a side that comes directly from an aggregation.
    """
    if not fits_broadcast(table):
        table = materialize(table, "lookup")
    return F.broadcast(table) if fits_broadcast(table) else table


def mark_bucketed(table: DataFrame, keys: Sequence[str], n_buckets: int) -> DataFrame:
    """Record the table's bucket columns and bucket count in the metadata of each key column."""
    for key in keys:
        table = table.withMetadata(
            key, {"bucketed_by": sorted(keys), "buckets": n_buckets}
        )
    return table


def share_buckets(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> bool:
    """Return whether both sides take ``keys`` unchanged from tables identically bucketed on them."""
    first, *rest = (df.schema[key].metadata for df in (right, left) for key in keys)
    return first.get("bucketed_by") == sorted(keys) and all(
        metadata == first for metadata in rest
    )


def lookup(
    facts: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join facts to a table with at most one row per key, using :func:`broadcast_or_materialize`.

    Identically bucketed sides are joined directly, with no broadcast or shuffle.
    """
    return facts.join(
        table if share_buckets(facts, table, keys) else broadcast_or_materialize(table),
        list(keys),
        how,
    )


def bloom_prefilter(facts: DataFrame, members: DataFrame, *keys: str) -> DataFrame:
    """Drop most facts with no match in ``members``, without a shuffle. An exact join must follow."""
    return bloom_split(facts, members, *keys)[0]


def bloom_split(
    facts: DataFrame, members: DataFrame, *keys: str
) -> tuple[DataFrame, DataFrame]:
    """Split facts into possible matches in ``members`` and definite non-matches, without a shuffle.

    Broadcasts a Bloom filter of at most 2**20 rows regardless of input size. If broadcasting is
    disabled, every fact is a possible match. The keys must have the same types on both sides.
    """
    if _broadcast_limit(facts) <= 0:
        return facts, facts.limit(0)
    key_hash = F.xxhash64(*keys)

    def bit_mask(shift: int) -> Column:
        bit_index = F.shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        return F.call_function("shiftleft", F.lit(1).cast("long"), bit_index)

    word_index = F.pmod(key_hash, F.lit(_FILTER_WORDS))
    mask = bit_mask(32).bitwiseOR(bit_mask(48))
    bloom = members.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    may_match = (word_index == F.col("_word")) & (
        mask.bitwiseAND(F.col("_bits")) == mask
    )
    candidates, unmatched = (
        facts.join(F.broadcast(bloom), may_match, how) for how in ("semi", "anti")
    )
    return candidates, unmatched


def build_duplicate_splitter(
    key: Column | str, *tables: DataFrame
) -> Callable[[DataFrame], tuple[DataFrame, DataFrame]]:
    """Return a function that splits rows into possible duplicates in ``tables`` and unique rows.

    Only key hashes are shuffled, and only once. Rows with equal keys always go to the same output.
    """
    hashes = reduce(
        DataFrame.union, (df.select(F.xxhash64(key).alias("_hash")) for df in tables)
    )
    duplicates = hashes.groupBy("_hash").count().filter(F.col("count") > 1)
    duplicates = materialize(duplicates.select("_hash"), "repeated")

    def split_duplicates(df: DataFrame) -> tuple[DataFrame, DataFrame]:
        candidates, unique = bloom_split(
            df.withColumn("_hash", F.xxhash64(key)), duplicates, "_hash"
        )
        return candidates.drop("_hash"), unique.drop("_hash")

    return split_duplicates


def pick(facts: DataFrame, table: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Run a selective inner :func:`lookup` on wide facts without shuffling most unmatched rows."""
    table = broadcast_or_materialize(table)
    return (
        facts if fits_broadcast(table) else bloom_prefilter(facts, table, *keys)
    ).join(table, list(keys))


def flag_members(
    facts: DataFrame, members: DataFrame, keys: Sequence[str], flag_col: str
) -> DataFrame:
    """Add a boolean column for whether each row's key is in ``members``. Null keys never match."""
    member_keys = (
        members.select(*keys).dropna().distinct().withColumn(flag_col, F.lit(True))
    )
    return lookup(facts, member_keys, keys).withColumn(
        flag_col, F.col(flag_col).isNotNull()
    )


def outer_join_all(dfs: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Full outer join DataFrames that each have one row per key.

    A union followed by an aggregation takes one shuffle for any number of inputs, whereas chained
    full outer joins would reshuffle the growing result for each one. Non-key column names must be
    unique across the inputs.
    """
    unioned = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)
    agg_exprs = [
        F.max(name).alias(name) for name in unioned.columns if name not in keys
    ]
    return unioned.groupBy(*keys).agg(*agg_exprs)


def as_of_join(
    events: DataFrame, versions: DataFrame, keys: Sequence[str], date_col: str
) -> DataFrame:
    """Join each event to the latest version of its key dated on or before the event.

    ``versions`` must have at most one row per key and date. Events are reduced to distinct dates
    first, so each window partition is bounded by the date range rather than the row count, and
    events never fan out to all earlier versions. Events with a null key match nothing.
    """
    value_cols = [name for name in versions.columns if name not in (*keys, date_col)]
    event_dates = events.select(*keys, date_col).dropna().distinct()
    version_structs = versions.select(
        *keys, date_col, F.struct(*value_cols).alias("_version")
    )
    as_of_window = (
        Window.partitionBy(*keys)
        .orderBy(date_col, F.col("_version").isNull())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    latest_versions = (
        version_structs.unionByName(event_dates, allowMissingColumns=True)
        .withColumn("_latest", F.last("_version", ignorenulls=True).over(as_of_window))
        .filter(F.col("_version").isNull() & F.col("_latest").isNotNull())
        .select(*keys, date_col, "_latest.*")
    )
    return lookup(events, latest_versions, [*keys, date_col])


def repartition_across_cores(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition to the default parallelism before a step that is expensive for its input size."""
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism, *keys)


def is_first_in_partition() -> Column:
    """Flag each partition's first row. The id's low 33 bits are the index within the partition."""
    return F.monotonically_increasing_id() % (1 << 33) == 0


def batch_number(key: str, n_batches: int) -> Column:
    """Hash rows evenly into numbered batches, so that equal keys share a batch."""
    return F.pmod(F.xxhash64(key), F.lit(n_batches))


def key_ranges(df: DataFrame, key: str, max_ranges: int) -> list[Column]:
    """Return up to ``max_ranges`` ascending range predicates on a non-null key, e.g. a file name.

    Unlike hash predicates, these are pushed down to the scan, which skips other ranges' row groups.
    """
    range_id = F.ntile(max_ranges).over(Window.orderBy(key))
    binned_keys = df.select(key).distinct().withColumn("range", range_id)
    starts = sorted(
        binned_keys.groupBy("range").agg(F.min(key).cast("string")).collect()
    )[1:]
    bounds = [
        F.col(key) >= F.lit(start).cast(df.schema[key].dataType) for _, start in starts
    ]
    return [
        lower & ~upper
        for lower, upper in pairwise([F.lit(True), *bounds, F.lit(False)])
    ]


def take_ordered(df: DataFrame, order_by: Sequence[str], limit: int) -> DataFrame:
    """Return the first ``limit`` sorted rows with a ``row_no``. Each task keeps at most that many."""
    row_no = F.row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(limit).select(row_no.alias("row_no"), "*")
