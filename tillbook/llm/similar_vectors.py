"""Cluster near-duplicate embeddings by cosine similarity.

1. Deduplicate identical vectors into a single node with a row count.
2. Fit centroids on a sample to define shards, and assign each node to its few nearest shards.
3. Build a robust-pruned graph per shard, and merge each node's neighbour lists across shards.
4. For each node, search the merged graph of each of its shards, starting from the medoids and the
   node itself. Verify candidates in double precision, and count a pair in its first shared shard.
5. Audit recall against brute force, and retry with more overlap and a wider beam if it is too low.
   If that does not help, or on request, compare all vectors by blockwise brute force instead.

Tasks return link counts and spanning star edges, never all pairs. An oversized shard is split into
sub-partitions (*parts*) that are searched pairwise. A dense cluster of near-duplicates would need
many parts, but all nodes within half the threshold angle of a centroid (its *core*) are guaranteed
to link, so their links are counted without a search.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, replace
from math import acos, ceil, isqrt

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm import flat_graph
from tillbook.llm.arrays import to_list_array
from tillbook.llm.centres import Centres
from tillbook.llm.flat_graph import NO_NODE
from tillbook.llm.frames import get_shuffle_partitions
from tillbook.llm.union_find import components, stars_of_matrix, with_component
from tillbook.operators.relational import flag_members, lookup
from tillbook.workspace import materialize, working_space

_MAX_ATTEMPTS = 3
_QUERY_BATCH_SIZE = 256
_SAMPLES_PER_CENTRE = 8
# Up to this many shards, the coarse centroids are enough and need no offsets.
_PLAIN_CENTRES = 1024
# The search also expands points just below the threshold, since they can lead to more matches.
_SLACK = 0.01
# Beam multiplier for cross-part queries, which cannot start at themselves and run only one way.
_VISITOR_BEAMS = 3

_LINKS_SCHEMA = "node long, n_links long, one long, other long"


@dataclass(frozen=True)
class GraphSettings:
    """Settings for graph construction, search and the recall audit.

    ``fit_values`` caps the centroid training sample, measured in vector components. The audit
    compares every id divisible by ``audit_every`` against all rows, plus about ``audit_vectors``
    others so that the estimate is reliable on small tables. Its cost is quadratic, so increase
    ``audit_every`` as the table grows. ``exact`` skips the graph and compares every vector by
    brute force, which finds every link.
    """

    shard_nodes: int = 1500
    part_nodes: int = 4096
    overlap: int = 3
    degree: int = 16
    beam: int = 20
    fit_values: int = 1 << 23
    audit_every: int = 50
    audit_vectors: int = 1000
    least_recall: float = 0.9
    exact: bool = False


def similar_vectors(
    vectors: DataFrame,
    threshold: float = 0.95,
    settings: GraphSettings = GraphSettings(),
) -> DataFrame:
    """Link (``vec_id``, ``embedding``) rows whose cosine similarity is at least ``threshold``.

    Returns one row per input row with ``vec_id``, ``n_links`` (the number of other rows directly
    linked), ``component_id`` (the lowest reachable id), ``kept`` (whether the row has that id) and
    ``audited_recall`` (null if the audit found no links).

    A vector has no links if it is null, empty or zero, contains a null or non-finite value, or has
    no id. Vectors of different dimensions never link. Duplicate rows link to each other, and rows
    with the same id share a component. Extra columns are ignored; empty input gives empty output.
    """
    vector = F.col("embedding").cast("array<double>")
    rows = vectors.select(F.col("vec_id").cast("long"), vector.alias("vector"))
    rows = rows.withColumn("digest", F.when(_is_valid_vector(), _digest("vector")))
    with working_space(vectors.sparkSession, "similar-vectors") as persist_result:
        nodes = rows.dropna(subset="digest").groupBy("digest", "vector")
        nodes = nodes.agg(
            F.min("vec_id").alias("lowest"),
            F.count("*").alias("copies"),
            F.max(F.col("vec_id") % settings.audit_every == 0).alias("audited"),
        )
        nodes = materialize(
            nodes.withColumn("node", F.monotonically_increasing_id()), "nodes"
        )
        links, recall = _find_links(nodes, threshold, settings)

        totals = links.groupBy("node").agg(F.sum("n_links").alias("n_links"))
        node_counts = materialize(
            nodes.drop("vector").join(totals, "node", "left").fillna(0), "sums"
        )
        n_links = F.coalesce(F.col("n_links") + F.col("copies") - 1, F.lit(0)).alias(
            "n_links"
        )
        per_row = rows.join(node_counts, "digest", "left").select(
            "vec_id", n_links, "lowest"
        )
        per_row = materialize(per_row, "counted-rows")

        duplicate_edges = per_row.select(
            F.col("vec_id").alias("one"), F.col("lowest").alias("other")
        )
        edges = duplicate_edges.unionByName(links, allowMissingColumns=True).where(
            "one != other"
        )
        clustered = with_component(per_row.drop("lowest"), components(edges), "vec_id")
        is_canonical = F.col("vec_id").eqNullSafe(F.col("component_id"))
        recall_col = F.lit(recall).cast("double")
        return persist_result(
            clustered.withColumns({"kept": is_canonical, "audited_recall": recall_col})
        )


def _is_valid_vector() -> Column:
    is_finite = F.forall("vector", lambda value: F.abs(value) < float("inf"))
    return (
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("vector", lambda value: value != 0)
    )


def _digest(col_name: str) -> Column:
    return F.struct(
        F.xxhash64(col_name).alias("high"), F.xxhash64(F.lit(1), col_name).alias("low")
    )


def _unit_vectors(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    vectors = pc.list_flatten(column).to_numpy().reshape(len(column), -1)
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _sample(nodes: DataFrame, node_count: int, size: int, hash_col: str) -> DataFrame:
    """Deterministically sample up to ``size`` nodes by ``hash_col``, one half of their digest."""
    fraction = min((size + 100) / node_count, 1.0)
    return (
        nodes.where(F.col(hash_col) / 2.0**64 + 0.5 <= fraction)
        .orderBy(hash_col)
        .limit(size)
    )


def _find_links(
    nodes: DataFrame, threshold: float, settings: GraphSettings
) -> tuple[DataFrame, float | None]:
    """Return the links for all vector dimensions in a single plan, and their audited recall."""
    if not settings.exact:
        audit_fraction = settings.audit_vectors / max(nodes.count(), 1)
        is_audited = F.col("audited") | (
            F.col("digest.high") / 2.0**64 + 0.5 <= audit_fraction
        )
        ground_truth = _brute_force_links(nodes, is_audited, threshold, settings)
        dim_counts = nodes.groupBy(F.size("vector")).count()
        dims_to_shard = dim_counts.where(
            F.col("count") > settings.shard_nodes
        ).collect()
        for _ in range(_MAX_ATTEMPTS):
            centroids = {
                row[0]: _fit_centres(nodes, *row, threshold, settings)
                for row in dims_to_shard
            }
            links = _graph_links(
                _assign_to_shards(nodes, centroids, threshold, settings),
                threshold,
                settings,
            )
            if (
                recall := _recall(links, ground_truth)
            ) is None or recall >= settings.least_recall:
                return links, recall
            settings = replace(
                settings, overlap=2 * settings.overlap, beam=2 * settings.beam
            )
    return _brute_force_links(nodes, F.lit(True), threshold, settings), 1.0


def _graph_links(
    members: DataFrame, threshold: float, settings: GraphSettings
) -> DataFrame:
    graph_df = members.join(
        materialize(_neighbours(members, settings), "graph"), "node", "left"
    )
    return materialize(
        _search(graph_df, threshold, settings).union(_core_links(members)), "found"
    )


def _fit_centres(
    nodes: DataFrame,
    dim: int,
    node_count: int,
    threshold: float,
    settings: GraphSettings,
) -> Centres:
    target_shards = ceil(node_count * settings.overlap / settings.shard_nodes)
    max_centroids = max(settings.fit_values // dim // _SAMPLES_PER_CENTRE, 1)
    n_coarse = min(
        target_shards, max(_PLAIN_CENTRES, isqrt(target_shards)), max_centroids
    )
    dim_nodes = nodes.where(F.size("vector") == dim)
    sample = _sample(
        dim_nodes, node_count, n_coarse * _SAMPLES_PER_CENTRE, "digest.low"
    ).select("vector")
    points = _unit_vectors(sample.toArrow()["vector"]).astype("f4")
    return Centres.fit(
        points, n_coarse, min(ceil(target_shards / n_coarse), max_centroids), threshold
    )


def _assign_to_shards(
    nodes: DataFrame,
    centroids: Mapping[int, Centres],
    threshold: float,
    settings: GraphSettings,
) -> DataFrame:
    """Return one row per node and assigned shard, with its ``part``. Core parts are negative.

    The shard id encodes the vector dimension. A dimension without ``centroids`` gets one shard.
    """
    max_angle = acos(threshold)

    def assign_for_dim(vectors: pa.Array, dim: int) -> pa.Array:
        shards = np.full((len(vectors), 1), dim << 32)
        core = np.full(len(vectors), NO_NODE)
        if dim in centroids:
            nearest, angles = centroids[dim].nearest(
                _unit_vectors(vectors), settings.overlap
            )
            shards = shards + nearest
            core = np.where(angles[:, 0] < max_angle / 2 - 1e-6, shards[:, 0], NO_NODE)
            # Prune centroids that are too far away to be the nearest for any linked node.
            shards[angles > angles[:, :1] + 2 * max_angle] = NO_NODE
        shard_lists = to_list_array(shards.ravel(), np.full(*shards.shape))
        return pa.StructArray.from_arrays([shard_lists, core], ["shards", "core"])

    def find_nearest_shards(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for start in range(0, len(batch), _QUERY_BATCH_SIZE):
                chunk = batch[start : start + _QUERY_BATCH_SIZE]
                dims = pc.list_value_length(chunk).to_numpy()
                results = [
                    assign_for_dim(chunk.filter(dims == n), int(n))
                    for n in np.unique(dims)
                ]
                yield pa.concat_arrays(results).take(
                    dims.argsort(kind="stable").argsort()
                )

    assignment = F.arrow_udf(find_nearest_shards, "shards array<long>, core long")(
        "vector"
    )
    assigned = nodes.withColumn("place", assignment).select(*nodes.columns, "place.*")
    assigned = materialize(assigned, "placed")
    members = assigned.withColumn("shard", F.explode(F.array_remove("shards", NO_NODE)))

    large_cores = (
        assigned.groupBy("core").count().where(F.col("count") > settings.part_nodes)
    )
    members = flag_members(members, large_cores, ["core"], "in_mass")
    members = members.withColumn(
        "core", F.when(F.col("in_mass"), F.col("core")).otherwise(NO_NODE)
    )
    in_core = F.col("core") == F.col("shard")
    part_counts = members.groupBy("shard").agg(
        F.ceil(F.count_if(~in_core) / settings.part_nodes).alias("parts"),
        F.ceil(F.count_if(in_core) / settings.part_nodes).alias("core_parts"),
    )
    part = F.when(in_core, -1 - F.pmod("digest.high", "core_parts"))
    part = part.otherwise(F.pmod("digest.high", "parts"))
    members = lookup(members, part_counts, ["shard"]).withColumn("part", part)
    return materialize(members, "members")


def _repartition_and_group(df: DataFrame, *keys: str):
    """Group with a fixed partition count so AQE cannot coalesce small but CPU-heavy partitions."""
    return df.repartition(get_shuffle_partitions(df), *keys).groupBy(*keys)


def _sort_by_digest(rows: pa.Table) -> pa.Table:
    return rows.take(pc.sort_indices(pc.struct_field(rows["digest"], "low")))


def _neighbours(members: DataFrame, settings: GraphSettings) -> DataFrame:
    """Return each node's ``neighbours`` across all shards, and the shards it is a medoid of."""

    def build_graph(rows: pa.Table) -> pa.Table:
        rows = _sort_by_digest(rows)
        points = _unit_vectors(rows["vector"]).astype("f4")
        ids = rows["node"].to_numpy()
        medoids = flat_graph.find_medoids(points)
        graph = flat_graph.build(points, medoids, settings.degree, settings.beam)
        neighbours = to_list_array(
            ids[graph[graph != NO_NODE]], (graph != NO_NODE).sum(axis=1)
        )
        medoid_of = pc.if_else(
            np.isin(np.arange(len(ids)), medoids), rows["shard"], None
        )
        return pa.table({"node": ids, "neighbours": neighbours, "medoid_of": medoid_of})

    non_core = members.where(F.col("part") >= 0)
    graphs = _repartition_and_group(non_core, "shard", "part").applyInArrow(
        build_graph, "node long, neighbours array<long>, medoid_of long"
    )
    return graphs.groupBy("node").agg(
        F.array_distinct(F.flatten(F.collect_list("neighbours"))).alias("neighbours"),
        F.collect_list("medoid_of").alias("medoid_of"),
    )


def _search(
    graph_df: DataFrame, threshold: float, settings: GraphSettings
) -> DataFrame:
    """For each pair of parts in a shard, query the higher part's graph with the lower's nodes."""

    def search_part_pair(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        rows = _sort_by_digest(rows)
        query_idx, base_idx = (
            np.flatnonzero(rows["part"].to_numpy() == k.as_py()) for k in key[1:]
        )
        query_idx = query_idx if len(base_idx) else base_idx
        return _summarise(
            rows, _linked_pairs(rows, query_idx, base_idx, threshold, settings)
        )

    first_part = F.when(F.col("part") >= 0, -F.col("core_parts")).otherwise(0)
    part_pairs = (
        graph_df.where(F.col("parts") > 0)
        .withColumn("other", F.explode(F.sequence(first_part, F.col("parts") - 1)))
        .withColumns(
            {
                "asking": F.least("part", "other"),
                "hosting": F.greatest("part", "other"),
                "is_medoid": F.array_contains("medoid_of", F.col("shard")).eqNullSafe(
                    True
                ),
            }
        )
    )
    return _repartition_and_group(
        part_pairs, "shard", "asking", "hosting"
    ).applyInArrow(search_part_pair, _LINKS_SCHEMA)


def _linked_pairs(
    rows: pa.Table,
    query_idx: np.ndarray,
    base_idx: np.ndarray,
    threshold: float,
    settings: GraphSettings,
) -> np.ndarray:
    """Return a symmetric adjacency matrix of the verified links to be counted in this shard."""
    adjacency = np.zeros((len(rows), len(rows)), bool)
    points_f64 = _unit_vectors(rows["vector"])
    base_rows = rows.take(base_idx)
    points = points_f64.astype("f4")
    get_base_pos = pd.Index(base_rows["node"].to_numpy()).get_indexer
    sources = pc.list_parent_indices(
        base_rows["neighbours"].combine_chunks()
    ).to_numpy()
    targets = get_base_pos(pc.list_flatten(base_rows["neighbours"]).to_numpy())
    graph = flat_graph.build_adjacency(
        sources[targets != NO_NODE], targets[targets != NO_NODE], len(base_idx)
    )
    medoids = np.flatnonzero(base_rows["is_medoid"].to_numpy())

    self_pos = get_base_pos(rows["node"].to_numpy())
    core = rows["core"].to_numpy()
    shards = pc.list_flatten(rows["shards"]).to_numpy().reshape(len(rows), -1)
    earlier_shards = np.where(shards < rows["shard"][0].as_py(), shards, NO_NODE).T
    for start in range(0, len(query_idx), _QUERY_BATCH_SIZE):
        batch = query_idx[start : start + _QUERY_BATCH_SIZE]
        entry_points = np.column_stack(
            [np.tile(medoids, (len(batch), 1)), self_pos[batch]]
        )
        beam = settings.beam * (_VISITOR_BEAMS if self_pos[batch[0]] == NO_NODE else 1)
        query_pos, match_pos = flat_graph.range_search(
            points[base_idx],
            graph,
            points[batch],
            entry_points,
            beam,
            threshold - _SLACK,
        )
        left = batch[query_pos]
        right = base_idx[match_pos]
        excluded = (left == right) | (core[left] != NO_NODE) & (
            core[left] == core[right]
        )
        for shard in earlier_shards[:, left]:
            excluded |= (shard != NO_NODE) & (earlier_shards[:, right] == shard).any(
                axis=0
            )
        left, right = left[~excluded], right[~excluded]
        is_match = (
            flat_graph.pair_cosines(points_f64, left, points_f64, right) >= threshold
        )
        adjacency[left[is_match], right[is_match]] = adjacency[
            right[is_match], left[is_match]
        ] = True
    return adjacency


def _summarise(rows: pa.Table, adjacency: np.ndarray) -> pa.Table:
    """Return each linked node's count of linked rows and an edge to its local component's root."""
    row_counts = rows["copies"].to_numpy()
    min_ids = rows["lowest"].to_numpy()
    link_counts = np.einsum("ij,j->i", adjacency, row_counts)
    root_idx = np.arange(len(rows))
    children, roots = stars_of_matrix(adjacency, root_idx, root_idx)
    root_idx[children] = roots
    summary = {
        "node": rows["node"],
        "n_links": link_counts,
        "one": min_ids,
        "other": min_ids[root_idx],
    }
    return pa.table(summary).filter(link_counts > 0)


def _core_links(members: DataFrame) -> DataFrame:
    core_members = members.where(F.col("part") < 0)
    totals = core_members.groupBy("shard").agg(
        F.sum("copies").alias("all"), F.min("lowest").alias("other")
    )
    n_links = F.col("all") - F.col("copies")
    return lookup(core_members, totals, ["shard"]).select(
        "node", n_links, "lowest", "other"
    )


def _brute_force_links(
    nodes: DataFrame, query_filter: Column, threshold: float, settings: GraphSettings
) -> DataFrame:
    """Find exact links for the nodes matching ``query_filter`` with a block nested-loop join."""

    def compare_blocks(rows: pa.Table) -> pa.Table:
        points = _unit_vectors(rows["vector"])
        query_mask = rows["asks"].to_numpy()
        node_ids, row_counts, min_ids = (
            rows[name].to_numpy() for name in ("node", "copies", "lowest")
        )
        queries = points[query_mask]
        base_points = points[~query_mask].T
        is_match = node_ids[query_mask, None] != node_ids[~query_mask]
        for start in range(0, len(queries), _QUERY_BATCH_SIZE):
            batch = slice(start, start + _QUERY_BATCH_SIZE)
            is_match[batch] &= queries[batch] @ base_points >= threshold
        link_counts = np.einsum("ij,j->i", is_match, row_counts[~query_mask])
        node_counts = pa.table(
            {"node": node_ids[query_mask], "n_links": link_counts}
        ).filter(link_counts > 0)
        children, roots = stars_of_matrix(
            is_match, min_ids[query_mask], min_ids[~query_mask]
        )
        star_edges = pa.table({"one": children, "other": roots})
        return pa.concat_tables([node_counts, star_edges], promote_options="default")

    def assign_blocks(col_name: str, is_own_side: bool) -> Column:
        all_blocks = F.explode(F.sequence(F.lit(0), F.col(col_name) - 1))
        return (F.pmod("digest.low", col_name) if is_own_side else all_blocks).alias(
            col_name
        )

    flagged = nodes.withColumns({"length": F.size("vector"), "asks": query_filter})
    block_counts = flagged.groupBy("length").agg(
        F.ceil(F.count_if("asks") / settings.part_nodes).alias("asking"),
        F.ceil(F.count("*") / settings.part_nodes).alias("hosting"),
    )
    flagged = lookup(flagged, block_counts.where("asking > 0"), ["length"], "inner")
    node_cols = "length", "node", "vector", "copies", "lowest"
    query_df, base_df = (
        side.select(
            *node_cols,
            F.lit(is_query),
            assign_blocks("asking", is_query),
            assign_blocks("hosting", not is_query),
        )
        for side, is_query in ((flagged.where("asks"), True), (flagged, False))
    )
    block_pairs = query_df.union(base_df).toDF(*node_cols, "asks", "asking", "hosting")
    links = _repartition_and_group(
        block_pairs, "length", "asking", "hosting"
    ).applyInArrow(compare_blocks, _LINKS_SCHEMA)
    return materialize(links, "compared")


def _recall(found_links: DataFrame, ground_truth: DataFrame) -> float | None:
    """Return the lower of overall link recall and mean per-node recall, which large clusters cannot
    dominate. Every link found is already verified, so comparing counts is enough."""
    expected, actual = (
        links.dropna(subset="node").groupBy("node").agg(F.sum("n_links").alias(name))
        for links, name in ((ground_truth, "expected"), (found_links, "got"))
    )
    audited = expected.join(actual, "node", "left").fillna(0)
    return audited.selectExpr(
        "least(sum(got) / sum(expected), avg(got / expected))"
    ).first()[0]
