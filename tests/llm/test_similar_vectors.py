from __future__ import annotations

import numpy as np
import pytest

from tests.helpers import assert_same_rows, values
from tests.llm.corpus import reference_connected_components, with_conflicting_columns
from tillbook.llm import flat_graph
from tillbook.llm.centres import Centres
from tillbook.llm.similar_vectors import GraphSettings, similar_vectors


def make_embeddings_df(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(list(rows), "vec_id long, embedding array<double>")
    )


def make_clustered_vectors(
    seed: int, cluster_sizes: list[int], noise: float, dim: int = 24
) -> np.ndarray:
    rng = np.random.default_rng(seed)
    vectors = np.repeat(
        rng.normal(size=(len(cluster_sizes), dim)), cluster_sizes, axis=0
    )
    vectors = rng.permutation(vectors + noise * rng.normal(size=vectors.shape))
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def reference_similarity_groups(vectors: np.ndarray) -> list[tuple]:
    adjacency = vectors @ vectors.T >= 0.95
    component_ids = reference_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    return [
        (n, row.sum() - 1, component_ids[n], component_ids[n] == n)
        for n, row in enumerate(adjacency)
    ]


def test_invalid_vectors_have_no_links(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("inf"), 1.0],
    ] * 2
    linked_vectors = [
        [3.0, 4.0],
        [3.0, 4.0],
        [3e200, 4.1e200],
        [1.0, 2.0, 3.0],
        [1.0, 2.0, 3.1],
    ]
    rows = list(enumerate([*linked_vectors, [4.0, -3.0], [5.0], *invalid_vectors]))
    result_df = similar_vectors(
        make_embeddings_df(spark, [*rows, rows[4], (None, [3.0, 4.0])])
    )
    expected = [(0, 2, 0, True), (1, 2, 0, False), (2, 2, 0, False), (3, 2, 3, True)]
    expected += [(4, 2, 3, False)] * 2 + [
        (n, 0, n, True) for n in (None, *range(5, len(rows)))
    ]
    assert_same_rows(result_df.drop("audited_recall"), expected)


def test_empty_input_produces_no_groups(spark):
    assert similar_vectors(make_embeddings_df(spark, [])).count() == 0


@pytest.mark.parametrize(
    "fit_values", [1 << 20, 800], ids=["plain centres", "with offsets"]
)
def test_large_near_duplicate_cluster_is_fully_counted_across_partitions(
    spark, fit_values
):
    vectors = make_clustered_vectors(1, [450, 30] + [2] * 100 + [1] * 300, noise=0.13)
    settings = GraphSettings(shard_nodes=200, part_nodes=120, fit_values=fit_values)
    result_df = similar_vectors(
        make_embeddings_df(spark, enumerate(vectors.tolist())), settings=settings
    )
    assert_same_rows(
        result_df.drop("audited_recall"), reference_similarity_groups(vectors)
    )


def test_low_audited_recall_widens_search(spark):
    vectors = make_clustered_vectors(2, [2] * 700, noise=0.21)
    settings = GraphSettings(shard_nodes=30, overlap=1)
    actual = values(
        similar_vectors(
            make_embeddings_df(spark, enumerate(vectors.tolist())), 0.95, settings
        )
    )
    link_counts, expected = (
        np.array([row[1] for row in rows])
        for rows in (actual, reference_similarity_groups(vectors))
    )
    assert (
        link_counts <= expected
    ).all() and link_counts.sum() >= 0.9 * expected.sum() > 500
    assert actual[0][-1] == pytest.approx(link_counts.sum() / expected.sum(), abs=0.03)


def test_exact_search_finds_all_links_across_blocks(spark):
    vectors = make_clustered_vectors(5, [150] + [2] * 200, noise=0.21)
    settings = GraphSettings(part_nodes=100, exact=True)
    result_df = similar_vectors(
        make_embeddings_df(spark, enumerate(vectors.tolist())), settings=settings
    )
    assert_same_rows(
        result_df.drop("audited_recall"), reference_similarity_groups(vectors)
    )


def test_recall_is_null_when_audit_finds_no_links(spark):
    result_df = similar_vectors(
        make_embeddings_df(spark, enumerate(np.eye(3).tolist()))
    )
    assert values(result_df, "n_links", "audited_recall") == [(0, None)] * 3


def test_small_sample_produces_many_balanced_shards_that_colocate_neighbours():
    vectors = make_clustered_vectors(4, [1] * 30_000, noise=0)
    centres = Centres.fit(vectors[:240], 30, 30, threshold=0.95)
    neighbours = vectors + 0.2 * np.roll(vectors, 1, axis=0)
    neighbours /= np.linalg.norm(neighbours, axis=1, keepdims=True)
    vector_shards, neighbour_shards = (
        centres.nearest(batch, 3)[0] for batch in (vectors, neighbours)
    )
    shard_sizes = np.bincount(vector_shards[:, 0])
    assert np.count_nonzero(shard_sizes) > 800 and shard_sizes.max() < 120
    assert (vector_shards[:, :, None] == neighbour_shards[:, None, :]).any(
        axis=(1, 2)
    ).mean() > 0.95


def test_range_search_from_medoids_is_not_limited_by_beam_width():
    vectors = make_clustered_vectors(3, [300] + [3] * 200, noise=0.15).astype("f4")
    indexed, queries = vectors[100:], vectors[:100]
    entry_points = flat_graph.find_medoids(indexed)
    graph = flat_graph.build(indexed, entry_points, degree=16, beam=20)
    matches = flat_graph.range_search(
        indexed, graph, queries, np.tile(entry_points, (100, 1)), 20, 0.95
    )
    expected = queries @ indexed.T >= 0.95
    assert graph.shape == (800, 16) and expected[matches].all()
    has_links = expected.any(axis=1)
    recalls = (
        np.bincount(matches[0], minlength=100)[has_links]
        / expected.sum(axis=1)[has_links]
    )
    assert recalls.mean() > 0.95
