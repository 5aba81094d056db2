import math
from collections import Counter

import numpy as np
import pytest

from shelfpulse.llm.cells import assign_cells, spherical_kmeans
from shelfpulse.llm.embedding_duplicates import cluster_embedding_duplicates
from shelfpulse.llm.queries import embedding_near_dedup
from tests.llm.support import (
    count_shuffled_rows,
    sample_rows,
    reference_connected_components,
    with_conflicting_columns,
)
from tests.support import assert_distributed, assert_rows_equal, data_dir, create_df

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>, label int"


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def brute_force(rows, threshold):
    ids, vectors, labels = (np.array(column) for column in zip(*rows))
    adjacency = (l2_normalize(vectors) @ l2_normalize(vectors).T >= threshold) & (
        labels[:, None] == labels
    )
    edges = ids[np.argwhere(np.triu(adjacency, 1))].tolist()
    degrees = Counter(node for edge in edges for node in edge)
    roots = reference_connected_components(ids.tolist(), edges)
    return [(node, degrees[node], root, node == root) for node, root in roots.items()]


def test_matches_brute_force_on_sample_embeddings(spark):
    result = embedding_near_dedup(spark, data_dir("sf0.01"))
    assert_distributed(result)
    rows = sample_rows("embeddings", "vec_id", "embedding", "label")
    assert_rows_equal(result, brute_force(rows, 0.98))


@pytest.mark.parametrize(
    "sizes", [{}, {"cell_rows": 20, "block_rows": 30, "sample_rows": 300}]
)
def test_counts_edges_exactly_once_across_cell_and_block_boundaries(spark, sizes):
    rng = np.random.default_rng(1)
    random_vectors = rng.normal(size=(900, 4))
    dense_cluster = random_vectors[0] + rng.normal(scale=0.1, size=(200, 4))
    vectors = rng.permutation(
        np.concatenate(
            [
                random_vectors,
                dense_cluster,
                [dense_cluster[0]] * 400,
                3 * random_vectors[:20],
            ]
        )
    )
    rows = [
        (vec_id, vector.tolist(), vec_id % 2) for vec_id, vector in enumerate(vectors)
    ]
    result = cluster_embedding_duplicates(
        create_df(spark, rows, EMBEDDINGS_SCHEMA), 0.98, "label", **sizes
    )
    assert_rows_equal(result, brute_force(rows, 0.98))


def test_shuffle_scales_linearly_with_near_duplicate_count(spark, no_broadcasts):
    def measure_shuffle(num_vectors):
        dense_cluster = np.random.default_rng(3).normal(1, 0.02, (num_vectors, 8))
        embeddings = create_df(
            spark,
            [
                (vec_id, vector.tolist(), 0)
                for vec_id, vector in enumerate(dense_cluster)
            ],
            EMBEDDINGS_SCHEMA,
        )

        def run_clustering():
            clusters = cluster_embedding_duplicates(
                embeddings, cell_rows=50, block_rows=20
            )
            assert_rows_equal(
                clusters.select("n_links", "component_id").distinct(),
                [(num_vectors - 1, 0)],
            )

        return count_shuffled_rows(spark, run_clustering)

    assert measure_shuffle(4000) < 4.4 * measure_shuffle(1000)


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ]
    singletons = [(10 + i, vector, 1) for i, vector in enumerate(invalid_vectors * 2)]
    singletons += [(30, [1.0, 0.0], None), (31, [1.0, 0.0], None), (32, [1.0, 0.0], 2)]
    singletons += [
        (33, [1.0, 0.0, 0.0], 1),
        (34, [-1.0, 0.0], 1),
        (None, [1.0, 0.0], 1),
    ]
    duplicates = [(1, [1e300, 0.0], 1), (2, [1e-300, 0.0], 1), (2, [1e-300, 0.0], 1)]
    embeddings = with_conflicting_columns(
        create_df(spark, singletons + duplicates, EMBEDDINGS_SCHEMA), "kept", "cell"
    )
    expected = [(1, 2, 1, True), (2, 2, 1, False), (2, 2, 1, False)]
    expected += [(vec_id, 0, vec_id, True) for vec_id, *_ in singletons]
    assert_rows_equal(
        cluster_embedding_duplicates(embeddings, within="label"), expected
    )


def test_vectors_with_same_id_have_separate_degrees_and_share_component(spark):
    unit_x, unit_y = [1.0, 0.0, 0.0], [0.0, 1.0, 0.0]
    rows = [
        (1, unit_x),
        (5, unit_x),
        (5, unit_y),
        (5, [0.0, 1.0, 0.19]),
        (5, None),
        (9, unit_y),
    ]
    rows += [(10, [0.0, 1.0, -0.19]), (20, [0.0, 0.0, 1.0])]
    result = cluster_embedding_duplicates(
        create_df(spark, [(*row, 0) for row in rows], EMBEDDINGS_SCHEMA)
    )
    expected = [
        (1, 1, 1),
        (5, 1, 1),
        (5, 3, 1),
        (5, 2, 1),
        (5, 0, 1),
        (9, 3, 1),
        (10, 2, 1),
    ]
    assert_rows_equal(result.drop("kept"), [*expected, (20, 0, 20)])


def test_handles_empty_table(spark):
    assert (
        cluster_embedding_duplicates(create_df(spark, [], EMBEDDINGS_SCHEMA)).collect()
        == []
    )


def test_cells_match_clusters_and_prune_most_comparisons():
    rng = np.random.default_rng(2)
    vectors = l2_normalize(
        np.tile(np.eye(16), (50, 1)) + rng.normal(scale=0.05, size=(800, 16))
    )
    primary_cells, _, probe_mask = assign_cells(
        vectors, spherical_kmeans(vectors, 16, 0.98), 0.98
    )
    assert primary_cells.tolist() == list(range(16)) * 50 and probe_mask.sum() == 800
