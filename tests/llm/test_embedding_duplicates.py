import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from sparkmart.llm.binary_codes import BinaryCodes, random_rotation
from sparkmart.llm.embedding_duplicates import embedding_duplicates
from sparkmart.llm.tiles import map_tiles
from tests.compare import assert_rows, rows
from tests.llm.corpus import reference_connected_components

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>, label int"


def unit(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def brute_force_duplicates(vectors, labels):
    adjacency = (unit(vectors) @ unit(vectors).T >= 0.98) & (labels[:, None] == labels)
    component_ids = reference_connected_components(
        range(len(vectors)), zip(*np.nonzero(adjacency))
    )
    return [
        (i, adjacency[i].sum() - 1, component_ids[i], component_ids[i] == i)
        for i in range(len(vectors))
    ]


def test_estimates_are_unbiased_over_rotations():
    vector = np.eye(32)[:1]
    query = unit(np.eye(32)[:1] + np.eye(32)[1:2])
    rotations = (random_rotation(32, seed) for seed in range(1_500))
    estimates = [
        BinaryCodes.of(vector @ rotation).estimates(query @ rotation).item()
        for rotation in rotations
    ]
    assert np.mean(estimates) == pytest.approx(math.sqrt(0.5), abs=0.008)


def test_bounds_keep_pairs_at_threshold_and_prune_unrelated_pairs():
    vectors, noise = unit(np.random.default_rng(0).normal(size=(2, 1_000, 64)))
    orthogonal = unit(noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors)
    candidate_mask = BinaryCodes.of(vectors).may_reach(
        0.98 * vectors + math.sqrt(1 - 0.98**2) * orthogonal, 0.98, 1e-7
    )
    assert candidate_mask.diagonal().all() and candidate_mask.sum() < 1_010


def test_skewed_clusters_match_brute_force(frame):
    rng = np.random.default_rng(1)
    centroids = rng.normal(size=(120, 16))[np.minimum(rng.integers(180, size=600), 119)]
    vectors = centroids + rng.normal(size=(600, 16)) * rng.choice(
        [0, 0.05, 0.15, 0.2], (600, 1)
    )
    labels = (rng.random(600) < 0.1).astype(int)
    vectors_df = frame(
        VECTORS_SCHEMA, list(zip(range(600), vectors.tolist(), labels.tolist()))
    )
    assert_rows(
        embedding_duplicates(vectors_df, block_rows=16),
        brute_force_duplicates(vectors, labels),
    )


def test_dense_cluster_is_counted_without_pairwise_comparison(frame, monkeypatch):
    avg_blocks_compared = []

    def map_tiles_spy(blocked_df, *args):
        avg_blocks_compared.append(
            blocked_df.agg(F.avg(F.col("meets_to") - F.col("meets_from") + 1)).first()[
                0
            ]
        )
        return map_tiles(blocked_df, *args)

    monkeypatch.setattr("sparkmart.llm.embedding_duplicates.map_tiles", map_tiles_spy)
    rng = np.random.default_rng(2)
    noise = np.repeat([0.02, 0.1, 0.2, 5], [1_200, 8, 8, 40])[:, None]
    vectors = (np.ones(16) + noise * rng.normal(size=(len(noise), 16))) * rng.uniform(
        1, 9, noise.shape
    )
    vectors = np.concatenate([vectors, vectors[::10]])
    vectors_df = frame(
        VECTORS_SCHEMA, [(i, vector, 0) for i, vector in enumerate(vectors.tolist())]
    )
    assert_rows(
        embedding_duplicates(vectors_df, block_rows=32),
        brute_force_duplicates(vectors, np.zeros(len(vectors))),
    )
    assert max(avg_blocks_compared) < 3


def test_handles_edge_case_rows(frame):
    invalid = [None, [], [0.0, -0.0], [1.0, None], [1.0, math.nan], [math.inf, 1.0]]
    singletons = (
        [(vector, 1) for vector in invalid * 2]
        + [([1.0, 1.0], None)] * 2
        + [([1.0, 1.0], 2), ([1.0] * 3, 1)]
    )
    duplicates = [
        (100, [1.0, 1.0], 1),
        (100, [1.0, 1.0], 1),
        (101, [1e300, 1e300], 1),
        (102, [1e-300, 1e-300], 1),
    ]
    one_dimensional = [
        (200, [2.0], 1),
        (201, [2.0], 1),
        (202, [-2.0], 1),
        (None, [2.0], 1),
    ]
    vectors_df = frame(
        VECTORS_SCHEMA,
        [(i, *row) for i, row in enumerate(singletons)] + duplicates + one_dimensional,
    )
    expected = [(i, 0, i, True) for i in (*range(len(singletons)), 202, None)] + [
        (200, 1, 200, True),
        (201, 1, 200, False),
    ]
    expected += [(vec_id, 2, 100, vec_id == 100) for vec_id, *_ in duplicates]
    assert_rows(
        embedding_duplicates(
            vectors_df.withColumns(dict.fromkeys(["id", "n_links"], F.lit("x")))
        ),
        expected,
    )


def test_empty_input_returns_no_rows(frame):
    assert (
        rows(
            embedding_duplicates(
                frame(VECTORS_SCHEMA, []).drop("label"), label_column=None
            )
        )
        == []
    )
