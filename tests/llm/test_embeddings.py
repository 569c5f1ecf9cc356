import math

import numpy as np
import pyarrow as pa
import pytest

from marketlens.llm.embeddings import SimilarityConfig, find_embedding_duplicates
from tests.llm.support import collect_by_id, find_connected_components, frame

VECTORS_DDL = "vec_id bigint, embedding array<float>, label int"


def generate_clustered_vectors(size: int, dimensions: int, noise: float) -> np.ndarray:
    """Generate clustered vectors with varied norms and some exact duplicates; one cluster has about a third of them."""
    rng = np.random.default_rng(size)
    cluster_ids = np.maximum(0, rng.integers(-size // 12, size // 6, size))
    centroids = rng.standard_normal((size // 6, dimensions))[cluster_ids]
    vectors = (centroids + noise * rng.standard_normal(centroids.shape)) * rng.uniform(
        0.1, 9, (size, 1)
    )
    return np.vstack([vectors, vectors[:10], vectors[:5]]).astype(np.float32)


def brute_force_semantic_duplicates(
    vectors: np.ndarray, labels: np.ndarray, cosine_threshold: float
) -> dict[int, tuple]:
    unit_vectors = vectors.astype(float) / np.linalg.norm(
        vectors.astype(float), axis=1, keepdims=True
    )
    adjacency = (
        (unit_vectors @ unit_vectors.T >= cosine_threshold)
        & (labels[:, None] == labels)
        & ~np.eye(len(unit_vectors), dtype=bool)
    )
    roots = find_connected_components(
        range(len(unit_vectors)), np.argwhere(adjacency).tolist()
    )
    return {
        vec_id: (adjacency[vec_id].sum(), root, vec_id == root)
        for vec_id, root in roots.items()
    }


@pytest.mark.parametrize(
    ("screening", "noise", "in_tables"),
    [
        (SimilarityConfig(block_size=64), 0.29, False),
        (SimilarityConfig(cosine=0.9999, block_size=16), 0.01, True),
    ],
)
def test_embedding_duplicates_match_brute_force(spark, screening, noise, in_tables):
    vectors = generate_clustered_vectors(400, 48, noise)
    labels = np.arange(len(vectors)) % 2
    assert (screening.tables(256)[0] > 1) == in_tables
    result_df = find_embedding_duplicates(
        frame(spark, zip(range(len(vectors)), vectors, labels), VECTORS_DDL), screening
    )
    assert collect_by_id(
        result_df, "n_links", "component_id", "kept"
    ) == brute_force_semantic_duplicates(vectors, labels, screening.cosine)


def test_invalid_vectors_and_null_labels_have_no_matches(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    unmatched_rows = [
        (vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors * 2)
    ]
    unmatched_rows += [
        (20, [1, 2], None),
        (21, [1, 2], None),
        (22, [1, 2], 2),
        (23, [1, 2, 0], 1),
        (24, [5], 1),
        (25, [-5], 1),
    ]
    matched_rows = [(30, [1, 2], 1), (31, [1e38, 2e38], 1), (32, [1e-40, 2e-40], 1)]
    result_df = find_embedding_duplicates(
        frame(
            spark,
            [*unmatched_rows, *matched_rows, matched_rows[0], (None, [1, 2], 1)],
            VECTORS_DDL,
        )
    )
    expected = {vec_id: (0, vec_id) for vec_id, _, _ in unmatched_rows} | dict.fromkeys(
        (30, 31, 32), (2, 30)
    )
    assert collect_by_id(result_df, "n_links", "component_id") == expected


def test_cosine_estimates_are_unbiased_and_within_error_margin():
    pair = np.zeros((2, 64))
    pair[0, 0], pair[1, :2] = 1, (0.93, math.sqrt(1 - 0.93**2))
    errors = []
    for seed in range(150):
        config = SimilarityConfig(seed=seed)
        codes = pa.table({**config.encode(pair, 2), "dimensions": [64, 64]})
        estimate, margin = (
            array.item() for array in config.estimates(codes[:1], codes[1:])
        )
        assert abs(estimate - 0.93) < margin < 0.45
        errors.append(estimate - 0.93)
    assert abs(np.mean(errors)) < 3 * np.std(errors) / math.sqrt(len(errors))


def test_lsh_compares_small_fraction_of_pairs_in_large_group():
    nb_tables, nb_bits = SimilarityConfig().tables(2**30)
    assert nb_tables / 2**nb_bits < 1e-3
