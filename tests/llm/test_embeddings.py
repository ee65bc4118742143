from itertools import product

import numpy as np
import pytest

from tallydeck.llm import queries
from tallydeck.llm.embeddings import group_near_duplicate_vectors
from tallydeck.llm.product_codes import calibrate_product_code
from tallydeck.storage.scratch import materialized
from tests.compare import assert_rows
from tests.llm.corpora import (
    make_rows_df,
    brute_force_components,
    with_colliding_columns,
)


def normalize_vectors(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def make_vectors_at_cosine(rng, vectors, cosine):
    orthogonal = rng.normal(size=vectors.shape)
    orthogonal = normalize_vectors(
        orthogonal - (orthogonal * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def make_vectors_df(spark, rows):
    return make_rows_df(spark, "vec_id long, embedding array<double>", rows)


def get_actual_and_expected_links(spark, vectors, **options):
    vectors_df = materialized(
        make_vectors_df(spark, enumerate(vectors.tolist())), "vectors"
    )
    actual = (
        group_near_duplicate_vectors(vectors_df, **options).orderBy("vec_id").collect()
    )
    adjacency = normalize_vectors(vectors) @ normalize_vectors(vectors).T >= 0.9
    return actual, adjacency & ~np.eye(len(vectors), dtype=bool)


@pytest.mark.parametrize(("n_vectors", "blocks"), [(300, 2), (5 * 10**6, 3)])
def test_decode_returns_exactly_the_directions_above_threshold(n_vectors, blocks):
    code = calibrate_product_code(48, n_vectors, 0.9, 0.5, seed=0)
    unit_vectors = normalize_vectors(np.random.default_rng(1).normal(size=(5, 48)))
    row_indices, directions = code.decode(unit_vectors)
    assert len(code.books) == blocks
    for row_index, vector in enumerate(unit_vectors):
        dot_products = sum(np.ix_(*(code.books @ vector))).ravel()
        threshold = min(
            code.threshold, np.partition(dot_products, -code.filters)[-code.filters]
        )
        required, allowed = (
            set(np.flatnonzero(dot_products >= threshold + margin))
            for margin in (1e-5, -1e-5)
        )
        assert required <= set(directions[row_indices == row_index]) <= allowed


def test_spherical_caps_stay_small_for_a_billion_vectors():
    code = calibrate_product_code(64, 10**9, 0.9, 0.98, seed=0)
    n_blocks, n_codewords, _ = code.books.shape
    row_indices, _ = code.decode(
        normalize_vectors(np.random.default_rng(1).normal(size=(100, 64)))
    )
    assert len(row_indices) / 100 < 400
    assert 10**9 * len(row_indices) / 100 / n_codewords**n_blocks < 64


@pytest.mark.parametrize("dimension", [2, 8, 64, 384])
def test_high_recall_at_threshold_without_false_positives(spark, dimension):
    rng = np.random.default_rng(dimension)
    base = normalize_vectors(
        rng.normal(size=(100 if dimension == 2 else 1_200, dimension))
    )
    vectors = np.vstack(
        [
            base,
            3 * make_vectors_at_cosine(rng, base[::2], 0.9001),
            make_vectors_at_cosine(rng, base[1::2], 0.8999),
        ]
    )
    actual, adjacency = get_actual_and_expected_links(spark, vectors)
    link_counts = np.array([row.n_links for row in actual])
    assert (link_counts <= adjacency.sum(axis=1)).all()
    assert link_counts.sum() >= 0.95 * adjacency.sum()


@pytest.mark.parametrize(
    ("tile", "tightness"), [(1_024, 0.995), (25, 0.995), (25, 0.985)]
)
def test_link_counts_are_exact_with_skewed_cluster_sizes(spark, tile, tightness):
    rng = np.random.default_rng(0)
    base = normalize_vectors(rng.normal(size=(400, 32)))
    cluster = make_vectors_at_cosine(rng, base[[0] * 150], tightness)
    chain = [base[1:2]]
    for _ in range(15):
        chain.append(make_vectors_at_cosine(rng, chain[-1], 0.999))
    vectors = rng.permutation(np.vstack([base, cluster, cluster[[0] * 40], *chain]))
    actual, adjacency = get_actual_and_expected_links(spark, vectors, tile=tile)
    components = brute_force_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    assert actual == [
        (vec_id, adjacency[vec_id].sum(), component_id, vec_id == component_id)
        for vec_id, component_id in components.items()
    ]


def test_handles_cluster_too_large_for_pairwise_comparison(spark):
    coordinates_sql = ", ".join(
        f"{axis % 5} + 0.02 * randn({axis})" for axis in range(16)
    )
    cluster_df = spark.range(40_000).selectExpr(
        "id AS vec_id", f"array({coordinates_sql}) AS embedding"
    )
    assert_rows(
        group_near_duplicate_vectors(cluster_df)
        .groupBy("n_links", "component_id")
        .count(),
        [(39_999, 0, 40_000)],
    )


def test_handles_invalid_vectors_duplicates_mixed_dimensions_and_colliding_columns(
    spark,
):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
    ]
    rows = [
        (vec_id, vector)
        for vec_id, (vector, _) in enumerate(product(invalid_vectors, range(2)))
    ]
    expected = [(vec_id, 0, vec_id, True) for vec_id, _ in rows]
    rows += [
        (20, [1e300, 1e300]),
        (21, [1e-310, 1e-310]),
        (21, [1e-310, 1e-310]),
        (None, [1.0, 1.0]),
    ]
    expected += [
        (20, 1, 20, True),
        (21, 1, 20, False),
        (21, 1, 20, False),
        (None, 0, None, True),
    ]
    rows += [(30, [1.0, 1.0, 0.0]), (31, [2.0]), (32, [5.0]), (33, [-5.0])]
    expected += [
        (30, 0, 30, True),
        (31, 1, 31, True),
        (32, 1, 31, False),
        (33, 0, 33, True),
    ]
    rows += [(40, [1.0, -1.0]), (40, [0.0, 0.0, 1.0]), (41, [2.0, -2.0])]
    expected += [(40, 1, 40, True), (40, 0, 40, True), (41, 1, 40, False)]
    vectors_df = with_colliding_columns(make_vectors_df(spark, rows), "n_links", "cap")
    assert_rows(group_near_duplicate_vectors(vectors_df), expected)
    assert group_near_duplicate_vectors(vectors_df.limit(0)).isEmpty()


def test_sample_has_no_near_duplicates(spark, sample_dir):
    groups_df = queries.embedding_groups(spark, sample_dir)
    assert_rows(groups_df.groupBy("n_links", "kept").count(), [(0, True, 500)])
