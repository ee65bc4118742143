import random
from itertools import combinations, pairwise

import numpy as np
import pytest
from pyspark.sql.functions import expr, lit, xxhash64

from tallydeck.llm import queries
from tallydeck.llm.links import smallest_linked
from tallydeck.llm.simhash import (
    covering_masks,
    drop_near_duplicates,
    group_near_duplicates,
)
from tests.compare import assert_rows
from tests.llm.corpora import (
    assert_colliding_columns_preserved,
    make_documents_df,
    generate_text,
    make_rows_df,
    brute_force_components,
    with_colliding_columns,
)


def assert_groups_are_exact(rows, radius):
    fingerprints = {row.doc_id: row.fingerprint % 2**64 for row in rows}
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= radius
    ]
    assert {row.doc_id: row.component_id for row in rows} == brute_force_components(
        fingerprints, edges
    )


@pytest.mark.parametrize("fixed", [0, covering_masks(0, 4)[7], 2**58 - 1])
def test_any_four_free_bits_are_excluded_by_some_mask(fixed):
    masks = covering_masks(fixed, 4)
    free_bits = [1 << bit for bit in range(64) if not fixed >> bit & 1]
    uncovered = np.array([sum(bits) for bits in combinations(free_bits, 4)], np.uint64)
    for mask in masks:
        assert mask & fixed == fixed != mask
        uncovered = uncovered[uncovered & mask != 0]
    assert (len(masks), len(uncovered)) == (31, 0)


def test_fingerprint_is_bitwise_majority_of_shingle_hashes(spark):
    shingles_by_text = {
        " A\tb\nÉ  d e f ": ["a b É d e", "b É d e f"],
        "x x x x x y": ["x x x x", "x x x x", "x x x y"],
        "Only three words": ["only three words"],
    }
    actual = (
        group_near_duplicates(make_documents_df(spark, list(shingles_by_text)))
        .orderBy("doc_id")
        .collect()
    )
    for row, shingles in zip(actual, shingles_by_text.values(), strict=True):
        hashes = (
            spark.range(1)
            .select([xxhash64(lit(shingle)) for shingle in shingles])
            .first()
        )
        majority_bits = [
            bit
            for bit in range(64)
            if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
        ]
        assert row.fingerprint % 2**64 == sum(1 << bit for bit in majority_bits)


@pytest.mark.parametrize(("radius", "max_bucket"), [(4, 1024), (4, 32), (2, 8), (0, 2)])
def test_groups_match_brute_force_even_with_bucket_splitting(spark, radius, max_bucket):
    rng, texts = random.Random(1), []
    for doc_id in range(500):
        words = generate_text(doc_id % 2 if doc_id < 450 else doc_id, 400).split()
        for _ in range(rng.randint(0, 6)):
            words[rng.randrange(400)] = f"changed{doc_id}"
        texts.append(" ".join(words))
    rows = group_near_duplicates(
        make_documents_df(spark, texts), max_distance=radius, max_bucket=max_bucket
    ).collect()
    assert 52 < len({row.component_id for row in rows}) < len(texts)
    assert_groups_are_exact(rows, radius)


def test_groups_match_brute_force_on_sample(spark, sample_dir):
    groups_df = queries.simhash_groups(spark, sample_dir)
    assert groups_df.filter("fingerprint NOT RLIKE '^[0-9a-f]{16}$'").isEmpty()
    assert_groups_are_exact(
        groups_df.withColumn(
            "fingerprint", expr("bigint(conv(fingerprint, 16, -10))")
        ).collect(),
        4,
    )


def test_handles_nulls_duplicates_long_texts_and_colliding_columns(spark):
    prefix = generate_text(0, 70_000)
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "a b"),
        (4, "a b"),
        (5, "A B"),
        (None, "a b"),
        (None, "alone"),
    ]
    rows += [
        (6, f"{prefix} one"),
        (7, f"{prefix} two"),
        (8, f"{prefix} {generate_text(1, 200_000)}"),
    ]
    docs_df = with_colliding_columns(make_documents_df(spark, rows), "component_id")
    groups_df = group_near_duplicates(docs_df)
    expected = zip(
        [row[0] for row in rows], [1, 1, 1, 4, 4, 4, 4, None, 6, 6, 8], strict=True
    )
    assert_rows(groups_df.select("doc_id", "component_id"), list(expected))
    assert_rows(groups_df.filter("doc_id <= 3").select("fingerprint"), [(0,)] * 3)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert_rows(
        deduplicated_df.select("doc_id"), [(1,), (4,), (None,), (None,), (6,), (8,)]
    )
    assert_colliding_columns_preserved(deduplicated_df)
    assert drop_near_duplicates(docs_df.limit(0)).isEmpty()


def test_long_chains_resolve_to_minimum_node_id(spark):
    nodes = random.Random(0).sample(range(-100, 100), 90)
    edges = [*pairwise(nodes[:60]), *[(nodes[60], node) for node in nodes[60:]]]
    result_df = smallest_linked(make_rows_df(spark, "a long, b long", edges))
    assert dict(result_df.collect()) == brute_force_components(nodes, edges)


def test_small_graph_is_not_coalesced_to_one_partition(spark, monkeypatch):
    edges_df = make_rows_df(
        spark, "a long, b long", [(3, 2), (2, 1), (1, 2), (7, 7), (9, 8)]
    )
    monkeypatch.setattr(
        type(edges_df), "coalesce", lambda *_: pytest.fail("the links were gathered")
    )
    assert_rows(smallest_linked(edges_df), [(1, 1), (2, 1), (3, 1), (8, 8), (9, 8)])
