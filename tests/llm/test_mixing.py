from collections import Counter, defaultdict
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallydeck.llm import mixing, queries
from tests.compare import assert_rows
from tests.llm.corpora import (
    assert_colliding_columns_preserved,
    make_documents_df,
    generate_text,
    with_colliding_columns,
)

CORPUS = [
    (
        n,
        generate_text(n, 1 + n * 7 % 60),
        None,
        ["hot", "hot", "b", "hot", None, "c"][n % 6],
    )
    for n in range(300)
]
WEIGHTS = {"hot": 5, "b": 1, "c": 9, None: 2}


def reference_apportionment(votes, seats, limits):
    allocation = [0] * len(votes)
    for _ in range(seats):
        if eligible := [
            party
            for party, vote in enumerate(votes)
            if vote and allocation[party] < limits[party]
        ]:
            allocation[
                max(
                    eligible,
                    key=lambda party: Fraction(votes[party])
                    / (2 * allocation[party] + 1),
                )
            ] += 1
    return allocation


@settings(database=None, deadline=None)
@given(
    st.lists(st.tuples(st.integers(0, 12), st.integers(0, 40)), min_size=1, max_size=6),
    st.integers(0, 90),
)
def test_sainte_lague_matches_reference_apportionment(parties, seats):
    votes, limits = zip(*parties)
    assert mixing.sainte_lague(votes, seats, limits) == reference_apportionment(
        votes, seats, limits
    )


def test_redistributes_excess_above_cap():
    weights = [Fraction(weight) for weight in (3, 1, 2, 0)]
    assert mixing.capped_targets(Fraction(120), weights, [20, 200, 60, 50]) == [
        20,
        40,
        60,
        0,
    ]
    assert mixing.capped_targets(Fraction(999), weights, [20, 200, 60, 50]) == [
        20,
        200,
        60,
        0,
    ]


def test_each_shard_gets_its_quota_of_fixed_size_blocks(spark, monkeypatch):
    monkeypatch.setattr(mixing, "BLOCKS_PER_SOURCE", 1)
    rows = mixing.plan_mix(
        make_documents_df(spark, CORPUS), WEIGHTS, block_tokens=50, shards=4
    ).collect()
    row_by_source = {
        row.source: row
        for row in sorted(rows, key=lambda row: (row.source is None, row.source))
    }
    block_sizes = defaultdict(Counter)
    token_usage = Counter()
    for row in rows:
        for piece in (piece for copy in row.copies for piece in copy.pieces):
            block_sizes[row.source][piece.shard, piece.block] += piece.tokens
            assert piece.first_token + piece.tokens <= row.size
            token_usage.update(
                (row.doc_id, piece.first_token + offset)
                for offset in range(piece.tokens)
            )
    assert max(token_usage.values()) == 2
    assert token_usage.total() == sum(row.taken for row in rows)

    targets = [row.target for row in row_by_source.values()]
    assert row_by_source["c"].target == 2 * row_by_source["c"].source_size
    assert sum(targets) == pytest.approx(1.5 * sum(row.size for row in rows))
    total_blocks = round(sum(targets) / 50)
    block_limits = [-(-2 * row.source_size // 50) for row in row_by_source.values()]
    for n_shards in range(1, 5):
        block_counts = [
            sum(shard < n_shards for shard, _ in block_sizes[source])
            for source in row_by_source
        ]
        assert block_counts == reference_apportionment(
            targets, total_blocks * n_shards // 4, block_limits
        )
    for source, row in row_by_source.items():
        assert sum(size != 50 for size in block_sizes[source].values()) <= 1
        assert abs(block_sizes[source].total() - row.target) < 50


def test_sampling_depends_on_seed_but_not_row_order_or_partitioning(spark):
    docs_df = make_documents_df(spark, CORPUS)
    cases = (
        (docs_df, 0),
        (make_documents_df(spark, CORPUS[::-1]).repartition(7), 0),
        (docs_df, 1),
    )
    baseline, reordered, reseeded = (
        sorted(mixing.plan_mix(df, WEIGHTS, seed=seed).collect()) for df, seed in cases
    )
    assert baseline == reordered != reseeded


def test_sample_source_token_counts_are_close_to_targets(spark, sample_dir):
    plan_df = queries.source_mix(spark, sample_dir)
    assert plan_df.filter("taken > 2 * size").isEmpty()
    for _, target, sampled_tokens in (
        plan_df.groupBy("source", "target").sum("taken").collect()
    ):
        assert sampled_tokens == pytest.approx(target, rel=0.005)


def test_weights_cycle_over_sources_in_code_point_order(spark):
    docs_df = make_documents_df(
        spark, [(0, "x", None, source) for source in (None, "b", "😀", "B", "～", "b")]
    )
    assert mixing.cyclic_source_weights(docs_df, (3, 1, 2)) == {
        "B": 3,
        "b": 1,
        "～": 2,
        "😀": 3,
        None: 1,
    }


def test_planned_and_mixed_token_counts_match_for_edge_case_rows(spark):
    duplicate_row = (5, "a\tb c", None, "s")
    rows = [
        (0, None, None, "s"),
        (1, " \n", None, "empty"),
        (None, "a b"),
        (3, "x", None, "unweighted"),
        duplicate_row,
        duplicate_row,
    ]
    docs_df = with_colliding_columns(
        make_documents_df(spark, [*rows, (6, generate_text(0, 200_000), None, "long")]),
        "taken",
        "target",
    )
    plan_df = mixing.plan_mix(
        docs_df, {"s": 1, "empty": 1, None: 1, "long": 1}, block_tokens=4
    )
    long_doc_sampled_tokens = plan_df.filter("doc_id = 6").first().taken
    assert long_doc_sampled_tokens == pytest.approx(300_000, abs=4)
    short_docs_df = plan_df.filter("NOT doc_id <=> 6").select(
        "doc_id", "size", "target", "taken"
    )
    expected = [
        (0, 0, 8.0, 0),
        (1, 0, 0.0, 0),
        (None, 2, 4.0, 4),
        (3, 1, 0.0, 0),
        (5, 2, 8.0, 4),
        (5, 2, 8.0, 4),
    ]
    assert_rows(short_docs_df, expected)

    mixed_df = mixing.apply_mix(docs_df, plan_df)
    assert_colliding_columns_preserved(mixed_df)
    mixed_rows = mixed_df.collect()
    assert all(len(row.text.encode().split()) == row.taken for row in mixed_rows)
    assert Counter(row.doc_id for row in mixed_rows) == {None: 2, 5: 4, 6: 2}
    assert sum(row.taken for row in mixed_rows) == long_doc_sampled_tokens + 12


def test_empty_corpus_returns_empty_mix(spark):
    docs_df = make_documents_df(spark, [])
    assert mixing.apply_mix(docs_df, mixing.plan_mix(docs_df, {})).isEmpty()
    with pytest.raises(ValueError, match="negative"):
        mixing.plan_mix(docs_df, {"a": -1})
