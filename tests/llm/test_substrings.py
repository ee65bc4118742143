import random

import pyarrow as pa
import pytest

from tallydeck.llm import arrays, queries, sql, substrings
from tallydeck.llm.substrings import remove_repeated_passages
from tallydeck.llm.tables import to_utf8_bytes
from tallydeck.session import temporary_settings
from tests.compare import assert_matches_sql, assert_rows
from tests.llm.corpora import (
    assert_colliding_columns_preserved,
    make_documents_df,
    generate_text,
    with_colliding_columns,
)


def assert_equals_brute_force(spark, texts, window, **options):
    seen, expected = set(), []
    for doc_id, text in enumerate(texts):
        words, removed = text.encode().split(), set()
        for start in range(len(words) - window + 1):
            if (passage := tuple(words[start : start + window])) in seen:
                removed.update(range(start, start + window))
            seen.add(passage)
        expected.append(
            (
                doc_id,
                [word for index, word in enumerate(words) if index not in removed],
                len(words),
                len(removed),
            )
        )
    actual = remove_repeated_passages(
        make_documents_df(spark, texts).repartition(3), window, **options
    ).collect()
    assert any(row.n_removed for row in actual)
    assert (
        sorted(
            (row.doc_id, row.text.encode().split(), row.n_words, row.n_removed)
            for row in actual
        )
        == expected
    )


def generate_overlapping_texts(seed, n_texts=60):
    rng = random.Random(seed)
    source_words = [
        *generate_text(seed, 400, "abé").split(),
        *["x"] * 40,
        *["y", "Y "] * 20,
    ]
    for _ in range(n_texts):
        starts = rng.choices(range(len(source_words)), k=rng.randint(0, 4))
        words = [
            word
            for start in starts
            for word in source_words[start : start + rng.randint(1, 45)]
        ]
        yield "".join(rng.choice([" ", " ", "\n", "\t \r"]) + word for word in words)


@pytest.mark.parametrize(
    ("window", "bucket_bytes"),
    [(20, 1 << 20), (20, 600), (7, 2_000), (3, 1 << 20), (1, 5_000)],
)
def test_passage_dedup_matches_brute_force_across_bucket_layouts(
    spark, window, bucket_bytes
):
    with temporary_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "4"}
    ):
        assert_equals_brute_force(
            spark,
            list(generate_overlapping_texts(window)),
            window,
            bucket_bytes=bucket_bytes,
        )


def test_hash_collisions_do_not_affect_results(spark, monkeypatch):
    original_hash = arrays.SpanHasher.__call__
    monkeypatch.setattr(
        arrays.SpanHasher, "__call__", lambda *args: original_hash(*args) % 3
    )
    assert_equals_brute_force(spark, list(generate_overlapping_texts(0)), 20)


def test_common_phrase_does_not_skew_buckets(spark):
    texts = [
        f"{generate_text(n, 20)} {generate_text('common', 19)} {generate_text(-n - 0.5, 20)}"
        for n in range(1_500)
    ]
    layout = substrings._plan_bucket_layout(
        make_documents_df(spark, texts).select("doc_id", to_utf8_bytes("text")),
        20,
        10_000,
    )
    batch = pa.record_batch(
        {"doc_id": list(range(len(texts))), "text": [text.encode() for text in texts]}
    )
    bucket_sizes = [
        len(doc_ids)
        for packed_batch in substrings._pack_super_kmers([batch], layout)
        for doc_ids in packed_batch["doc_id"]
    ]
    assert len(layout.heavy_minimisers)
    assert max(bucket_sizes) < 1.5 * sum(bucket_sizes) / layout.buckets


def test_matches_reference_sql_on_sample(spark, sample_dir):
    assert_matches_sql(
        queries.deduplicated_passages(spark, sample_dir),
        sql.DEDUPLICATED_PASSAGES_SQL,
        sample_dir,
    )


def test_handles_nulls_duplicates_whitespace_and_colliding_columns(spark):
    rows = [(0, None), (1, ""), (2, "a b c"), (2, "a b c"), (None, "a b c")]
    rows += [(3, " x\n\na\tb c  y\nA b c "), (4, "a b c")]
    docs_df = with_colliding_columns(
        make_documents_df(spark, rows), "n_words", "N_REMOVED"
    )
    result_df = remove_repeated_passages(docs_df, window=3)
    expected_changes = {3: (" x\n\ny\nA b c ", 8, 3), 4: ("", 3, 3)}
    expected = [
        (doc_id, *expected_changes.get(doc_id, (text, 3 * bool(text), 0)))
        for doc_id, text in rows
    ]
    assert_rows(result_df.select("doc_id", "text", "n_words", "n_removed"), expected)
    assert_colliding_columns_preserved(result_df)
    assert remove_repeated_passages(docs_df.limit(0)).isEmpty()
    assert remove_repeated_passages(docs_df).filter("n_removed > 0").isEmpty()


def test_handles_very_long_texts(spark):
    long_text = generate_text(0, 150_000)
    assert_equals_brute_force(
        spark, [f"{long_text} {long_text[-500:]}", "again " * 100_000], 20
    )
