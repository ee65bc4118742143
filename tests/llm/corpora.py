"""Helpers for building small synthetic test corpora."""

import random

from tallydeck.sources.tables import records_to_df
from tests.compare import assert_rows

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"

# Intermediate column names used by the operators, which may collide with input columns.
COLLIDING_COLUMNS = (
    "bucket",
    "content",
    "copies",
    "count",
    "digest",
    "document",
    "draw",
    "fingerprint",
    "identity",
    "item",
    "lines",
    "node",
    "row",
    "seed",
    "size",
    "start",
    "statistics",
    "words",
    "dotted.name",
)


def make_rows_df(spark, schema, rows):
    """Build a DataFrame from tuples, filling omitted trailing columns with nulls."""
    column_names = [column.split()[0] for column in schema.split(", ")]
    return records_to_df(
        spark,
        [dict.fromkeys(column_names) | dict(zip(column_names, row)) for row in rows],
        schema,
    )


def make_documents_df(spark, rows):
    """Build a documents DataFrame from tuples, or from plain texts with IDs assigned from 0."""
    return make_rows_df(
        spark,
        DOCUMENTS_SCHEMA,
        [
            row if isinstance(row, tuple) else (doc_id, row)
            for doc_id, row in enumerate(rows)
        ],
    )


def with_colliding_columns(df, *extra_columns):
    """Add ``COLLIDING_COLUMNS`` and ``extra_columns``, each set to the literal ``theirs``."""
    return df.selectExpr(
        "*", *[f"'theirs' AS `{name}`" for name in (*COLLIDING_COLUMNS, *extra_columns)]
    )


def assert_colliding_columns_preserved(df):
    assert len(df.columns) == len({name.lower() for name in df.columns})
    assert_rows(
        df.select([f"`{name}`" for name in COLLIDING_COLUMNS]).distinct(),
        [("theirs",) * len(COLLIDING_COLUMNS)],
    )


def generate_text(seed, n_words, alphabet="abcdefghijklmnopqrstuvwxyz"):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(3, 8))) for _ in range(n_words)
    )


def brute_force_components(ids, edges):
    """Map each ID to the minimum ID in its connected component, by brute force."""
    components = {id_: {id_} for id_ in ids}
    for left, right in edges:
        if components[left] is not components[right]:
            components |= dict.fromkeys(
                merged := components[left] | components[right], merged
            )
    return {id_: min(component) for id_, component in components.items()}
