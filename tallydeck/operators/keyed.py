"""Operators for tables with a unique key: uniqueness checks, joins, diffs and upserts."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    lit,
    struct,
    xxhash64,
)

# Broadcasting the hashes of this many keys takes about 100 MB.
MAX_BROADCAST_KEYS = 2_000_000


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same columns, matching columns by name."""
    return reduce(DataFrame.unionByName, dfs)


def count_rows_by_table(tables: Mapping[str, DataFrame], name_col: str) -> DataFrame:
    """Return the ``row_count`` of each table, including empty ones, scanning them all in a single stage."""
    tagged_dfs = [
        df.selectExpr(f"'{name}' AS {name_col}", "1 AS mark")
        for name, df in tables.items()
    ]
    zero_counts_df = (
        tagged_dfs[0]
        .sparkSession.range(0, 1, 1, 1)
        .select(explode(lit(list(tables))), lit(0))
    )
    return (
        union_all(tagged_dfs)
        .union(zero_counts_df)
        .groupBy(name_col)
        .agg(expr("sum(mark) AS row_count"))
    )


def null_safe_join(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join on ``keys``, treating nulls as equal like ``groupBy`` does. Each key column is returned once."""
    right_aliases = {key: f"_right_{position}" for position, key in enumerate(keys)}
    condition = " AND ".join(
        f"`{key}` <=> {alias}" for key, alias in right_aliases.items()
    )
    joined_df = left_df.join(
        right_df.withColumnsRenamed(right_aliases), expr(condition), how
    )
    if how in ("full", "right"):
        joined_df = joined_df.withColumns(
            {key: coalesce(f"`{key}`", alias) for key, alias in right_aliases.items()}
        )
    return joined_df.drop(*right_aliases.values())


def lookup_join(df: DataFrame, lookup_df: DataFrame, *keys: str) -> DataFrame:
    """Left-join ``df`` to a lookup table that is unique on ``keys``, tolerating skewed keys in ``df``.

    Adaptive query execution splits a skewed partition only if both sides come directly from a shuffle and no later
    step relies on the join's partitioning. A plain join with an aggregate on the same key meets neither condition; the
    null-safe join shuffles on derived keys, so it meets both.
    """
    return null_safe_join(df, lookup_df, keys, "left")


def prefilter_by_keys(df: DataFrame, keys_df: DataFrame, n_keys: int) -> DataFrame:
    """Prefilter a large table to a superset of the rows matching ``keys_df``, to reduce the shuffle in a later join.

    If ``n_keys`` is at most ``MAX_BROADCAST_KEYS``, broadcast key hashes filter the scan. Otherwise all rows are kept.
    """
    if n_keys > MAX_BROADCAST_KEYS:
        return df
    key_hash = xxhash64(*keys_df.columns)
    return df.join(
        broadcast(keys_df.select(key_hash.alias("_digest"))),
        key_hash == col("_digest"),
        "semi",
    )


def repeated_keys(df: DataFrame, key: str) -> DataFrame:
    """Return each duplicated non-null value of ``key``, with its row count in ``copies``."""
    return (
        df.filter(col(key).isNotNull())
        .groupBy(key)
        .agg(expr("count(*) AS copies"))
        .filter("copies > 1")
    )


def require_unique(
    df: DataFrame, keys: Sequence[str], table_name: str, nulls_distinct: bool = False
) -> DataFrame:
    """Add a lazy check that fails any action on duplicate keys. Keys with a null are exempt if ``nulls_distinct``.

    The check runs as part of the downstream write, so it needs no separate pass over the data.
    """
    keys_sql = ", ".join(f"`{name}`" for name in keys)
    null_exemption = "".join(f" OR `{name}` IS NULL" for name in keys if nulls_distinct)
    return (
        df.selectExpr("*", f"count(*) OVER (PARTITION BY {keys_sql}) AS _copies")
        .filter(
            f"assert_true(_copies = 1{null_exemption}, 'duplicate key in {table_name}: ' || to_json(struct({keys_sql}))) IS NULL"
        )
        .drop("_copies")
    )


def upsert(
    target_df: DataFrame, updates_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Upsert ``updates_df`` into ``target_df``, replacing rows with matching keys and inserting the rest."""
    return null_safe_join(
        target_df, updates_df.select(*keys), keys, "left_anti"
    ).unionByName(updates_df)


def diff_by_key(old_df: DataFrame, new_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row for each key whose record differs between the two tables.

    ``change`` is insert, update or delete. The ``old`` and ``new`` structs hold the non-key columns; ``old`` is null
    for inserts and ``new`` is null for deletes.
    """
    values = struct(*[f"`{column}`" for column in new_df.columns if column not in keys])
    joined_df = null_safe_join(
        old_df.select(*keys, values.alias("old")),
        new_df.select(*keys, values.alias("new")),
        keys,
        "full",
    )
    return joined_df.filter("NOT old <=> new").select(
        *keys, _change_type_column(), "old", "new"
    )


def apply_changes(
    target_df: DataFrame, changes_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Apply the inserts, updates and deletes from :func:`diff_by_key` to ``target_df``."""
    unchanged_df = null_safe_join(
        target_df, changes_df.select(*keys), keys, "left_anti"
    )
    return unchanged_df.unionByName(
        changes_df.filter("change <> 'delete'").select(*keys, "new.*")
    )


def _change_type_column() -> Column:
    return expr(
        "CASE WHEN old IS NULL THEN 'insert' WHEN new IS NULL THEN 'delete' ELSE 'update' END AS change"
    )
