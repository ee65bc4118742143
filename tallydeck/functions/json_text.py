"""Strict parsing of JSON strings into variants."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    isnull,
    make_valid_utf8,
    octet_length,
    when,
)

from tallydeck.functions.unusual_json import (
    MIN_OVER_LIMIT_LENGTH,
    may_contain_lone_surrogate,
    parse_json_fallback,
)


def with_parsed_json(df: DataFrame, json_col: str, output_col: str) -> DataFrame:
    """Parse ``json_col`` into the variant column ``output_col``, which is null unless the input is one JSON value.

    Duplicate keys keep their last value. Spark supports that only through a session setting, which is enabled here.

    Spark's JSON functions ignore anything after the first value. To detect trailing content, the input is wrapped as
    ``[text, hash of text]`` and accepted only if the second parsed element is the hash. The few inputs that Spark may
    have rejected for their size, or would corrupt, are parsed by :func:`parse_json_fallback` instead.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    maybe_lone_surrogate = may_contain_lone_surrogate(col(json_col))
    wrapped = when(
        ~maybe_lone_surrogate,
        F.expr(
            f"try_parse_json(concat('[', {json_col}, ',', xxhash64({json_col}), ']'))"
        ),
    )
    parsed = F.expr(
        f"IF(try_variant_get(_bracketed, '$[1]', 'bigint') = xxhash64({json_col}), variant_get(_bracketed, '$[0]'), NULL)"
    )
    needs_fallback = isnull("_bracketed") & (
        maybe_lone_surrogate | (octet_length(json_col) >= MIN_OVER_LIMIT_LENGTH)
    )
    parsed = coalesce(
        parsed, parse_json_fallback(when(needs_fallback, make_valid_utf8(json_col)))
    )
    return (
        with_column_evaluated_once(df, "_bracketed", wrapped)
        .withColumn(output_col, parsed)
        .drop("_bracketed")
    )


def with_column_evaluated_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column whose expensive expression is evaluated only once per row.

    With a plain ``withColumn``, predicate pushdown copies the expression into a filter for every reference to the
    column. Filters are not pushed through a generator.
    """
    return df.withColumn(name, explode(array(expr)))


def variant_to_map(variant: str) -> Column:
    """Convert a variant object to ``map<string, variant>``. Any other value becomes null."""
    return F.expr(f"try_variant_get({variant}, '$', 'map<string, variant>')")


def is_absent(variant: str, path: str = "$") -> Column:
    """Check whether ``path`` is missing; a JSON null counts as present. Like the predicates below, never null."""
    return F.expr(f"variant_get({variant}, '{path}') IS NULL")


def is_object(variant: str, path: str = "$") -> Column:
    """Check whether the value at ``path`` is an object."""
    return F.expr(f"try_variant_get({variant}, '{path}', 'struct<>') IS NOT NULL")


def is_string(variant: str, path: str = "$") -> Column:
    """Check whether the value at ``path`` is a string."""
    return F.expr(f"schema_of_variant(variant_get({variant}, '{path}')) <=> 'STRING'")


def is_number(variant: str, path: str = "$") -> Column:
    """Check whether the value at ``path`` is a number. Numeric strings do not count."""
    return F.expr(
        f"(schema_of_variant(variant_get({variant}, '{path}')) RLIKE '^(BIGINT|DECIMAL|DOUBLE)') IS TRUE"
    )
