"""Python fallback parser for valid JSON that Spark's built-in parser rejects or corrupts.

It handles nesting 1,000 levels deep, numbers of over 1,000 digits, keys of over 50,000 characters, and escaped lone
surrogates. These inputs are rare, and only they take this slower path.
"""

import json
import re
import sys

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import VariantType, VariantVal

# Pickle this module by value so tasks can use it without the package being installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Shorter inputs cannot reach any of Spark's parser limits.
MIN_OVER_LIMIT_LENGTH = 1_000

_MAX_DEPTH = 100
_TOKEN = re.compile(
    r'"(?:[^"\\]++|\\.)*+"?|-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][-+]?[0-9]++)?|[\[\]{}NI]'
)
_MAX_EXACT_NUMBER_LENGTH = 41


def may_contain_lone_surrogate(json_col: Column) -> Column:
    """Check for escaped lone surrogates, with no false negatives and only rare false positives."""
    high = r"\\u[dD][89abAB].."
    low = r"\\u[dD][c-fC-F]"
    return json_col.contains("\\u") & json_col.rlike(
        rf"{high}(?!{low})|(?<!{high}){low}|\\{high}"
    )


def parse_json_fallback(json_col: Column) -> Column:
    """Parse a string into a variant, returning null unless it is exactly one JSON value that fits in 16 MB.

    Lone surrogates are replaced with U+FFFD. Spark traverses variants recursively, so a value nested more than 100
    levels deep is validated and then stored as raw JSON text inside an array.
    """
    arrow_type = to_arrow_type(VariantType())

    @arrow_udf(VariantType())
    def parse_batch(texts: pa.Array) -> pa.Array:
        if texts.null_count == len(texts):
            return pa.nulls(len(texts), arrow_type)
        return pa.array(
            [_parse_variant(text) if text else None for text in texts.to_pylist()],
            arrow_type,
        )

    return parse_batch(json_col)


def _parse_variant(text: str) -> dict[str, bytes] | None:
    try:
        parsed = VariantVal.parseJson(_sanitize_json(text))
    except ValueError:
        return None
    return {"value": parsed.value, "metadata": parsed.metadata}


def _sanitize_json(text: str) -> str:
    """Rewrite JSON to fit within Python's parser limits. The result is valid if and only if ``text`` is."""
    parts, bracket_stack, offset = [], [], 0
    for match in _TOKEN.finditer(text):
        token = match[0]
        parts += [text[offset : match.start()], _sanitize_token(token)]
        offset = match.end()
        if token in "[{":
            bracket_stack.append((len(parts) - 1, match.start()))
        elif token in "]}" and bracket_stack:
            part_index, start = bracket_stack.pop()
            if bracket_stack and len(bracket_stack) % _MAX_DEPTH == 0:
                json.loads("".join(parts[part_index:]))
                parts[part_index:] = [
                    json.dumps(
                        [text[start:offset]] if len(bracket_stack) == _MAX_DEPTH else []
                    )
                ]
    if bracket_stack:
        raise ValueError("a bracket is never closed")
    return "".join(parts) + text[offset:]


def _sanitize_token(token: str) -> str:
    if token in ("N", "I"):
        raise ValueError("NaN and Infinity are not JSON")
    if token.startswith('"'):
        return json.dumps(
            json.loads(token)
            .encode("utf-16-le", "surrogatepass")
            .decode("utf-16-le", "replace")
        )
    return (
        f" {float(token)!r} ".replace("inf", "1e999")
        if len(token) > _MAX_EXACT_NUMBER_LENGTH
        else token
    )
