import json
from datetime import UTC, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql.functions import unix_micros

from tallydeck.functions import clock
from tallydeck.functions.json_text import (
    is_absent,
    is_number,
    is_object,
    is_string,
    with_parsed_json,
)
from tallydeck.functions.requests import route_of
from tallydeck.sources.tables import records_to_df
from tests.compare import assert_rows
from tests.samples import BODIES, PARAMS, at


def make_texts_df(spark, values):
    return records_to_df(spark, [{"text": value} for value in values], "text string")


def apply_to_texts(spark, values, column_fn):
    return dict(
        make_texts_df(spark, values).select("text", column_fn("text")).collect()
    )


@pytest.mark.parametrize(
    "text",
    ["2025-03-30 02:30:00.000001", "2025-10-26 02:59:59.999999", "1969-12-31 23:30:15"],
)
def test_datetime_arithmetic_ignores_session_timezone(spark, text):
    timestamp = at(text)
    df = (
        spark.range(1)
        .select(clock.timestamp_ntz_lit(timestamp).alias("t"))
        .withColumn("instant", clock.to_instant("t"))
    )
    assert df.withColumn("slot", clock.window_start("t", 10)).select(
        clock.hour_start("t"),
        clock.day_start("t"),
        clock.week_start("t"),
        "slot",
        clock.seconds_between("t", "t + INTERVAL 3600.5 SECONDS"),
        unix_micros("instant"),
        clock.from_instant("instant"),
    ).first() == (
        timestamp.replace(minute=0, second=0, microsecond=0),
        at(text[:10]),
        timestamp.date() - timedelta(days=timestamp.weekday()),
        timestamp - (timestamp - datetime.min) % timedelta(minutes=10),
        Decimal("3600.5"),
        (timestamp - at("1970-01-01")) // timedelta(microseconds=1),
        timestamp,
    )


def test_timestamp_ntz_lit_rejects_timezone_aware_datetime():
    with pytest.raises(ValueError, match="without a zone"):
        clock.timestamp_ntz_lit(datetime(2025, 3, 1, tzinfo=UTC))


def test_json_validation_matches_strict_parser(spark):
    def build_expected_row(text):
        try:
            parsed_type = type(json.loads(text))
        except ValueError:
            parsed_type = None
        return (
            text,
            parsed_type is None,
            parsed_type is dict,
            parsed_type is str,
            parsed_type in (int, float),
        )

    # Synthetic strings, plus every prefix of the short ones as additional malformed input.
    values = {
        text[:end] for text in filter(None, PARAMS) for end in range(len(text) + 1)
    }
    values |= {
        *filter(None, BODIES),
        "true",
        "-1.5e3",
        "1,2",
        "1]",
        "01",
        "[1,]",
        "{a: 1}",
        "/**/1",
    }
    type_checks = [
        predicate("parsed")
        for predicate in (is_absent, is_object, is_string, is_number)
    ]
    actual_df = with_parsed_json(make_texts_df(spark, values), "text", "parsed").select(
        "text", *type_checks
    )
    assert_rows(actual_df, [build_expected_row(text) for text in values])


def test_fallback_json_parser_matches_strict_parser(spark):
    def is_valid(text):
        try:
            json.loads(text, parse_constant=int)
        except ValueError:
            return False
        return True

    # Synthetic strings, each nested deeply enough to trigger the slower fallback parser.
    values = {
        text[:end] for text in filter(None, PARAMS) for end in range(len(text) + 1)
    }
    values |= {
        "NaN",
        "-Infinity",
        "01",
        "0" + "1" * 50,
        "1" * 50 + ".",
        "1e",
        "[1,]",
        "{[]: 1}",
        "[}",
        '"\\x"',
        "tru",
    }
    validity_by_text = {
        "[" * depth + text + "]" * depth: is_valid(f"[[{text}]]")
        for text in values
        for depth in (1099, 1100)
    }
    actual_df = with_parsed_json(
        make_texts_df(spark, validity_by_text), "text", "parsed"
    ).select("text", ~is_absent("parsed"))
    assert dict(actual_df.collect()) == validity_by_text


def test_route_replaces_only_whole_ascii_digit_segments(spark):
    unchanged = {path: path for path in ("/-1/2a/１２", "/5\n", "", None)}
    expected = {"/v1/tiles/3/17": "/v1/tiles/:id/:id", "7/": ":id/", **unchanged}
    assert apply_to_texts(spark, expected, route_of) == expected
