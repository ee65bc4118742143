"""Test every job that reads JSON against synthetic, valid JSON that Spark's built-in parser cannot handle."""

import pytest

from tallydeck.dashboard import params
from tallydeck.dashboard.queries import top_params
from tallydeck.plans import queries
from tests.compare import assert_rows
from tests.samples import (
    make_log_df,
    make_request,
    make_response,
    make_session,
    write_tables,
)

JSON_MEMBERS = [
    r'"\ud800": 1, "\ud801": 2',
    r'"\ud800": "1", "?": "2"',
    r'"inner": {"\udc00": 1, "\udc01": 2}',
    r'"\\ud800\udc00": 1, "\\ud800?": 2',
    f'"deep": {"[" * 5000}{"]" * 5000}',
    '"deep": ' + '{"a": ' * 5000 + "1" + "}" * 5000,
    f'"number": {"7" * 5000}',
    f'"{"n" * 60_000}": 1',
]
FEATURES_TEMPLATE = '"features": [{"geometry": {"coordinates": [2, 48.5%s]}, "properties": {"state": "\\ud83c\\udf72"}}]'


@pytest.fixture(scope="module")
def data(tmp_path_factory):
    response_bodies = [
        "{%s, %s}" % (members, FEATURES_TEMPLATE % ("0" * 2000 * (n % 2)))
        for n, members in enumerate(JSON_MEMBERS)
    ]
    return write_tables(
        tmp_path_factory.mktemp("unusual"),
        requests_logs=[
            make_request(params='{%s, "page": "1"}' % members)
            for members in JSON_MEMBERS
        ],
        web_sessions=[make_session(f"City {n}") for n in range(len(response_bodies))],
        geocoder_responses=[
            make_response(f"City {n}", body) for n, body in enumerate(response_bodies)
        ],
    )


def test_every_param_name_is_counted(spark, data):
    names_seen_once = [
        "?",
        "inner",
        "\\ud800\ufffd",
        "\\ud800?",
        "number",
        "n" * 60_000,
    ]
    assert dict(top_params(spark, data).collect()) == {
        "page": 8,
        "\ufffd": 2,
        "deep": 2,
        **dict.fromkeys(names_seen_once, 1),
    }


def test_every_request_is_stored(spark, data):
    assert_rows(
        queries.load_request_log_by_day(spark, data).select("rejected", "stored"),
        [(0, len(JSON_MEMBERS))],
    )


def test_truncated_json_or_trailing_content_is_treated_as_malformed(spark):
    malformed_payloads = [
        payload
        for members in JSON_MEMBERS
        for payload in ("{%s" % members, "{%s} 1" % members, "{%s}]" % members)
    ]
    assert params.count_params(
        make_log_df(
            spark, [make_request(params=payload) for payload in malformed_payloads]
        )
    ).isEmpty()
