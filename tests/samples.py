"""Builders for small test tables. All visitors, keys, cities and malformed JSON strings are synthetic."""

import json
import random
from datetime import datetime, timedelta
from itertools import count

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tallydeck.sources.schemas import ENTITIES, SCHEMAS
from tallydeck.sources.tables import table_path

_ids = count(1)


def at(text):
    return None if text is None else datetime.fromisoformat(text)


def make_request(created="2025-03-01 12:00", **columns):
    """Build a row for a fast, successful, metered request, with optional column overrides."""
    defaults = {
        "id": next(_ids),
        "created_at": at(created),
        "loaded_at": at(created),
        "hashed_ip": "a",
        "status": 200,
        "path": "/v1/menus",
        "method": "GET",
        "api_version": "v1",
        "ratelimit_limit": 100,
        "ratelimit_used": 1,
        "process_time": 10.0,
    }
    return defaults | columns


def make_run(debut, fin, **columns):
    return {"id": next(_ids), "debut": at(debut), "fin": at(fin)} | columns


def make_session(city, **columns):
    return {
        "session_id": next(_ids),
        "website_id": "site-main",
        "city": city,
        "country": "FR",
    } | columns


def make_place(city, latitude=45.0, longitude=3.0, **columns):
    return {
        "city": city,
        "country_code": "FR",
        "region": "R",
        "latitude": latitude,
        "longitude": longitude,
    } | columns


def make_response(city, body, **columns):
    return {"response_id": next(_ids), "city": city, "response_json": body} | columns


def make_geocoder_hit(longitude=2.5, latitude=48.5, state="R"):
    feature = {
        "geometry": {"coordinates": [longitude, latitude]},
        "properties": {"countrycode": "FR", "state": state},
    }
    return json.dumps({"features": [feature]})


def make_arrow_table(table, rows):
    """Build an Arrow table from dict rows, filling missing columns with nulls."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(SCHEMAS[table]))


def make_table_df(spark, table, rows):
    return spark.createDataFrame(make_arrow_table(table, rows), SCHEMAS[table])


def make_log_df(spark, rows):
    return make_table_df(spark, "requests_logs", rows)


def write_tables(folder, **rows_by_table):
    """Write every source table to a data directory as Parquet. Omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for table in SCHEMAS:
        pq.write_table(
            make_arrow_table(table, rows_by_table.get(table, [])),
            table_path(folder, table),
        )
    return str(folder)


def add_data_file(folder, table, rows):
    """Add one Parquet file to an export or streaming input directory."""
    folder.mkdir(exist_ok=True)
    pq.write_table(make_arrow_table(table, rows), folder / f"{next(_ids):08d}.parquet")


PARAMS = [
    None,
    "{}",
    "",
    " ",
    "null",
    "3",
    '[{"page": "1"}]',
    '{"page": "1", "lang": "f',
    "{'page': '1'}",
    '{"page": "1"} tail',
    '{"page": "1"}{"lang": "fr"}',
    '{"page": "1"}]',
    '{"page": "1"},2',
    '{"page": "raw\ttab"}',
    ' { "lang" : "en" } ',
    '{"page": "1"}',
    '{"page": 1, "lang": null}',
    '{"page": "2", "page": "3"}',
    '{"page": "2", "page": 3}',
    '{"": "", "a.b": "x", "Page": "1"}',
    '{"r\\u00e9gion": "7", "région": "8"}',
    '{"filter": {"n": 1, "n": 2}, "tags": ["hot"], "open": true}',
    '{"q": "\\"x\\"\\n🍲", "～": "a", "🍲": "b"}',
    '{"q": "～"}',
]

BODIES = [
    None,
    "",
    "<html>busy</html>",
    '{"features":[{"type":',
    make_geocoder_hit() + " tail",
    make_geocoder_hit().replace('"', "'"),
    "null",
    "[]",
    '"features"',
    "{}",
    '{"Features":[{}]}',
    '{"features":null}',
    '{"features":[]}',
    '{"features":[{}],"features":[]}',
    '{"features":[],"features":[{}]}',
    '{"features":"none"}',
    '{"features":"[]"}',
    '{"features":{}}',
    '{"features":[null]}',
    '{"features":[[]]}',
    '{"features":["{}"]}',
    '{"features":[{},null]}',
    '{"features":[{"properties":null,"geometry":null}]}',
    '{"features":[{"properties":[]}]}',
    '{"features":[{"geometry":null}]}',
    '{"features":[{"geometry":7}]}',
    '{"features":[{"geometry":{},"properties":{"countrycode":null}}]}',
    '{"features":[{"geometry":{"coordinates":null}}]}',
    '{"features":[{"geometry":{"coordinates":[1.0]}}]}',
    '{"features":[{"geometry":{"coordinates":["1","2"]}}]}',
    '{"features":[{"geometry":{"coordinates":[true,2]}}]}',
    '{"features":[{"geometry":{"coordinates":{"0":1,"1":2}}}]}',
    '{"features":[{"geometry":{"coordinates":[-1,4.3e1,"up"]},"properties":{"countrycode":33,"state":true}}]}',
    '{"features":[{"properties":null,"properties":{"state":"A","state":"C\\u00f4te\\n"}}]}',
    make_geocoder_hit(0.1234567890123456, 500.0),
    make_geocoder_hit(),
    make_geocoder_hit(5.0, 44.0, "Autre"),
]

CITIES = [
    None,
    "",
    " ",
    "--",
    "Évrillé",
    "Évrillé",
    "EVRILLE",
    " evrille ",
    "Saint-Pol 2",
    "saint  pol_2",
    "Cœuvres",
    "Coeuvres",
    "CŒUVRES",
    *[f"Ville {number}" for number in range(40)],
]

# Generated timestamps cluster around midnights, week boundaries, report times and a daylight-saving gap.
_BASE_TIMESTAMPS = [
    "2025-02-03 00:00",
    "2025-02-09 23:59",
    "2025-02-10 12:00",
    "2025-02-17 12:00",
    "2025-02-24 00:00",
    "2025-03-10 00:00",
    "2025-03-17 11:00",
    "2025-03-17 11:19",
    "2025-03-24 00:00",
    "2025-03-26 11:30",
    "2025-03-27 11:30",
    "2025-03-30 02:00",
]
_OFFSET_SECONDS = [
    0,
    0,
    1e-6,
    1,
    30,
    59.999999,
    60,
    60.000001,
    300,
    900,
    1799.999999,
    1800,
    3600,
    7200,
    86400,
]


def generate_edge_case_tables(seed):
    """Generate random tables with many nulls, duplicates, ties, boundary timestamps, extreme values and skewed keys."""
    rng = random.Random(seed)
    choice = rng.choice

    def add_jitter(timestamp):
        is_null = timestamp is None or rng.random() < 0.04
        return (
            None
            if is_null
            else timestamp
            + timedelta(seconds=choice(_OFFSET_SECONDS) * choice([1, 1, -1]))
        )

    def random_timestamp():
        return add_jitter(add_jitter(at(choice(_BASE_TIMESTAMPS))))

    def random_int():
        return choice([None, 0, 1, 5, 90, -1, 2**31 - 1, -(2**31)])

    def random_request():
        created_at = random_timestamp()
        client_id = rng.randrange(60)
        return make_request(
            created_at=created_at,
            loaded_at=add_jitter(created_at or random_timestamp()),
            hashed_ip=choice(
                [
                    "hot",
                    "hot",
                    f"ip{client_id}",
                    f"ip{client_id}",
                    choice([None, "", "Hot", "～", "🍲"]),
                ]
            ),
            status=choice(
                [
                    None,
                    200,
                    200,
                    200,
                    200,
                    204,
                    302,
                    399,
                    400,
                    404,
                    405,
                    429,
                    429,
                    429,
                    500,
                    503,
                ]
            ),
            path=choice(
                [
                    None,
                    "",
                    "/v1/status",
                    "/v1/status ",
                    "/v1/a/12",
                    "7/3/17/",
                    "/1a/１２",
                    "/v1/a/5\n",
                ]
            ),
            method=choice([None, "GET", "get", "POST"]),
            api_version=choice([None, "", "v1", "V1", "v2"]),
            key=choice(
                [None] * 12 + ["", f"key{client_id // 2}", f"key{(client_id + 1) // 2}"]
            ),
            ratelimit_limit=choice([None, -1, 0, 100, 100, 2**31 - 1]),
            ratelimit_used=random_int(),
            process_time=choice(
                [
                    None,
                    -1.0,
                    0.0,
                    199.999,
                    200.0,
                    200.001,
                    rng.uniform(-5, 900),
                    rng.uniform(0, 1e5),
                ]
            ),
            params=choice(PARAMS),
        )

    def random_run():
        start_time = random_timestamp()
        end_time = (
            add_jitter(add_jitter(start_time))
            if rng.random() < 0.97
            else random_timestamp()
        )
        counters = {
            f"{prefix}_{entity}": random_int()
            for entity in ENTITIES
            for prefix in ("debut", "fin")
        }
        return (
            make_run(None, None)
            | {"debut": start_time, "fin": end_time, "requetes": random_int()}
            | counters
        )

    def random_session():
        return make_session(
            choice(["Évrillé", choice(CITIES), choice(CITIES)]),
            website_id=choice(
                [None, "site-main", "site-app", "site-docs", " site-docs", "SITE-APP"]
            ),
            country=choice([None, "FR", "FR", "FR", "fr", "FR "]),
            created_at=random_timestamp(),
        )

    def random_place(city):
        latitude, longitude = choice(
            [
                (45.0, 3.0),
                (89.999, 10.0),
                (-10.0, 179.999),
                (-10.0, -179.999),
                (0.0, 0.0),
            ]
        )
        spread = choice([0, 0.003, 0.02])
        return make_place(
            city,
            choice([None, *[latitude + rng.uniform(-spread, spread)] * 15]),
            choice([None, *[longitude + rng.uniform(-spread, spread)] * 15]),
            country_code=choice([None, "", "BE", "FR", "FR", "FR"]),
            region=choice([None, "", "R", "S"]),
        )

    def random_refresh():
        timestamp = at(
            choice(
                [
                    "2025-03-30 02:00",
                    "2025-03-30 08:30",
                    "2025-03-30 08:45",
                    "2025-03-30 08:55",
                ]
            )
        )
        return {
            "feed_name": choice(["feed_0", "retired", choice(feeds)]),
            "refreshed_at": choice([timestamp, add_jitter(timestamp)]),
        }

    def with_duplicates(rows):
        rows = rows + rng.choices(rows, k=len(rows) // 10) + [rows[0]] * 50
        return rng.sample(rows, len(rows))

    feeds = ["", "7d", "a-b", "é", "tail\n", "_", *[f"feed_{i}" for i in range(40)]]
    return {
        "requests_logs": with_duplicates([random_request() for _ in range(1500)]),
        "tache": [random_run() for _ in range(200)],
        "rate_buckets": [
            {
                "bucket_id": i,
                "key": choice([None, "", "idle", f"key{i % 9}"]),
                "request_limit": random_int(),
            }
            for i in range(30)
        ],
        "web_sessions": with_duplicates([random_session() for _ in range(900)]),
        "geo_data": [
            random_place(city)
            for city in [*CITIES[1::3], *[f"Hameau {i}" for i in range(200)]]
        ],
        "geocoder_responses": [
            make_response(choice(CITIES[1:]), body, fetched_at=random_timestamp())
            for body in BODIES * 4
        ],
        "feed_intervals": [
            {"feed_name": name, "interval_minutes": choice([-1, 0, 1, 5, 15, 30])}
            for name in feeds
        ],
        "feed_times": with_duplicates([random_refresh() for _ in range(300)]),
    }
