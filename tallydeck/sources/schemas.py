"""Declared schemas of the input tables. Timestamps are timezone-naive and in UTC."""

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Entity types that a crawler run counts when it starts (debut_*) and when it ends (fin_*).
ENTITIES = (
    "regions",
    "restaurants",
    "types_restaurants",
    "menus",
    "repas",
    "categories",
    "plats",
    "compositions",
)

_TEXT = StringType()
_INT = IntegerType()
_LONG = LongType()
_DOUBLE = DoubleType()
_TIME = TimestampNTZType()


class SchemaError(ValueError):
    """Raised when a declared column is missing from an input or has the wrong type."""


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


SCHEMAS = {
    "requests_logs": _build_schema(
        id=_LONG,
        created_at=_TIME,
        hashed_ip=_TEXT,
        status=_INT,
        path=_TEXT,
        method=_TEXT,
        api_version=_TEXT,
        key=_TEXT,
        ratelimit_limit=_INT,
        ratelimit_used=_INT,
        process_time=_DOUBLE,
        params=_TEXT,
        loaded_at=_TIME,
    ),
    "tache": _build_schema(
        id=_LONG,
        debut=_TIME,
        fin=_TIME,
        requetes=_INT,
        **{
            f"{prefix}_{entity}": _INT
            for entity in ENTITIES
            for prefix in ("debut", "fin")
        },
    ),
    "rate_buckets": _build_schema(bucket_id=_LONG, key=_TEXT, request_limit=_INT),
    "web_sessions": _build_schema(
        session_id=_LONG, website_id=_TEXT, city=_TEXT, country=_TEXT, created_at=_TIME
    ),
    "geo_data": _build_schema(
        city=_TEXT,
        country_code=_TEXT,
        region=_TEXT,
        latitude=_DOUBLE,
        longitude=_DOUBLE,
    ),
    "geocoder_responses": _build_schema(
        response_id=_LONG, city=_TEXT, fetched_at=_TIME, response_json=_TEXT
    ),
    "feed_intervals": _build_schema(feed_name=_TEXT, interval_minutes=_INT),
    "feed_times": _build_schema(feed_name=_TEXT, refreshed_at=_TIME),
}


def require_columns(actual_schema: StructType, table: str, source: str) -> None:
    """Raise :class:`SchemaError` if a declared column is missing or has the wrong type. Extra columns are allowed."""
    actual_types = {field.name.lower(): field.dataType for field in actual_schema}
    errors = []
    for field in SCHEMAS[table]:
        actual_type = actual_types.get(field.name)
        if actual_type is None:
            errors.append(f"{field.name} is missing")
        elif actual_type != field.dataType:
            errors.append(
                f"{field.name} is {actual_type.simpleString()}, not {field.dataType.simpleString()}"
            )
    if errors:
        raise SchemaError(f"{source} is not a {table} table: {'; '.join(errors)}")
