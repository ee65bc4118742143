"""Write pages to WARC archives and read archives into DataFrames. Each task streams whole files, record by record.

Tasks open files through PyArrow, so archives can be stored on a shared mount, HDFS, S3 or Google Cloud Storage.
"""

import re
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, expr, lit, md5, sha2
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallydeck.llm.compression import make_compressor, train_dictionary
from tallydeck.llm.tables import to_utf8_bytes
from tallydeck.llm.warc.records import (
    ArchiveError,
    FrameReader,
    build_dictionary_frame,
    format_record,
    parse_record,
)
from tallydeck.operators.keyed import null_safe_join, lookup_join
from tallydeck.storage.scratch import materialized

ARCHIVE_BYTES = 256 << 20
MIN_REVISIT_BYTES = 100

_RECORDS_SCHEMA = (
    "path string, offset long, length long, record_type string, record_id string, url string, "
    "fields map<string, string>, payload binary, error string"
)
_BATCH_BYTES = 4 << 20
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_UNSAFE_URL_CHARS_RE = re.compile(r"[\x00-\x20\x7f]")


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    archive_bytes: int = ARCHIVE_BYTES,
) -> DataFrame:
    """Write one record per ``(page_id, url, html)`` row and return each archive's ``path``, ``records`` and ``bytes``.

    Identical HTML of at least ``min_revisit_bytes`` is deduplicated: the page with the smallest ID becomes a response,
    and the rest become revisits of it with no payload. Null HTML is treated as empty. A null or empty URL becomes
    ``about:blank``, and URL whitespace is percent-encoded. Every row gets a record; a null ID always yields a response.

    A failed task may leave an orphaned file in the folder. Only the returned files are part of the output.
    """
    stamp = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    hashed_pages = (
        pages.select(
            col("page_id").cast("long"), to_utf8_bytes("url"), to_utf8_bytes("html")
        )
        .withColumn("digest", sha2("html", 256))
        .withColumn(
            "record_id",
            md5(
                concat_ws(
                    " ", lit(f"{folder} {stamp}"), "page_id", F.hex("url"), "digest"
                )
            ),
        )
    )

    dedup_candidates = hashed_pages.where(
        col("page_id").isNotNull() & (F.length("html") >= min_revisit_bytes)
    )
    dedup_candidates = materialized(dedup_candidates.drop("html"), "digests")
    first_page_expr = expr("min(struct(page_id, record_id, url)) AS first")
    first_pages = dedup_candidates.groupBy("digest").agg(
        first_page_expr, expr("count(*) AS copies")
    )
    revisits = (
        null_safe_join(dedup_candidates, first_pages.where("copies > 1"), ["digest"])
        .where("page_id > first.page_id")
        .selectExpr(
            "record_id", "first.record_id AS first_record_id", "first.url AS first_url"
        )
        .distinct()
    )
    write_partition = partial(
        _write,
        folder=folder.rstrip("/"),
        stamp=stamp,
        dictionary=train_dictionary(hashed_pages.select("html"), pages.count()),
        archive_bytes=archive_bytes,
    )
    annotated_pages = hashed_pages.join(
        materialized(revisits, "revisits"), "record_id", "left"
    )
    return materialized(
        annotated_pages.mapInArrow(
            write_partition, "path string, records long, bytes long"
        ),
        "archives",
    )


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list the ``path`` of every ``.warc.zst`` file under ``folder``."""
    files = spark.read.load(
        folder, "binaryFile", pathGlobFilter="*.warc.zst", recursiveFileLookup=True
    )
    return files.select("path")


def read_records(archives: DataFrame, strict: bool = True) -> DataFrame:
    """Read every record from the archives in the ``path`` column, with the ``offset`` and ``length`` of its frame.

    Each row has the ``record_type``, ``record_id``, ``url``, ``payload`` and all ``fields`` keyed by lowercase name.
    Versions, required fields, lengths, digests and frame checksums are validated. Invalid data fails the job if
    ``strict`` is set. Otherwise it yields a row with an ``error``: reading continues after a malformed record, while a
    corrupt frame skips the rest of the file. Null paths and empty files yield no rows. Duplicate paths are read once.
    """
    spark = archives.sparkSession
    schema = StructType.fromDDL(_RECORDS_SCHEMA)
    paths = archives.select("path").dropna().distinct()
    n_tasks = max(
        1, min(paths.count(), int(spark.conf.get("spark.sql.shuffle.partitions")) * 8)
    )
    return paths.repartition(n_tasks).mapInArrow(
        partial(_read, schema=to_arrow_schema(schema), strict=strict), schema
    )


def build_page_index(records: DataFrame) -> DataFrame:
    """Build a page index from records written by :func:`write_archives`, resolving revisits to their responses.

    ``payload_bytes`` and ``payload_digest`` are computed from the payload that was read. For a revisit, they come from
    the referenced response, and ``refers_to`` is its ``page_id``. All three are null if that response was not read.
    """
    index = records.where("record_type IN ('response', 'revisit')").selectExpr(
        "try_cast(fields['page-id'] AS long) AS page_id",
        "bigint(length(payload)) AS payload_bytes",
        "sha2(payload, 256) AS payload_digest",
        "record_type",
        "url",
        "IF(record_type = 'revisit', fields['warc-refers-to'], record_id) AS response_id",
    )
    index = materialized(index, "record-index")
    responses = index.where("record_type = 'response'")
    response_lookup = responses.selectExpr(
        "response_id", "payload_bytes", "payload_digest", "page_id AS refers_to"
    ).distinct()
    revisits = index.where("record_type = 'revisit'").drop(
        "payload_bytes", "payload_digest"
    )
    resolved = responses.unionByName(
        lookup_join(revisits, response_lookup, "response_id"), allowMissingColumns=True
    )
    return resolved.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"
    )


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    """Resolve a Spark-style path, which is not percent-encoded, to a PyArrow filesystem and a path within it."""
    if path.startswith("file:") or "://" not in path:
        return LocalFileSystem(), re.sub(r"^file:(//)?", "", path)
    return FileSystem.from_uri(quote(path, safe=":/@"))


def _sanitize_uri(url: bytes) -> str:
    return (
        _UNSAFE_URL_CHARS_RE.sub(
            lambda match: quote(match[0]), url.decode(errors="replace")
        )
        or "about:blank"
    )


def _format_uuid_urn(hex_id: str) -> str:
    return f"<urn:uuid:{hex_id[:8]}-{hex_id[8:12]}-3{hex_id[13:16]}-8{hex_id[17:20]}-{hex_id[20:]}>"


def _build_page_record(page: dict, stamp: str) -> bytes:
    is_revisit = page["first_record_id"] is not None
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _format_uuid_urn(page["record_id"]),
        "WARC-Date": stamp,
        "WARC-Target-URI": _sanitize_uri(page["url"]),
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    if is_revisit:
        fields["WARC-Profile"] = _REVISIT_PROFILE
        fields["WARC-Refers-To"] = _format_uuid_urn(page["first_record_id"])
        fields["WARC-Refers-To-Target-URI"] = _sanitize_uri(page["first_url"])
        fields["WARC-Refers-To-Date"] = stamp
    return format_record(
        fields,
        _HTTP_HEADER_TEMPLATE % len(page["html"])
        + (b"" if is_revisit else page["html"]),
    )


def _write(
    batches: Iterator[pa.RecordBatch],
    folder: str,
    stamp: str,
    dictionary: bytes,
    archive_bytes: int,
) -> Iterator[pa.RecordBatch]:
    compressor = make_compressor(dictionary, write_checksum=True)
    frames = (
        compressor.compress(_build_page_record(page, stamp))
        for batch in batches
        for page in batch.to_pylist()
    )
    fs, root = _resolve_filesystem(folder)
    for first_frame in frames:
        filename, n_records = f"{uuid4().hex}.warc.zst", 0
        fs.create_dir(root)
        with fs.open_output_stream(
            f"{root}/{filename}", compression=None, buffer_size=_BATCH_BYTES
        ) as archive:
            size = archive.write(build_dictionary_frame(dictionary))
            for frame in chain([first_frame], frames):
                size, n_records = size + archive.write(frame), n_records + 1
                if size >= archive_bytes:
                    break
        yield pa.record_batch(
            {"path": [f"{folder}/{filename}"], "records": [n_records], "bytes": [size]}
        )


def _read(
    batches: Iterator[pa.RecordBatch], schema: pa.Schema, strict: bool
) -> Iterator[pa.RecordBatch]:
    buffered_rows, size = [], 0
    for row in (
        row
        for batch in batches
        for path in batch["path"].to_pylist()
        for row in _read_archive_rows(path)
    ):
        if strict and "error" in row:
            raise ArchiveError(f"{row['path']} at byte {row['offset']}: {row['error']}")
        buffered_rows.append(row)
        if (size := size + len(row.get("payload", b"")) + 512) >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(buffered_rows, schema)
            buffered_rows, size = [], 0
    yield pa.RecordBatch.from_pylist(buffered_rows, schema)


def _read_archive_rows(path: str) -> Iterable[dict]:
    fs, fs_path = _resolve_filesystem(path)
    with fs.open_input_stream(fs_path, compression=None) as stream:
        reader = FrameReader(stream)
        try:
            for record in reader:
                length = reader.position - reader.offset
                yield {
                    "path": path,
                    "offset": reader.offset,
                    "length": length,
                    **_parse_record_columns(record),
                }
        except ArchiveError as error:
            yield {"path": path, "offset": reader.offset, "error": str(error)}


def _parse_record_columns(record: bytes) -> dict:
    try:
        fields, payload = parse_record(record)
    except ArchiveError as error:
        return {"error": str(error)}
    return {
        "record_type": fields["warc-type"],
        "record_id": fields["warc-record-id"],
        "url": fields.get("warc-target-uri"),
        "fields": fields,
        "payload": payload,
    }
