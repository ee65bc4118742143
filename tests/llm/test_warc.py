import base64
import hashlib
import io
import struct
from pathlib import Path

import pytest
import zstandard
from pyspark.errors import PythonException

from tallydeck.llm import queries, sql
from tallydeck.llm.tables import read_corpus
from tallydeck.llm.warc.archives import (
    list_archives,
    build_page_index,
    read_records,
    write_archives,
)
from tallydeck.llm.warc.records import ArchiveError, FrameReader, parse_record
from tests.compare import assert_matches_sql, assert_rows
from tests.llm.corpora import generate_text, make_rows_df, with_colliding_columns

RECORD = (
    b"WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID: <urn:x:1>\r\nWARC-Date: 2025-03-01T00:00:00Z\r\n"
    b"WARC-Target-URI:\r\n http://example.org/\r\nWARC-Block-Digest: sha1:%s\r\n"
    b"Content-Length: 9\r\n\r\nab\r\n\r\ncd\n\r\n\r\n"
    % base64.b32encode(hashlib.sha1(b"ab\r\n\r\ncd\n").digest())
)
FRAME = zstandard.ZstdCompressor(write_checksum=True).compress(RECORD)


def make_pages_df(spark, rows):
    return make_rows_df(spark, "page_id long, url string, html string", rows)


def make_skippable_frame(magic_variant, content):
    return struct.pack("<II", 0x184D2A50 + magic_variant, len(content)) + content


def test_pages_round_trip_with_one_frame_per_record(spark, sample_dir, tmp_path):
    pages_df = read_corpus(spark, sample_dir, "pages")
    output_dir = str(tmp_path / "a crawl%20")
    archives = write_archives(pages_df, output_dir, archive_bytes=150_000).collect()
    records_df = read_records(list_archives(spark, output_dir))
    assert len(archives) > 1
    assert all(
        Path(archive.path).stat().st_size == archive.bytes for archive in archives
    )
    assert_rows(
        records_df.selectExpr("bigint(fields['page-id'])", "url", "string(payload)"),
        pages_df,
    )

    record = records_df.orderBy("offset").tail(1)[0]
    content = Path(record.path.removeprefix("file:")).read_bytes()
    magic, size = struct.unpack("<II", content[:8])
    dictionary = zstandard.ZstdCompressionDict(
        zstandard.decompress(content[8 : 8 + size])
    )
    frame = content[record.offset : record.offset + record.length]
    assert magic == 0x184D2A5D
    assert zstandard.get_frame_parameters(frame).dict_id == dictionary.dict_id() != 0
    assert (
        zstandard.ZstdDecompressor(dictionary)
        .decompress(frame)
        .endswith(record.payload + b"\r\n\r\n")
    )


def test_archived_pages_matches_sql(spark, sample_dir):
    assert_matches_sql(
        queries.archived_pages(spark, sample_dir), sql.ARCHIVED_PAGES_SQL, sample_dir
    )


def test_handles_revisits_nulls_duplicates_and_colliding_columns(spark, tmp_path):
    at_threshold = "é" * 50
    below_threshold = "x" * 99
    long_page = f"\r\n\r\nWARC/1.1\r\n{generate_text(0, 500_000)}"
    rows = [
        (9, "u", at_threshold),
        (3, None, at_threshold),
        (3, None, at_threshold),
        (7, "a b\r\nX: y", at_threshold),
        (None, "u", at_threshold),
    ]
    rows += [
        (10, "", below_threshold),
        (11, "u", below_threshold),
        (12, "u", None),
        (13, "u", ""),
        (14, "ü", long_page),
        (9, "u", at_threshold),
    ]
    pages_df = with_colliding_columns(make_pages_df(spark, rows), "record_id", "first")
    records_df = read_records(write_archives(pages_df, f"file://{tmp_path}"))
    normalized_urls = {
        None: "about:blank",
        "": "about:blank",
        "a b\r\nX: y": "a%20b%0D%0AX:%20y",
    }
    expected = []
    for page_id, url, html in rows:
        payload = (html or "").encode()
        type_and_ref = ("revisit", 3) if page_id in (7, 9) else ("response", None)
        expected.append(
            (
                page_id,
                len(payload),
                hashlib.sha256(payload).hexdigest(),
                *type_and_ref,
                normalized_urls.get(url, url),
            )
        )
    assert_rows(build_page_index(records_df), expected)
    assert records_df.filter(
        "record_type = 'revisit' AND length(payload) > 0"
    ).isEmpty()
    assert build_page_index(
        read_records(write_archives(pages_df.limit(0), str(tmp_path)))
    ).isEmpty()


@pytest.mark.parametrize("pack", [bytes, zstandard.compress])
def test_reads_raw_or_compressed_dictionary_and_ignores_other_skippable_frames(pack):
    frame = zstandard.ZstdCompressor(
        dict_data=zstandard.ZstdCompressionDict(RECORD)
    ).compress(RECORD)
    archive = (
        make_skippable_frame(13, pack(RECORD))
        + frame
        + make_skippable_frame(0, b"an index")
        + frame
    )
    assert list(FrameReader(io.BytesIO(archive))) == [RECORD] * 2
    with pytest.raises(ArchiveError):
        list(FrameReader(io.BytesIO(frame)))


def test_parses_record_from_third_party_writer():
    fields, payload = parse_record(RECORD)
    assert (fields["warc-type"], fields["warc-target-uri"]) == (
        "resource",
        "http://example.org/",
    )
    assert payload == b"ab\r\n\r\ncd\n"


# The corrupt inputs in the next three tests are synthetic.
@pytest.mark.parametrize(
    ("record", "complaint"),
    [
        (RECORD.replace(b"WARC/1.0", b"WARC/9.9"), "begins with"),
        (RECORD.replace(b"WARC-Date:", b"WARC Date"), "malformed field"),
        (RECORD.replace(b"WARC-Target-URI", b"Other"), "missing warc-target-uri"),
        (RECORD.replace(b"Length: 9", b"Length: 8"), "block of 8 bytes"),
        (RECORD.replace(b"Length: 9", b"Length: +9"), "block of"),
        (RECORD[:-2], "blank line"),
        (RECORD * 2, "block of 9 bytes"),
        (RECORD.replace(b"cd\n", b"cx\n"), "digest does not match"),
    ],
)
def test_rejects_malformed_record(record, complaint):
    with pytest.raises(ArchiveError, match=complaint):
        parse_record(record)


def test_rejects_truncated_corrupt_or_oversized_frame():
    dict_frame = make_skippable_frame(13, zstandard.compress(RECORD))
    archives = [FRAME[:end] for end in range(1, len(FRAME))] + [
        dict_frame[:end] for end in range(1, len(dict_frame))
    ]
    for archive in (*archives, FRAME[:-1] + bytes([FRAME[-1] ^ 1]), FRAME + b"junk"):
        with pytest.raises(ArchiveError):
            list(FrameReader(io.BytesIO(archive)))
    with pytest.raises(ArchiveError, match="more than 100 bytes"):
        list(FrameReader(io.BytesIO(FRAME), max_record_bytes=100))


def test_non_strict_read_reports_errors_and_continues(spark, tmp_path):
    (tmp_path / "a.warc.zst").write_bytes(
        FRAME + zstandard.compress(b"no record") + FRAME + FRAME[:20]
    )
    (tmp_path / "empty.warc.zst").touch()
    paths = [
        None,
        *[str(tmp_path / f"{name}.warc.zst") for name in ("a", "a", "empty")],
    ]
    archives_df = make_rows_df(spark, "path string", zip(paths))
    errors = [
        row.error
        for row in read_records(archives_df, strict=False).orderBy("offset").collect()
    ]
    assert errors == [
        None,
        "the record begins with 'no record'",
        None,
        "the file ends inside a frame",
    ]
    with pytest.raises(PythonException, match=f"a.warc.zst at byte {len(FRAME)}"):
        read_records(archives_df).collect()
