"""The ``.warc.zst`` file format: an optional dictionary in a leading skippable frame, then one frame per record."""

import base64
import hashlib
import re
import struct
from collections.abc import Iterator, Mapping
from typing import BinaryIO

import zstandard

from tallydeck.llm.compression import make_decompressor

MAX_RECORD_BYTES = 1 << 30

# Magic numbers for Zstandard frames, skippable frames (the last hex digit may vary) and the dictionary frame.
_ZSTD_FRAME_MAGIC = 0xFD2FB528
_SKIPPABLE_FRAME_MAGIC = 0x184D2A50
_DICTIONARY_FRAME_MAGIC = 0x184D2A5D
_MAX_DICTIONARY_BYTES = 1 << 26
_READ_CHUNK_BYTES = 1 << 20
_DECOMPRESS_CHUNK_BYTES = 1 << 12

# Header fields required on every record, and the additional fields required by each record type.
_REQUIRED_FIELDS = ("warc-type", "warc-record-id", "warc-date", "content-length")
_REQUIRED_FIELDS_BY_TYPE = {
    "response": ("warc-target-uri",),
    "resource": ("warc-target-uri",),
    "request": ("warc-target-uri",),
    "revisit": ("warc-target-uri", "warc-profile"),
}
_SUPPORTED_VERSIONS = ("WARC/1.0", "WARC/1.1")
_HEADER_FIELD_RE = re.compile(r"([!#-'*+.^-`|~\w-]+):(.*)", re.ASCII)
_LINE_FOLDING_RE = re.compile(r"\r\n[ \t]+")
_BLANK_LINE = b"\r\n\r\n"


class ArchiveError(ValueError):
    """Raised when an archive or record is malformed."""


def build_dictionary_frame(dictionary: bytes) -> bytes:
    """Build the leading frame that stores an archive's compression dictionary, or empty bytes if there is none."""
    compressed = zstandard.compress(dictionary)
    return (
        struct.pack("<II", _DICTIONARY_FRAME_MAGIC, len(compressed)) + compressed
        if dictionary
        else b""
    )


def format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a WARC record, omitting fields whose value is None and adding ``Content-Length``."""
    header = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return (
        f"WARC/1.1\r\n{header}Content-Length: {len(block)}\r\n\r\n".encode()
        + block
        + _BLANK_LINE
    )


def parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Parse exactly one record into its header fields, keyed by lowercase name, and its payload.

    The payload is the raw body for an HTTP message and the whole block otherwise. Values of repeated fields are joined
    with commas. Raises ``ArchiveError`` if the version, a field, the length or a digest is invalid.
    """
    header, _, rest = record.partition(_BLANK_LINE)
    version, *lines = _LINE_FOLDING_RE.sub(" ", header.decode(errors="replace")).split(
        "\r\n"
    )
    if version not in _SUPPORTED_VERSIONS:
        raise ArchiveError(f"the record begins with {version[:20]!r}")
    fields = {}
    for line in lines:
        if not (match := _HEADER_FIELD_RE.fullmatch(line)):
            raise ArchiveError(f"malformed field {line[:40]!r}")
        name, value = match[1].lower(), match[2].strip(" \t")
        fields[name] = f"{fields[name]}, {value}" if name in fields else value
    record_type = fields.get("warc-type")
    if missing := [
        name
        for name in _REQUIRED_FIELDS + _REQUIRED_FIELDS_BY_TYPE.get(record_type, ())
        if not fields.get(name)
    ]:
        raise ArchiveError(f"missing {', '.join(missing)}")
    block = rest.removesuffix(_BLANK_LINE)
    if len(block) == len(rest) or fields["content-length"].lstrip("0") != str(
        len(block)
    ).lstrip("0"):
        raise ArchiveError(
            f"the frame does not hold a block of {fields['content-length'][:20]} bytes and a blank line"
        )

    is_http = fields.get("content-type", "").lower().startswith("application/http")
    payload = block.partition(_BLANK_LINE)[2] if is_http else block
    _check_digest(fields, "warc-block-digest", block)
    if record_type != "revisit" and fields.keys().isdisjoint(
        ("warc-truncated", "warc-segment-number")
    ):
        _check_digest(fields, "warc-payload-digest", payload)
    return fields, payload


class FrameReader:
    """Streaming reader that yields an archive's decompressed frames, holding one record in memory at a time.

    ``offset`` is the byte offset of the current or most recently read frame, and ``position`` is that of the next one.
    """

    def __init__(
        self, stream: BinaryIO, max_record_bytes: int = MAX_RECORD_BYTES
    ) -> None:
        self.offset = self.position = 0
        self._stream = stream
        self._max_record_bytes = max_record_bytes
        self._buffer, self._used = b"", 0

    def __iter__(self) -> Iterator[bytes]:
        decompressor = make_decompressor(b"")
        while magic := self._peek(4):
            self.offset, magic = self.position, int.from_bytes(magic, "little")
            try:
                if magic == _ZSTD_FRAME_MAGIC:
                    yield self._frame(decompressor, self._max_record_bytes)
                elif magic == _DICTIONARY_FRAME_MAGIC:
                    decompressor = make_decompressor(self._dictionary())
                elif magic & ~0xF == _SKIPPABLE_FRAME_MAGIC:
                    self._skip(self._skippable_size())
                else:
                    raise ArchiveError("no Zstandard frame begins here")
            except zstandard.ZstdError as error:
                raise ArchiveError(str(error)) from error

    def _frame(self, decompressor: zstandard.ZstdDecompressor, max_bytes: int) -> bytes:
        frame = decompressor.decompressobj()
        parts = []
        size = 0
        while not frame.eof:
            if not (chunk := self._peek(_DECOMPRESS_CHUNK_BYTES)):
                raise ArchiveError("the file ends inside a frame")
            parts.append(frame.decompress(chunk))
            self._skip(len(chunk) - len(frame.unused_data))
            if (size := size + len(parts[-1])) > max_bytes:
                raise ArchiveError(f"the frame holds more than {max_bytes} bytes")
        return b"".join(parts)

    def _dictionary(self) -> bytes:
        size = self._skippable_size()
        end = self.position + size
        if size > _MAX_DICTIONARY_BYTES:
            raise ArchiveError(f"a dictionary of {size} bytes")
        is_compressed = (
            size >= 4 and int.from_bytes(self._peek(4), "little") == _ZSTD_FRAME_MAGIC
        )
        dictionary = (
            self._frame(make_decompressor(b""), _MAX_DICTIONARY_BYTES)
            if is_compressed
            else self._peek(size)
        )
        if self.position > end:
            raise ArchiveError("the dictionary overruns its frame")
        self._skip(end - self.position)
        return dictionary

    def _skippable_size(self) -> int:
        size = int.from_bytes(self._peek(8)[4:], "little")
        self._skip(8)
        return size

    def _peek(self, size: int) -> bytes:
        while len(self._buffer) - self._used < size and (
            chunk := self._stream.read(max(size, _READ_CHUNK_BYTES))
        ):
            self._buffer, self._used = self._buffer[self._used :] + chunk, 0
        return self._buffer[self._used : self._used + size]

    def _skip(self, size: int) -> None:
        while size:
            if not (step := len(self._peek(min(size, _READ_CHUNK_BYTES)))):
                raise ArchiveError("the file ends inside a frame")
            self._used, self.position, size = (
                self._used + step,
                self.position + step,
                size - step,
            )


def _check_digest(fields: Mapping[str, str], field_name: str, content: bytes) -> None:
    algorithm, _, expected = fields.get(field_name, "").partition(":")
    algorithm = algorithm.lower().replace("-", "")
    if algorithm in ("md5", "sha1", "sha256", "sha512"):
        digest = hashlib.new(algorithm, content).digest()
        if expected.lower().rstrip("=") not in (
            digest.hex(),
            base64.b32encode(digest).decode().lower().rstrip("="),
        ):
            raise ArchiveError(f"{field_name} does not match")
