"""Serialize and parse WARC 1.1 records, each compressed as a separate gzip member."""

import base64
import hashlib
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field
from typing import BinaryIO

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_BLANK_LINE = b"\r\n\r\n"
_READ_BYTES = 2**14
_MAX_HEADER_BYTES = 2**24


class WarcError(ValueError):
    """Raised when a WARC archive is corrupt."""


@dataclass
class Record:
    """A WARC record whose gzip member starts at byte ``offset``. Header names are lowercase."""

    offset: int
    headers: dict[str, str] = field(default_factory=dict)
    payload: bytes | None = None
    problem: str | None = None


def compute_digest(content: bytes) -> str:
    """Return the SHA-1 digest in uppercase base32, as used in WARC headers."""
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


def encode_record(headers: dict[str, str | None], block: bytes) -> bytes:
    """Encode a record as a gzip member. Add the block digest and length, and omit null headers."""
    block_headers = {
        "WARC-Block-Digest": f"sha1:{compute_digest(block)}",
        "Content-Length": str(len(block)),
    }
    fields = (
        f"{name}: {value}"
        for name, value in (headers | block_headers).items()
        if value is not None
    )
    header_bytes = "\r\n".join(["WARC/1.1", *fields]).encode()
    compressor = zlib.compressobj(wbits=_GZIP_WBITS)
    return (
        compressor.compress(header_bytes + _BLANK_LINE + block + _BLANK_LINE)
        + compressor.flush()
    )


def read_records(stream: BinaryIO) -> Iterator[Record]:
    """Read an archive sequentially, holding one record in memory at a time.

    A record with invalid framing or a digest mismatch is yielded with ``problem`` set, and reading
    resumes at the next gzip member. A decompression error yields a final record with ``problem``
    set, because the start of the next member cannot be located.
    """
    reader = _GzipMemberReader(stream)
    while reader.begin():
        record = Record(reader.offset)
        try:
            try:
                _populate_record(record, reader)
            except WarcError as error:
                record.problem = str(error)
                reader.skip_rest()
        except (zlib.error, EOFError) as error:
            yield Record(
                record.offset,
                record.headers,
                problem=f"unreadable from here on: {error}",
            )
            return
        yield record


class _GzipMemberReader:
    """Sequential reader of gzip members that decompresses only as many bytes as requested."""

    def __init__(self, stream: BinaryIO):
        self._stream = stream
        self._pending = b""
        self._n_read = 0

    def begin(self) -> bool:
        """Advance to the next member. Return False at the end of the stream."""
        self._inflater = zlib.decompressobj(_GZIP_WBITS)
        self.offset = self._n_read - len(self._pending)
        return self._fetch()

    def read(self, size: int) -> bytes:
        """Read ``size`` decompressed bytes, or fewer if the current member ends first."""
        parts = []
        while size > 0 and not self._inflater.eof:
            has_input = self._fetch()
            part = self._inflater.decompress(self._pending, min(size, 2**24))
            if not (has_input or part or self._inflater.eof):
                raise EOFError("the file ends inside a gzip member")
            inflater = self._inflater
            self._pending = (
                inflater.unused_data if inflater.eof else inflater.unconsumed_tail
            )
            parts.append(part)
            size -= len(part)
        return b"".join(parts)

    def skip_rest(self) -> None:
        while self.read(_READ_BYTES):
            pass

    def _fetch(self) -> bool:
        if not self._pending:
            self._pending = self._stream.read(_READ_BYTES)
            self._n_read += len(self._pending)
        return bool(self._pending)


def _populate_record(record: Record, reader: _GzipMemberReader) -> None:
    buffer = b""
    while _BLANK_LINE not in buffer:
        chunk = reader.read(max(_READ_BYTES, len(buffer)))
        if not chunk or len(buffer) > _MAX_HEADER_BYTES:
            raise WarcError("the headers do not end")
        buffer += chunk
    header_bytes, _, body = buffer.partition(_BLANK_LINE)
    record.headers = headers = _parse_headers(header_bytes)

    raw_length = headers.get("content-length", "")
    if not (raw_length.isascii() and raw_length.isdigit() and len(raw_length) < 19):
        raise WarcError("Content-Length is missing or not a number")
    length = int(raw_length)
    # Read one extra byte to detect trailing data in the gzip member.
    body += reader.read(length + len(_BLANK_LINE) + 1 - len(body))
    if body[length:] != _BLANK_LINE:
        raise WarcError("the block does not end where Content-Length says")

    block = body[:length]
    _verify_digest(headers, "warc-block-digest", block)
    if headers.get("warc-type") != "revisit":
        is_http = headers.get("content-type", "").startswith("application/http")
        payload = block.partition(_BLANK_LINE)[2] if is_http else block
        if "warc-truncated" not in headers:
            _verify_digest(headers, "warc-payload-digest", payload)
        record.payload = payload


def _parse_headers(header_bytes: bytes) -> dict[str, str]:
    unfolded = (
        header_bytes.decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
    )
    version, *lines = unfolded.split("\r\n")
    if not version.startswith("WARC/") or not all(":" in line for line in lines):
        raise WarcError("these are not WARC headers")
    fields = (line.partition(":") for line in lines)
    return {name.lower(): value.strip(" \t") for name, _, value in fields}


def _verify_digest(headers: dict[str, str], name: str, content: bytes) -> None:
    if name not in headers:
        return
    algorithm, _, expected = headers[name].partition(":")
    algorithm = algorithm.lower().replace("-", "")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        raise WarcError(f"{name} uses an unknown algorithm")
    actual = hashlib.new(algorithm, content).digest()
    encoded_digests = (
        base64.b32encode(actual).decode().rstrip("="),
        actual.hex().upper(),
    )
    if expected.upper().rstrip("=") not in encoded_digests:
        raise WarcError(f"{name} does not match")
