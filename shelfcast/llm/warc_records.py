"""Encode and parse WARC 1.1 records, each compressed as a separate gzip member."""

import base64
import hashlib
import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from typing import BinaryIO

READ_BYTES = 16 * 1024

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_GZIP_MAGIC = b"\x1f\x8b\x08"
_BLANK_LINE = b"\r\n\r\n"
_INFLATE_BYTES = 1024 * 1024
_MAX_HEADER_BYTES = 16 * 1024 * 1024
_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")


@dataclass
class Record:
    """A WARC record parsed from one gzip member, with lowercased header names.

    `problem` is None, "bad_gzip", "truncated", "bad_header", "bad_length", "bad_block_digest" or
    "bad_payload_digest".
    """

    offset: int
    headers: dict[str, str] = field(default_factory=dict)
    payload: bytes | None = None
    problem: str | None = None


class _CorruptRecordError(Exception):
    """Raised when a gzip member cannot be parsed as a record. The argument is the problem code."""


def digest(content: bytes) -> str:
    return f"sha256:{hashlib.sha256(content).hexdigest()}"


def encode_record(headers: Mapping[str, str], block: bytes, level: int) -> bytes:
    """Encode a record as a gzip member, adding the block's length and digest to the headers."""
    fields = {
        **headers,
        "WARC-Block-Digest": digest(block),
        "Content-Length": len(block),
    }
    header_text = "\r\n".join(
        ["WARC/1.1", *(f"{name}: {value}" for name, value in fields.items())]
    )
    return zlib.compress(
        b"".join([header_text.encode(), _BLANK_LINE, block, _BLANK_LINE]),
        level,
        _GZIP_WBITS,
    )


def read_records(stream: BinaryIO, read_bytes: int = READ_BYTES) -> Iterator[Record]:
    """Yield all records of a seekable archive, holding one in memory at a time.

    A corrupt section yields one record with `problem` set, and reading resumes at the next gzip
    member that has a WARC header.
    """
    offset, resyncing = 0, False
    while offset is not None:
        stream.seek(offset)
        if not (first_chunk := stream.read(read_bytes)):
            return
        record = Record(offset)
        try:
            block = _read_headers_and_block(
                _inflate(first_chunk, stream, read_bytes), record.headers
            )
        except _CorruptRecordError as error:
            record.problem = str(error)
            offset = _find_next_member(stream, offset + 1, read_bytes)
            # Skip false matches: the gzip magic bytes can occur by chance in compressed data.
            if record.headers or not resyncing:
                yield record
            resyncing = True
        else:
            offset, resyncing = stream.tell(), False
            yield _verify_digests(record, block)


def _inflate(first_chunk: bytes, stream: BinaryIO, read_bytes: int) -> Iterator[bytes]:
    """Decompress one gzip member in bounded chunks, leaving the stream just past its end."""
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    pending = first_chunk
    while not decompressor.eof:
        pending = pending or stream.read(read_bytes)
        try:
            chunk = decompressor.decompress(pending, _INFLATE_BYTES)
        except zlib.error as error:
            raise _CorruptRecordError("bad_gzip") from error
        if not pending and not chunk:
            raise _CorruptRecordError("truncated")
        pending = decompressor.unconsumed_tail
        yield chunk
    stream.seek(stream.tell() - len(decompressor.unused_data))


def _read_headers_and_block(chunks: Iterator[bytes], headers: dict[str, str]) -> bytes:
    """Populate `headers` in place and return the content block.

    Decompression stops once the member exceeds its declared length.
    """
    content = bytearray()
    while (header_end := content.find(_BLANK_LINE)) < 0:
        if len(content) > _MAX_HEADER_BYTES or (chunk := next(chunks, None)) is None:
            raise _CorruptRecordError("bad_header")
        content += chunk
    header_text = content[:header_end].decode(errors="replace")
    version, *lines = (
        header_text.replace("\r\n ", " ").replace("\r\n\t", " ").split("\r\n")
    )
    if not version.startswith("WARC/"):
        raise _CorruptRecordError("bad_header")
    for name, _, value in (line.partition(":") for line in lines):
        headers[name.lower()] = value.strip(" \t")

    content_length = headers.get("content-length", "")
    if not content_length.isdecimal() or len(content_length) > 18:
        raise _CorruptRecordError("bad_header")
    start = header_end + len(_BLANK_LINE)
    end = start + int(content_length)
    while (
        len(content) <= end + len(_BLANK_LINE)
        and (chunk := next(chunks, None)) is not None
    ):
        content += chunk
    if content[end:] != _BLANK_LINE:
        raise _CorruptRecordError("bad_length")
    return bytes(memoryview(content)[start:end])


def _verify_digests(record: Record, block: bytes) -> Record:
    headers = record.headers
    is_http = headers.get("content-type", "").startswith("application/http")
    record.payload = block.partition(_BLANK_LINE)[2] if is_http else block
    # Revisit and truncated records declare the digest of a payload they do not fully contain.
    has_payload = (
        headers.get("warc-type") != "revisit" and "warc-truncated" not in headers
    )
    if not _matches_digest(block, headers.get("warc-block-digest", "")):
        record.problem = "bad_block_digest"
    elif has_payload and not _matches_digest(
        record.payload, headers.get("warc-payload-digest", "")
    ):
        record.problem = "bad_payload_digest"
    return record


def _matches_digest(content: bytes, expected: str) -> bool:
    """Check content against a hex or Base32 digest. Missing digests and unknown algorithms pass."""
    algorithm, _, value = expected.lower().replace("sha-", "sha").partition(":")
    if algorithm not in _ALGORITHMS:
        return True
    actual = hashlib.new(algorithm, content).digest()
    if value == actual.hex():
        return True
    return value.rstrip("=") == base64.b32encode(actual).decode().lower().rstrip("=")


def _find_next_member(stream: BinaryIO, offset: int, read_bytes: int) -> int | None:
    while True:
        stream.seek(offset)
        window = stream.read(read_bytes + len(_GZIP_MAGIC) - 1)
        if (magic_index := window.find(_GZIP_MAGIC)) >= 0:
            return offset + magic_index
        if len(window) <= read_bytes:
            return None
        offset += read_bytes
