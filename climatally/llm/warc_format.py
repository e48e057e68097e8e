"""Serialize and parse WARC 1.1 records (ISO 28500) and the HTTP responses they contain."""

import base64
import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator, Mapping
from typing import BinaryIO

Headers = Mapping[str, object]

_LINE_END = b"\r\n"
_HTTP_HEAD = (
    b"HTTP/1.1 200 OK\r\n"
    b"Content-Type: text/html; charset=utf-8\r\n"
    b"Transfer-Encoding: chunked\r\n\r\n"
)
_GZIP_FIRST_BYTE = b"\x1f"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
# Keep these reads small: bytes read past the end of a gzip member are copied for the next one.
_INFLATE_BYTES = 1 << 13
_READ_BYTES = 1 << 20
_CHUNK_SIZE = re.compile(rb"([0-9A-Fa-f]+)[ \t]*(?:;[^\r\n]*)?\r?\n")
_CHUNK_END = re.compile(rb"\r?\n")


def payload_digest(payload: bytes) -> str:
    """Return the SHA-1 digest in upper-case base32, the conventional format for web archives."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_id(name: str) -> str:
    """Derive a deterministic record id from `name`, so task retries write the same id."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def build_http_response(payload: bytes | None, chunk_bytes: int) -> bytes:
    """Build an HTTP response with chunked transfer encoding. Omit the body if `payload` is None."""
    if payload is None:
        return _HTTP_HEAD
    chunks = [
        payload[start : start + chunk_bytes]
        for start in range(0, len(payload), chunk_bytes)
    ]
    return _HTTP_HEAD + b"".join(
        b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in [*chunks, b""]
    )


def extract_http_payload(response: bytes) -> bytes:
    """Return the response body, decoding any chunked encoding. Raise ValueError on malformed chunks."""
    stream = io.BytesIO(response)
    if not stream.readline().startswith(b"HTTP/"):
        return response
    is_chunked = "chunked" in _read_headers(stream).get("transfer-encoding", "").lower()
    return _decode_chunked_body(stream.read()) if is_chunked else stream.read()


def serialize_segments(
    headers: Headers, block: bytes, segment_bytes: int
) -> Iterator[bytes]:
    """Yield one record, followed by continuation records if `block` exceeds `segment_bytes`."""
    if len(block) <= segment_bytes:
        yield record(headers, block)
        return
    origin_id = headers["WARC-Record-ID"]
    yield record({**headers, "WARC-Segment-Number": 1}, block[:segment_bytes])
    for segment_number, start in enumerate(
        range(segment_bytes, len(block), segment_bytes), 2
    ):
        is_last = start + segment_bytes >= len(block)
        continuation_headers = {
            "WARC-Type": "continuation",
            "WARC-Record-ID": record_id(f"{origin_id}/{segment_number}"),
            "WARC-Date": headers["WARC-Date"],
            "WARC-Target-URI": headers["WARC-Target-URI"],
            "WARC-Segment-Origin-ID": origin_id,
            "WARC-Segment-Number": segment_number,
            "WARC-Segment-Total-Length": len(block) if is_last else None,
        }
        yield record(continuation_headers, block[start : start + segment_bytes])


def record(headers: Headers, block: bytes) -> bytes:
    """Serialize a single WARC record, omitting headers whose value is None."""
    fields = {**headers, "Content-Length": len(block)}.items()
    header_text = "".join(
        f"{name}: {value}\r\n" for name, value in fields if value is not None
    )
    return _LINE_END.join([b"WARC/1.1", header_text.encode(), block, _LINE_END])


def read_records(chunks: Iterable[bytes]) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield (headers, block) for each record in an uncompressed or gzipped archive.

    Header names are lower-cased. `chunks` may split the archive at any byte offset, and only one
    chunk is held in memory at a time.
    """
    stream = io.BufferedReader(_ByteIteratorReader(chunks))
    if stream.peek(1).startswith(_GZIP_FIRST_BYTE):
        stream = io.BufferedReader(_ByteIteratorReader(_decompress_members(stream)))
    for line in stream:
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError("a record does not start with a version line")
        headers = _read_headers(stream)
        yield headers, _read_block(stream, int(headers.get("content-length", "")))
        if not stream.peek(1):
            raise ValueError("the archive ends before its last record is closed")


class _ByteIteratorReader(io.RawIOBase):
    def __init__(self, chunks: Iterable[bytes]) -> None:
        self._pieces = map(io.BytesIO, chunks)
        self._current = io.BytesIO()

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        bytes_read = self._current.readinto(buffer)
        while not bytes_read and (chunk := next(self._pieces, None)):
            self._current, bytes_read = chunk, chunk.readinto(buffer)
        return bytes_read


def _decompress_members(stream: BinaryIO) -> Iterator[bytes]:
    """Decompress concatenated gzip members, skipping zero padding between them."""
    buffer = b""
    while buffer := buffer or stream.read(_INFLATE_BYTES):
        if not (buffer := buffer.lstrip(b"\0")):
            continue
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        yield decompressor.decompress(buffer)
        while not decompressor.eof:
            if not (chunk := stream.read(_INFLATE_BYTES)):
                raise ValueError("the archive ends inside a gzip member")
            yield decompressor.decompress(chunk)
        buffer = decompressor.unused_data


def _read_block(stream: BinaryIO, length: int) -> bytes:
    """Read `length` bytes in chunks, so a corrupt length cannot allocate more than the archive holds."""
    chunks = []
    while length > 0 and (chunk := stream.read(min(length, _READ_BYTES))):
        chunks.append(chunk)
        length -= len(chunk)
    if length:
        raise ValueError("the archive ends inside a record")
    return b"".join(chunks)


def _read_headers(stream: BinaryIO) -> dict[str, str]:
    headers, name = {}, None
    while line := stream.readline().rstrip(_LINE_END).decode(errors="replace"):
        if line[0] in " \t" and name:
            headers[name] += " " + line.strip()
        else:
            name, _, value = line.partition(":")
            name = name.lower()
            headers[name] = value.strip(" \t")
    return headers


def _decode_chunked_body(body: bytes) -> bytes:
    chunks, position = [], 0
    while size_match := _CHUNK_SIZE.match(body, position):
        end = size_match.end() + int(size_match[1], 16)
        if end == size_match.end():
            return b"".join(chunks)
        if end > len(body) or not (terminator_match := _CHUNK_END.match(body, end)):
            break
        chunks.append(body[size_match.end() : end])
        position = terminator_match.end()
    raise ValueError("the chunks of a response do not end in a last chunk")
