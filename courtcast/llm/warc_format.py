"""Serialize and parse WARC 1.1 records (ISO 28500) and the HTTP messages they contain."""

import base64
import gzip
import hashlib
import io
import re
import zlib
from collections.abc import Iterator, Mapping

CRLF = b"\r\n"

_BLANK_LINE_PATTERN = re.compile(rb"\r?\n\r?\n")
_CHUNK_HEADER_PATTERN = re.compile(rb"([0-9A-Fa-f]+)[ \t]*(?:;[^\r\n]*)?\r\n")
_FOLDED_LINE_PATTERN = re.compile(r"\r?\n[ \t]+")
_READ_BUFFER_BYTES = 1 << 20


class CorruptRecordError(ValueError):
    """Raised when a WARC record or HTTP message is malformed."""


def payload_digest(payload: bytes) -> str:
    """Return the SHA-1 digest in uppercase base32, as it appears after "sha1:" in WARC headers."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def encode_chunked(payload: bytes, chunk_bytes: int) -> bytes:
    """Encode a payload using `Transfer-Encoding: chunked`."""
    chunks = [*_pieces(payload, chunk_bytes), b""]
    return b"".join(b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in chunks)


def decode_chunked(body: bytes) -> bytes:
    """Decode a chunked HTTP body, ignoring chunk extensions and trailer fields."""
    chunks, offset = [], 0
    while header := _CHUNK_HEADER_PATTERN.match(body, offset):
        size = int(header[1], 16)
        if not size:
            return b"".join(chunks)
        offset = header.end() + size + len(CRLF)
        if body[offset - len(CRLF) : offset] != CRLF:
            break
        chunks.append(body[header.end() : header.end() + size])
    raise CorruptRecordError("broken chunk framing")


def parse_http_message(message: bytes) -> tuple[str, bytes]:
    """Split an HTTP message into its head and body, decoding the body if it is chunked."""
    head, *body = _BLANK_LINE_PATTERN.split(message, maxsplit=1)
    head = head.decode(errors="replace")
    body = b"".join(body)
    is_chunked = (
        parse_fields(head).get("transfer-encoding", "").lower().endswith("chunked")
    )
    return head, decode_chunked(body) if is_chunked and body else body


def serialise_record(
    fields: Mapping[str, object], block: bytes, segment_bytes: int
) -> Iterator[bytes]:
    """Yield one record, or a first segment and `continuation` records if the block is too long."""
    if len(block) <= segment_bytes:
        yield _encode_record(fields, block)
        return
    origin_id, (first_segment, *remaining) = fields["WARC-Record-ID"], _pieces(
        block, segment_bytes
    )
    yield _encode_record({**fields, "WARC-Segment-Number": 1}, first_segment)
    for number, segment in enumerate(remaining, 2):
        continuation_fields = {
            "WARC-Type": "continuation",
            "WARC-Record-ID": f"{origin_id.removesuffix('>')}#{number}>",
            "WARC-Date": fields["WARC-Date"],
            "WARC-Target-URI": fields["WARC-Target-URI"],
            "WARC-Segment-Origin-ID": origin_id,
            "WARC-Segment-Number": number,
            "WARC-Segment-Total-Length": (
                len(block) if number > len(remaining) else None
            ),
        }
        yield _encode_record(continuation_fields, segment)


def iter_records(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield (fields, block) for each record in a plain or gzipped file, raising on corruption."""
    stream = io.BytesIO(archive)
    if archive.startswith(b"\x1f\x8b"):
        stream = io.BufferedReader(gzip.GzipFile(fileobj=stream))
    try:
        for version_line in filter(bytes.strip, stream):
            if not version_line.startswith(b"WARC/"):
                raise CorruptRecordError("no WARC version line")
            header_lines = []
            while (line := stream.readline()).strip():
                header_lines.append(line)
            fields = parse_fields(b"".join(header_lines).decode(errors="replace"))
            yield fields, _read_block(stream, parse_int_field(fields, "content-length"))
    except (EOFError, OSError, zlib.error) as error:
        raise CorruptRecordError("broken compression") from error


def parse_fields(head: str) -> dict[str, str]:
    """Parse header lines into a dict keyed by lowercase field name."""
    if "\n " in head or "\n\t" in head:
        head = _FOLDED_LINE_PATTERN.sub(" ", head)
    pairs = (line.partition(":") for line in head.split("\n"))
    return {name.lower(): value.strip() for name, colon, value in pairs if colon}


def parse_int_field(fields: Mapping[str, str], name: str) -> int | None:
    """Parse a non-negative integer field, returning None if it is missing or invalid."""
    value = fields.get(name, "")
    return int(value) if value.isdecimal() and len(value) < 19 else None


def _read_block(stream: io.BufferedIOBase, length: int | None) -> bytes:
    """Read in chunks, so that a corrupt length cannot allocate more memory than the file holds."""
    if length is None:
        raise CorruptRecordError("no Content-Length")
    chunks = []
    while length and (chunk := stream.read(min(length, _READ_BUFFER_BYTES))):
        chunks.append(chunk)
        length -= len(chunk)
    if length:
        raise CorruptRecordError("the file ends inside a record")
    return b"".join(chunks)


def _encode_record(fields: Mapping[str, object], block: bytes) -> bytes:
    header_lines = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return (
        f"WARC/1.1\r\n{header_lines}Content-Length: {len(block)}\r\n\r\n".encode()
        + block
        + 2 * CRLF
    )


def _pieces(data: bytes, size: int) -> list[bytes]:
    return [data[start : start + size] for start in range(0, len(data), size)]
