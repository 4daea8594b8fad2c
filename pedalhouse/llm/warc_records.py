"""Encode and decode WARC 1.1 records (ISO 28500), each compressed as a separate gzip member."""

import base64
import gzip
import re
import uuid
from typing import NamedTuple
from urllib.parse import quote

RESPONSE, REVISIT = "response", "revisit"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
UNKNOWN_URL = "about:blank"

COMPRESSION_LEVEL = 3

# Whitespace and control characters are invalid in URIs and could terminate a header line.
_UNSAFE_URL_CHARS = re.compile(r"[\x00-\x20\x7f]")
_BLANK_LINE = b"\r\n\r\n"


class Record(NamedTuple):
    """A captured page. Revisit records have an empty payload and the digest of their response."""

    page_id: int | None
    url: str | None
    record_type: str
    payload_digest: str
    refers_to: int | None
    payload: bytes


def encode_record(record: Record, date: str) -> bytes:
    """Serialize a record as a gzip member. Its ``payload_digest`` must be hex-encoded SHA-1."""
    block = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
        + record.payload
    )
    url = _UNSAFE_URL_CHARS.sub(
        lambda match: quote(match[0]), record.url or UNKNOWN_URL
    )
    digest = base64.b32encode(bytes.fromhex(record.payload_digest)).decode()
    fields = {
        "WARC-Type": record.record_type,
        "WARC-Record-ID": _derive_record_id(record.page_id, digest),
        "WARC-Date": date,
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": record.page_id,
    }
    if record.record_type == REVISIT:
        fields["WARC-Profile"] = REVISIT_PROFILE
        fields["WARC-Refers-To"] = _derive_record_id(record.refers_to, digest)
        fields["Refers-To-Page-ID"] = record.refers_to
    fields["Content-Type"] = "application/http; msgtype=response"
    fields["Content-Length"] = len(block)
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    header = "\r\n".join(["WARC/1.1", *lines]).encode()
    return gzip.compress(
        header + _BLANK_LINE + block + _BLANK_LINE, COMPRESSION_LEVEL, mtime=0
    )


def decode_record(member: bytes) -> Record:
    """Parse a gzip member produced by ``encode_record``, raising an error if it is corrupt."""
    header, _, body = gzip.decompress(member).partition(_BLANK_LINE)
    version, *lines = header.decode().split("\r\n")
    fields = dict(line.split(": ", 1) for line in lines)
    length = int(fields.get("Content-Length", -1))
    if not version.startswith("WARC/") or body[length:] != _BLANK_LINE:
        raise ValueError("These bytes are not one whole WARC record")

    def get_int_field(name: str) -> int | None:
        return int(fields[name]) if name in fields else None

    return Record(
        get_int_field("Page-ID"),
        fields["WARC-Target-URI"],
        fields["WARC-Type"],
        base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex(),
        get_int_field("Refers-To-Page-ID"),
        body[body.index(_BLANK_LINE) + len(_BLANK_LINE) : length],
    )


def _derive_record_id(page_id: int | None, digest: str) -> str:
    """Return a deterministic ID so a revisit can reference a response written by another task."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id}/{digest}').urn}>"
