"""Serialize and parse WARC 1.1 response and revisit records for HTML pages. Records depend only on their content."""

import base64
import hashlib
import string
import uuid
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BLANK_LINE = b"\r\n\r\n"


class Capture(NamedTuple):
    """The fields that identify a page's record. ``repeat`` is the number of preceding duplicate rows."""

    page_id: int | None
    url: str | None
    sha1: bytes
    repeat: int = 0

    @property
    def record_id(self) -> str:
        """A deterministic, name-based UUID, so a revisit can reference its response without a lookup."""
        return _record_id(
            f"{self.page_id} {self.target} {self.sha1.hex()} {self.repeat}"
        )

    @property
    def target(self) -> str:
        """The URL percent-encoded for use in a header, or ``about:blank`` if it is missing."""
        return quote(self.url, safe=string.punctuation) if self.url else "about:blank"


def build_warcinfo_record(file_name: str, date: str) -> bytes:
    """Build the ``warcinfo`` record that starts each file."""
    headers = {"WARC-Filename": file_name, "Content-Type": "application/warc-fields"}
    block = b"software: siftwell\r\nformat: WARC File Format 1.1\r\n"
    return _record("warcinfo", _record_id(file_name), date, headers, block)


def build_page_record(
    capture: Capture, payload: bytes, date: str, original: Capture | None
) -> bytes:
    """Build a response record, or a revisit record with only the HTTP headers if ``original`` holds the payload."""
    http = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    headers = {
        "WARC-Target-URI": capture.target,
        "WARC-Page-ID": capture.page_id,
        "WARC-Payload-Digest": _format_digest(capture.sha1),
        "Content-Type": "application/http; msgtype=response",
    }
    if original is None:
        return _record("response", capture.record_id, date, headers, http + payload)
    headers |= {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": original.record_id,
        "WARC-Refers-To-Target-URI": original.target,
        "WARC-Refers-To-Date": date,
        "WARC-Refers-To-Page-ID": original.page_id,
        "WARC-Truncated": "length",
    }
    return _record("revisit", capture.record_id, date, headers, http)


def read_pages(stream: BinaryIO) -> Iterator[dict]:
    """Yield the response and revisit records of an uncompressed stream. Raise ``ValueError`` on a corrupt record."""
    while version := stream.readline():
        if not version.startswith(b"WARC/1."):
            raise ValueError(f"Not the start of a WARC record: {version[:40]!r}")
        headers = _fields(b"".join(iter(lambda: stream.readline() or b"\r\n", b"\r\n")))
        block = stream.read(int(headers["content-length"]))
        if (
            stream.read(4) != _BLANK_LINE
            or _format_digest(hashlib.sha1(block).digest())
            != headers["warc-block-digest"]
        ):
            raise ValueError(f"The WARC record {headers['warc-record-id']} is damaged")
        if headers["warc-type"] in ("response", "revisit"):
            http, _, payload = block.partition(_BLANK_LINE)
            page_id = headers.get("warc-page-id")
            refers_to = headers.get("warc-refers-to-page-id")
            yield {
                "page_id": page_id and int(page_id),
                "url": headers["warc-target-uri"],
                "record_id": headers["warc-record-id"],
                "record_type": headers["warc-type"],
                "refers_to": refers_to and int(refers_to),
                "refers_to_record": headers.get("warc-refers-to"),
                "payload_bytes": int(_fields(http)["content-length"]),
                "payload_digest": base64.b32decode(
                    headers["warc-payload-digest"].removeprefix("sha1:")
                ).hex(),
                "payload": payload if headers["warc-type"] == "response" else None,
            }


def _record(
    record_type: str, record_id: str, date: str, headers: dict, block: bytes
) -> bytes:
    fields = {
        "WARC-Type": record_type,
        "WARC-Record-ID": record_id,
        "WARC-Date": date,
        **headers,
        "WARC-Block-Digest": _format_digest(hashlib.sha1(block).digest()),
        "Content-Length": len(block),
    }
    header_text = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return f"WARC/1.1\r\n{header_text}\r\n".encode() + block + _BLANK_LINE


def _record_id(name: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _format_digest(sha1: bytes) -> str:
    return f"sha1:{base64.b32encode(sha1).decode()}"


def _fields(raw_headers: bytes) -> dict[str, str]:
    lines = (line.partition(":") for line in raw_headers.decode().split("\r\n"))
    return {name.lower(): value.strip() for name, _, value in lines}
