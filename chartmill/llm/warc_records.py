"""Build and parse individual WARC 1.1 records (ISO 28500)."""

from __future__ import annotations

import hashlib
import string
import uuid
from collections.abc import Mapping
from typing import Any
from urllib.parse import quote

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
NO_URL = "about:blank"
BLANK_LINE = b"\r\n\r\n"


def record_id(date: str, name: object) -> str:
    """Return a deterministic record ID from the capture date and a page ID or bundle name."""
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{date}/{name}')}>"


def _build_header(start_line: str, fields: Mapping[str, object]) -> bytes:
    lines = [start_line, *(f"{name}: {value}" for name, value in fields.items())]
    return "\r\n".join(lines).encode() + BLANK_LINE


def _split_header(message: bytes) -> tuple[dict[str, str], bytes]:
    header, _, body = message.partition(BLANK_LINE)
    return dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:]), body


def _build_record(
    record_type: str,
    date: str,
    name: object,
    fields: Mapping[str, object],
    block: bytes,
) -> bytes:
    common = {
        "WARC-Type": record_type,
        "WARC-Record-ID": record_id(date, name),
        "WARC-Date": date,
    }
    header = _build_header(
        "WARC/1.1", {**common, **fields, "Content-Length": len(block)}
    )
    return header + block + BLANK_LINE


def build_info_record(date: str, bundle: str) -> bytes:
    """Build the `warcinfo` record written at the start of each bundle."""
    fields = {"WARC-Filename": bundle, "Content-Type": "application/warc-fields"}
    block = b"software: chartmill\r\nformat: WARC File Format 1.1\r\n"
    return _build_record("warcinfo", date, bundle, fields, block)


def build_page_record(
    date: str, page_id: int, url: str | None, refers_to: int | None, payload: bytes
) -> bytes:
    """Build a response record, or a revisit record (HTTP headers only) if `refers_to` is set."""
    fields = {
        "WARC-Target-URI": quote(url or NO_URL, safe=string.punctuation),
        "WARC-Payload-Digest": f"sha256:{hashlib.sha256(payload).hexdigest()}",
        "Page-ID": page_id,
        "Content-Type": "application/http; msgtype=response",
    }
    http_fields = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    http_header = _build_header("HTTP/1.1 200 OK", http_fields)
    if refers_to is None:
        return _build_record("response", date, page_id, fields, http_header + payload)
    fields |= {
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": record_id(date, refers_to),
        "Refers-To-Page-ID": refers_to,
    }
    return _build_record("revisit", date, page_id, fields, http_header)


def parse_page_record(record: bytes) -> dict[str, Any]:
    """Parse a page record, validating its length and, for responses, its payload digest."""
    fields, body = _split_header(record)
    block = body[: int(fields["Content-Length"])]
    trailer = body[int(fields["Content-Length"]) :]
    http_fields, payload = _split_header(block)
    digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
    is_revisit = fields["WARC-Type"] == "revisit"
    if trailer != BLANK_LINE or not (
        is_revisit or hashlib.sha256(payload).hexdigest() == digest
    ):
        raise ValueError(f"record {fields['WARC-Record-ID']} is damaged")
    return {
        "page_id": int(fields["Page-ID"]),
        "payload_bytes": int(http_fields["Content-Length"]),
        "payload_digest": digest,
        "record_type": fields["WARC-Type"],
        "refers_to": int(fields["Refers-To-Page-ID"]) if is_revisit else None,
        "record_id": fields["WARC-Record-ID"],
        "url": fields["WARC-Target-URI"],
        "payload": None if is_revisit else payload,
    }
