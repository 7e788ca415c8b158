"""Serialize and parse WARC 1.1 records (ISO 28500). Each is compressed separately to allow indexed random access."""

import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator, Mapping
from typing import Any, BinaryIO
from urllib.parse import quote, urlsplit

_HEADER_SEPARATOR = b"\r\n\r\n"
_GZIP_WBITS = 31
_COMPRESSION_LEVEL = 3
_READ_BYTES = 1 << 14
_DEFAULT_URL = "about:blank"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_DEFAULT_PORTS = {"http": 80, "https": 443}


def url_key(url: str) -> str:
    """Canonicalize a URL to a SURT key (`com,example)/path?a=1`), so equivalent URLs match and keys sort by site."""
    url = url.lower()
    try:
        parts = urlsplit(url)
        host, port = parts.hostname, parts.port
    except ValueError:
        return url
    if not host:
        return url
    labels = re.sub(r"^www\d*\.", "", host).strip(".").split(".")
    port_suffix = "" if port in (None, _DEFAULT_PORTS.get(parts.scheme)) else f":{port}"
    query = "?" + "&".join(sorted(parts.query.split("&"))) if parts.query else ""
    return f"{','.join(reversed(labels))}{port_suffix}){parts.path.rstrip('/') or '/'}{query}"


def _get_target_uri(page: Mapping[str, Any]) -> str:
    return re.sub(
        r"[\x00-\x20\x7f]", lambda match: quote(match[0]), page["url"] or _DEFAULT_URL
    )


def _make_record_id(page: Mapping[str, Any], digest: str) -> str:
    record_key = " ".join(
        [_get_target_uri(page), page["date"], str(page["page_id"]), digest]
    )
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, record_key).urn}>"


def _compress_record(fields: Mapping[str, Any], block: bytes) -> bytes:
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    header = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"])
    compressor = zlib.compressobj(_COMPRESSION_LEVEL, wbits=_GZIP_WBITS)
    return (
        compressor.compress(
            header.encode() + _HEADER_SEPARATOR + block + _HEADER_SEPARATOR
        )
        + compressor.flush()
    )


def page_record(page: Mapping[str, Any]) -> bytes:
    """Serialize a page as a response record or, if it has an `original`, as a revisit with only the HTTP header."""
    original = page["original"]
    digest = page["digest"]
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _make_record_id(page, digest),
        "WARC-Date": page["date"],
        "WARC-Target-URI": _get_target_uri(page),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    if original:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _make_record_id(original, digest),
            "WARC-Refers-To-Target-URI": _get_target_uri(original),
            "WARC-Refers-To-Date": original["date"],
            "Refers-To-Page-ID": original["page_id"],
        }
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(page['payload'])}"
    return _compress_record(
        fields,
        http_header.encode()
        + _HEADER_SEPARATOR
        + (b"" if original else page["payload"]),
    )


def iter_gzip_members(stream: BinaryIO) -> Iterator[tuple[int, int, bytes]]:
    """Yield the offset, compressed length and decompressed content of each member of a gzip stream."""
    offset, pending = 0, b""
    while pending := pending or stream.read(_READ_BYTES):
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        chunks = []
        length = 0
        while not decompressor.eof:
            pending = pending or stream.read(_READ_BYTES)
            if not pending:
                raise EOFError(f"the archive ends inside the record at byte {offset}")
            chunks.append(decompressor.decompress(pending))
            length += len(pending) - len(decompressor.unused_data)
            pending = decompressor.unused_data
        yield offset, length, b"".join(chunks)
        offset += length


def _split_headers_and_body(message: bytes) -> tuple[dict[str, str], bytes]:
    header, _, body = message.partition(_HEADER_SEPARATOR)
    pairs = (
        line.partition(":")
        for line in header.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip(" \t") for name, _, value in pairs}, body


def _parse_int(value: str | None) -> int | None:
    return int(value) if value and re.fullmatch(r"-?[0-9]+", value) else None


def parse_capture(record: bytes) -> dict[str, Any] | None:
    """Parse a response or revisit record, or return None for other record types.

    A response's size and digest are computed from its payload.
    """
    fields, body = _split_headers_and_body(record)
    if not record.startswith(b"WARC/") or len(body) != int(
        fields["content-length"]
    ) + len(_HEADER_SEPARATOR):
        raise ValueError("each gzip member must hold exactly one WARC record")
    record_type = fields["warc-type"]
    if record_type not in ("response", "revisit"):
        return None
    http_fields, payload = _split_headers_and_body(body[: -len(_HEADER_SEPARATOR)])
    digest = fields.get("warc-payload-digest", "")
    if record_type == "response":
        expected_digest = digest
        digest = f"sha256:{hashlib.sha256(payload).hexdigest()}"
        if len(expected_digest) == len(digest) and expected_digest.lower() != digest:
            raise ValueError(
                f"the payload of {fields['warc-record-id']} does not match its digest"
            )
    return {
        "url_key": url_key(fields["warc-target-uri"]),
        "timestamp": re.sub(r"\D", "", fields["warc-date"])[:14],
        "record_id": fields["warc-record-id"],
        "url": fields["warc-target-uri"],
        "page_id": _parse_int(fields.get("page-id")),
        "record_type": record_type,
        "refers_to": _parse_int(fields.get("refers-to-page-id")),
        "payload_bytes": (
            len(payload)
            if record_type == "response"
            else _parse_int(http_fields.get("content-length"))
        ),
        "payload_digest": digest.removeprefix("sha256:"),
        "payload": payload if record_type == "response" else None,
    }
