"""WARC 1.1 record parsing and serialisation (one gzip member per record), and SURT-style URL sort keys."""

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from typing import BinaryIO
from urllib.parse import quote

GZIP_WBITS = 16 + zlib.MAX_WBITS
COMPRESSION_LEVEL = 4
READ_BYTES = 2**16

BLANK_LINE = b"\r\n\r\n"
CAPTURE_TYPES = ("response", "revisit")
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# ASCII punctuation that does not need percent-encoding in a URI.
URI_PUNCTUATION = "!#$%&'()*+,/:;=?@[]"
MAX_KEY_LENGTH = 1024

_URL = re.compile(
    r"(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#]*@)?([^/?#]*?)(:\d+)?(/[^?#]*)?(?:\?([^#]*))?(?:#.*)?"
)


@dataclass(frozen=True)
class Record:
    """A WARC record: header fields keyed by lowercase name, and the content block."""

    fields: dict[str, str]
    block: bytes

    @classmethod
    def parse(cls, data: bytes) -> "Record":
        header, _, rest = data.partition(BLANK_LINE)
        version, *lines = header.decode(errors="replace").split("\r\n")
        fields = {
            name.lower(): value.strip()
            for name, _, value in (line.partition(":") for line in lines)
        }
        length = int(fields.get("content-length", -1))
        if not version.startswith("WARC/") or len(rest) != length + len(BLANK_LINE):
            raise ValueError(f"not exactly one WARC record: {data[:60]!r}")
        return cls(fields, rest[:length])

    @property
    def payload(self) -> bytes:
        """The body of the HTTP response in the content block."""
        return self.block.partition(BLANK_LINE)[2]

    @property
    def digest(self) -> str:
        """The payload digest from the record header, or computed from the payload if missing."""
        return self.fields.get("warc-payload-digest", "").rpartition(":")[
            2
        ] or payload_digest(self.payload)

    def number(self, name: str) -> int | None:
        return int(self.fields[name]) if name in self.fields else None


def build_compressed_record(fields: dict[str, object], block: bytes) -> bytes:
    """Serialise a record as a gzip member, omitting fields whose value is None."""
    fields = fields | {"Content-Length": len(block)}
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return compress("\r\n".join(lines).encode() + BLANK_LINE + block + BLANK_LINE)


def build_http_header(content_length: int) -> bytes:
    return (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % content_length
    )


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def compress(data: bytes) -> bytes:
    return zlib.compress(data, COMPRESSION_LEVEL, GZIP_WBITS)


def decompress(member: bytes) -> bytes:
    return zlib.decompress(member, GZIP_WBITS)


def iter_gzip_members(file: BinaryIO) -> Iterator[tuple[int, int, bytes]]:
    """Yield each gzip member's offset, compressed length and content. Raise ValueError if the file is truncated."""
    offset, buffer = 0, b""
    while buffer := buffer or file.read(READ_BYTES):
        decompressor = zlib.decompressobj(GZIP_WBITS)
        chunks = []
        length = 0
        while not decompressor.eof:
            if not (buffer := buffer or file.read(READ_BYTES)):
                raise ValueError(
                    f"the archive ends inside the record at offset {offset}"
                )
            chunks.append(decompressor.decompress(buffer))
            length = length + len(buffer) - len(decompressor.unused_data)
            buffer = decompressor.unused_data
        yield offset, length, b"".join(chunks)
        offset += length


def encode_target_uri(url: str | None) -> str:
    """Make a URL safe for a WARC header by percent-encoding spaces, control and non-ASCII characters."""
    return quote(url or "about:blank", URI_PUNCTUATION)


def url_key(url: str | None) -> str:
    """Return a SURT-style key that sorts pages by site: http://www.Example.org/a?y&x becomes org,example)/a?x&y.

    The URL is lowercased and its scheme, user info, default port and fragment are dropped. A key longer
    than ``MAX_KEY_LENGTH`` is truncated and suffixed with the digest of the full key.
    """
    host, port, path, query = _URL.fullmatch(encode_target_uri(url).lower()).groups("")
    key = ",".join(reversed(host.removeprefix("www.").split("."))) + (
        "" if port in (":80", ":443") else port
    )
    key += ")" + (path or "/") + (query and "?" + "&".join(sorted(query.split("&"))))
    return (
        key
        if len(key) <= MAX_KEY_LENGTH
        else f"{key[:MAX_KEY_LENGTH]}#{payload_digest(key.encode())}"
    )
