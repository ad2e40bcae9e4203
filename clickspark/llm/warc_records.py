"""Encode and parse WARC 1.1 records (ISO 28500), each stored as one gzip member."""

import base64
import hashlib
import zlib
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple

_BLANK_LINE = b"\r\n\r\n"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_READ_BYTES = 1 << 14
_MAX_HEADER_BYTES = 1 << 24


class WarcError(ValueError):
    """Raised when a WARC archive is corrupt."""


class Record(NamedTuple):
    """A WARC record with its byte ``offset`` and header ``fields`` keyed by lowercase name."""

    offset: int
    fields: dict[str, str]
    block: bytes

    @property
    def payload(self) -> bytes:
        """The content block with any HTTP header removed."""
        if self.fields.get("content-type", "").lower().startswith("application/http"):
            return self.block.partition(_BLANK_LINE)[2]
        return self.block

    def fault(self) -> str | None:
        """Verify the record's digests and return an error message, or None if they match.

        A revisit's payload digest describes the referenced record, so it is not checked here.
        """
        content_by_field = {"warc-block-digest": self.block}
        if self.fields.get("warc-type") != "revisit":
            content_by_field["warc-payload-digest"] = self.payload
        for name, content in content_by_field.items():
            if name in self.fields and not _digest_matches(self.fields[name], content):
                return f"{name} does not match"
        return None


def encode_record(
    fields: dict[str, str], block: bytes, compression_level: int
) -> bytes:
    """Serialize a record as one gzip member, adding the block digest and content length headers."""
    computed_fields = {
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
        "Content-Length": len(block),
    }
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in (fields | computed_fields).items()),
    ]
    record = b"".join(["\r\n".join(lines).encode(), _BLANK_LINE, block, _BLANK_LINE])
    return zlib.compress(record, compression_level, _GZIP_WBITS)


class RecordReader:
    """Streaming WARC reader that holds one record in memory at a time.

    Blocks are delimited only by Content-Length, so they may contain arbitrary bytes, including a
    nested archive. ``offset`` is the byte offset of the current gzip member.
    """

    def __init__(self, stream: BinaryIO) -> None:
        self.offset = 0
        self._stream = stream
        self._bytes_read = 0
        self._pending = b""
        self._inflater = zlib.decompressobj(_GZIP_WBITS)

    def __iter__(self) -> Iterator[Record]:
        while self._fill():
            self.offset = self._bytes_read - len(self._pending)
            self._inflater = zlib.decompressobj(_GZIP_WBITS)
            yield self._read_member()

    def _read_member(self) -> Record:
        data = bytearray(self._inflate(_READ_BYTES))
        while (header_end := data.find(_BLANK_LINE)) < 0:
            if self._inflater.eof or len(data) > _MAX_HEADER_BYTES:
                raise WarcError("the record header does not end")
            data += self._inflate(max(_READ_BYTES, len(data)))
        fields = _parse_header(data[:header_end])
        if not fields.get("content-length", "").isdecimal():
            raise WarcError("the record has no valid Content-Length")
        block_start = header_end + len(_BLANK_LINE)
        block_end = block_start + int(fields["content-length"])
        while not self._inflater.eof and len(data) <= block_end + len(_BLANK_LINE):
            data += self._inflate(_MAX_HEADER_BYTES)
        if data[block_end:] != _BLANK_LINE:
            raise WarcError("the gzip member does not end where Content-Length says")
        return Record(
            self.offset, fields, bytes(memoryview(data)[block_start:block_end])
        )

    def _fill(self) -> bool:
        if not self._pending:
            self._pending = self._stream.read(_READ_BYTES)
            self._bytes_read += len(self._pending)
        return bool(self._pending)

    def _inflate(self, max_bytes: int) -> bytes:
        if not self._fill():
            raise WarcError("the file ends inside a gzip member")
        try:
            chunk = self._inflater.decompress(self._pending, max_bytes)
        except zlib.error as error:
            raise WarcError(f"the gzip member is damaged ({error})") from error
        self._pending = self._inflater.unused_data or self._inflater.unconsumed_tail
        return chunk


def _parse_header(header: bytes) -> dict[str, str]:
    unfolded = header.replace(b"\r\n ", b" ").replace(b"\r\n\t", b" ")
    version, *lines = unfolded.decode(errors="replace").split("\r\n")
    if not version.startswith("WARC/"):
        raise WarcError("the gzip member holds no WARC record")
    parts = (line.partition(":") for line in lines)
    return {name.strip().lower(): value.strip() for name, _, value in parts}


def _digest_matches(declared_digest: str, content: bytes) -> bool:
    """Return whether an ``algorithm:value`` digest, in hex or Base32, matches the content."""
    algorithm, _, value = declared_digest.lower().partition(":")
    try:
        digest = hashlib.new(algorithm.replace("-", ""), content).digest()
    except (TypeError, ValueError):
        return False
    base32_value = value.rstrip("=").upper().encode()
    return value == digest.hex() or base32_value == base64.b32encode(digest).rstrip(
        b"="
    )
