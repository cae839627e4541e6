"""Stream an uncompressed or multi-member gzip file, resuming after corrupt data."""

import zlib
from collections.abc import Iterator
from typing import BinaryIO

_MEMBER_START = b"\x1f\x8b\x08"
# Deflate's maximum compression ratio is about 1000:1, so a chunk decompresses to at most ~16 MB.
_CHUNK_BYTES = 16 << 10


class MemberReader:
    """Read a file as segments of valid content, each ending at corrupt data or EOF.

    Once a segment is consumed, ``damage`` describes the error that ended it, or is None.
    """

    def __init__(self, stream: BinaryIO, is_gzip: bool = False):
        self._stream = stream
        self._unread = stream.read(_CHUNK_BYTES)
        self._is_gzip = is_gzip or self._unread.startswith(_MEMBER_START)
        self.damage: str | None = None

    def stretches(self) -> Iterator[Iterator[bytes]]:
        """Yield a chunk iterator per segment. Each must be exhausted before requesting the next."""
        while self._unread:
            self.damage = None
            yield self._inflated() if self._is_gzip else self._chunks()

    def _chunks(self) -> Iterator[bytes]:
        while chunk := self._unread or self._stream.read(_CHUNK_BYTES):
            self._unread = b""
            yield chunk

    def _inflated(self) -> Iterator[bytes]:
        decompressor = None
        for chunk in self._chunks():
            is_new_member = decompressor is None
            decompressor = decompressor or zlib.decompressobj(wbits=31)
            try:
                decompressed = decompressor.decompress(chunk)
            except zlib.error:
                self.damage = "bad compression"
                self._skip_to_member(chunk[is_new_member:])
                return
            if decompressor.eof:
                self._unread, decompressor = decompressor.unused_data, None
            yield decompressed
        if decompressor:
            self.damage = "truncated"

    def _skip_to_member(self, buffer: bytes) -> None:
        while _MEMBER_START not in buffer and (
            chunk := self._stream.read(_CHUNK_BYTES)
        ):
            buffer = buffer[-len(_MEMBER_START) :] + chunk
        self._unread = b"".join(buffer.partition(_MEMBER_START)[1:])
