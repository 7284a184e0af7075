"""The Zstandard seekable format: independent frames followed by a seek table of their sizes.

The table is stored in a skippable frame, so any Zstandard tool can still decompress the whole file.
"""

from __future__ import annotations

import struct
from itertools import accumulate
from typing import BinaryIO

import zstandard

SKIPPABLE_MAGIC = 0x184D2A5E
SEEKABLE_MAGIC = 0x8F92EAB1
CHECKSUM_FLAG = 0x80
# Magic number and size of the skippable frame.
TABLE_HEADER = struct.Struct("<II")
# Compressed and decompressed size of a frame, without and with a checksum.
ENTRY = struct.Struct("<II")
CHECKSUMMED_ENTRY = struct.Struct("<III")
# Number of frames, descriptor and magic number.
FOOTER = struct.Struct("<IBI")


class SeekableWriter:
    """Buffers whole records into frames of at least `frame_bytes` and writes them to a stream."""

    def __init__(self, stream: BinaryIO, frame_bytes: int, level: int):
        self._stream = stream
        self._frame_bytes = frame_bytes
        self._compressor = zstandard.ZstdCompressor(level, write_checksum=True)
        self._open_frame = bytearray()
        self._entries: list[bytes] = []

    def append(self, record: bytes) -> tuple[int, int]:
        """Append a record and return its frame index and its offset within that frame."""
        position = len(self._entries), len(self._open_frame)
        self._open_frame += record
        if len(self._open_frame) >= self._frame_bytes:
            self._end_frame()
        return position

    def finish(self) -> None:
        """Write the last frame and the seek table."""
        if self._open_frame:
            self._end_frame()
        table = b"".join(self._entries) + FOOTER.pack(
            len(self._entries), 0, SEEKABLE_MAGIC
        )
        self._stream.write(TABLE_HEADER.pack(SKIPPABLE_MAGIC, len(table)) + table)

    def _end_frame(self) -> None:
        compressed = self._compressor.compress(self._open_frame)
        self._stream.write(compressed)
        self._entries.append(ENTRY.pack(len(compressed), len(self._open_frame)))
        self._open_frame.clear()


class SeekableReader:
    """Provides random access to frames, reading only the seek table and the requested frames."""

    def __init__(self, file: BinaryIO):
        self._file = file
        footer_start = file.seek(0, 2) - FOOTER.size
        n_frames, descriptor, magic = FOOTER.unpack(
            self._read(footer_start, FOOTER.size)
        )
        if magic != SEEKABLE_MAGIC:
            raise ValueError("the file has no seek table; it may have been cut short")
        entry = CHECKSUMMED_ENTRY if descriptor & CHECKSUM_FLAG else ENTRY
        table = self._read(footer_start - n_frames * entry.size, n_frames * entry.size)
        self._starts = [0, *accumulate(sizes[0] for sizes in entry.iter_unpack(table))]

    def frame(self, index: int) -> bytes:
        """Return the decompressed content of one frame, verified against its checksum."""
        start, end = self._starts[index : index + 2]
        return zstandard.decompress(self._read(start, end - start))

    def _read(self, start: int, size: int) -> bytes:
        if start < 0:
            raise ValueError("the file is shorter than its seek table")
        self._file.seek(start)
        return self._file.read(size)
