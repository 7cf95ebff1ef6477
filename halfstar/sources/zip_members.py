"""Task-level zip handling: validate an archive, locate a member, and decompress it into blocks."""

import io
import struct
import zipfile
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from typing import NamedTuple

# The end of central directory (EOCD) record and its comment fit within this many trailing bytes.
TAIL_BYTES = 2**16 + 128

_BLOCK_CHARS = 16 * 1024

# Only reads of the central directory ever exceed this size.
_LARGE_READ_BYTES = 1024 * 1024

# Struct formats that unpack only the required fields: the EOCD record's comment length, and the
# local file header's flags, compressed size, name length and extra field length.
_END_SIGNATURE = b"PK\x05\x06"
_END_RECORD = "<20xH"
_END_BYTES = 22
_MEMBER_SIGNATURE = b"PK\x03\x04"
_MEMBER_HEADER = "<6xH10xI4xHH"
_HEADER_BYTES = 30
_DIRECTORY_SIGNATURE = b"PK\x01\x02"
_MAX_HEADER_BYTES = _HEADER_BYTES + 2 * 2**16
_DATA_DESCRIPTOR_FLAG = 0x08


class Chunk(NamedTuple):
    """A contiguous byte range of an archive."""

    offset: int
    data: bytes

    @property
    def end(self) -> int:
        """The exclusive end offset."""
        return self.offset + len(self.data)


class Block(NamedTuple):
    """Complete lines starting at ``first_line_no``, a numbered piece of that line, or an error."""

    first_line_no: int | None = None
    piece_no: int | None = None
    text: str | None = None
    problem: str | None = None
    retracts: bool = False


class MissingBytesError(RuntimeError):
    """A requested byte range is unavailable. This does not imply that the archive is corrupt."""


class ChunkedFile(io.RawIOBase):
    """A file-like archive backed by in-memory ``held`` chunks and ordered ``incoming`` chunks.

    An incoming chunk is evicted once a read starts past it, so members of any size can be streamed.
    """

    def __init__(
        self, size: int, held: Iterable[Chunk], incoming: Iterable[Chunk] = ()
    ) -> None:
        self.size, self._position = size, 0
        self._held = sorted(held)
        self._coming = iter(incoming)
        self._recent: list[Chunk] = []

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        position = offset + (0, self._position, self.size)[whence]
        if position < 0:
            raise OSError("Offset before the start of the archive")
        self._position = position
        return position

    def read(self, size: int = -1) -> bytes:
        # A corrupt EOCD record can report a central directory size of several gigabytes.
        if (
            size > _LARGE_READ_BYTES
            and self.read_at(self._position, 4) != _DIRECTORY_SIGNATURE
        ):
            raise zipfile.BadZipFile("There is no directory where the end record says")
        data = self.read_at(self._position, self.size if size < 0 else size)
        self._position += len(data)
        return data

    def read_at(self, offset: int, size: int) -> bytes:
        """Read up to ``size`` bytes, or raise ``MissingBytesError`` with the missing range."""
        self._recent = [chunk for chunk in self._recent if chunk.end > offset]
        stop, parts = min(offset + size, self.size), []
        while offset < stop:
            chunk = self._chunk_at(offset)
            if chunk is None:
                raise MissingBytesError(offset, stop)
            parts.append(chunk.data[offset - chunk.offset : stop - chunk.offset])
            offset += len(parts[-1])
        return b"".join(parts)

    def _chunk_at(self, offset: int) -> Chunk | None:
        index = bisect_right(self._held, offset, key=lambda chunk: chunk.offset)
        for chunk in (*self._held[max(index - 1, 0) : index], *self._recent):
            if chunk.offset <= offset < chunk.end:
                return chunk
        try:
            chunk = next((chunk for chunk in self._coming if chunk.end > offset), None)
        except Exception as error:
            raise MissingBytesError(offset, self.size) from error
        if chunk is None or chunk.offset > offset:
            return None
        self._recent.append(chunk)
        return chunk


class ZipArchive:
    """The central directory of a zip file. An invalid or truncated archive has no members."""

    def __init__(self, content: ChunkedFile) -> None:
        self._content = content
        self._zip = _open_unless_truncated(content)
        entries = self._zip.infolist() if self._zip else []
        self._first_entries = {
            e.filename.rpartition("/")[2]: e for e in reversed(entries)
        }
        directory_offset = self._zip.start_dir if self._zip else 0
        self._start = min(
            (entry.header_offset for entry in entries), default=directory_offset
        )

    def ranges(self, member: str) -> list[tuple[int, int]]:
        """Return the half-open byte ranges that ``blocks`` needs besides the central directory."""
        byte_ranges = [(0, self._start + _HEADER_BYTES)] if self._start > 0 else []
        if entry := self._first_entries.get(member):
            length = _MAX_HEADER_BYTES + entry.compress_size
            byte_ranges.append((entry.header_offset, entry.header_offset + length))
        clipped = (
            (max(start, 0), min(stop, self._content.size))
            for start, stop in byte_ranges
        )
        return [(start, stop) for start, stop in clipped if start < stop]

    def blocks(self, member: str) -> Iterator[Block]:
        """Yield text blocks from the first member with this base name, or an error block.

        The member is decompressed in a single pass, so its checksum is only verified at the end.
        On a mismatch, the error block sets ``retracts`` to invalidate the blocks already yielded.
        """
        if self._zip is None or self._is_inside_member():
            yield Block(
                problem="unreadable_archive" if self._content.size else "empty_archive"
            )
            return
        if member not in self._first_entries:
            yield Block(problem="missing_member")
            return
        has_yielded = False
        try:
            member_file = self._zip.open(self._first_entries[member])
            with io.TextIOWrapper(
                member_file, encoding="utf-8", errors="replace"
            ) as stream:
                for block in _split_into_blocks(stream):
                    has_yielded = True
                    yield block
        except Exception as error:
            _reraise_unless_corrupt(error)
            yield Block(problem="damaged_member", retracts=has_yielded)

    def _is_inside_member(self) -> bool:
        """Return whether the detected zip is nested inside a truncated outer archive."""
        offset = 0
        while offset < self._start:
            header = self._content.read_at(offset, _HEADER_BYTES)
            if len(header) < _HEADER_BYTES or not header.startswith(_MEMBER_SIGNATURE):
                return False
            flags, *sizes = struct.unpack(_MEMBER_HEADER, header)
            if flags & _DATA_DESCRIPTOR_FLAG:
                return True
            offset += _HEADER_BYTES + sum(sizes)
        return offset > self._start > 0


def _open_unless_truncated(content: ChunkedFile) -> zipfile.ZipFile | None:
    """Open the zip, or return None if invalid. ``zipfile`` alone misses a truncated comment."""
    try:
        archive = zipfile.ZipFile(content)
    except Exception as error:
        _reraise_unless_corrupt(error)
        return None
    tail = content.read_at(max(content.size - TAIL_BYTES, 0), TAIL_BYTES)
    eocd_offset = tail.rfind(
        _END_SIGNATURE, 0, len(tail) - _END_BYTES + len(_END_SIGNATURE)
    )
    (comment_bytes,) = struct.unpack_from(_END_RECORD, tail, eocd_offset)
    return None if eocd_offset + _END_BYTES + comment_bytes > len(tail) else archive


def _reraise_unless_corrupt(error: Exception) -> None:
    """Fail the task on memory or missing-bytes errors. Corrupt data can raise almost any other."""
    if isinstance(error, MissingBytesError | MemoryError):
        raise error


def _split_into_blocks(stream: io.TextIOBase) -> Iterator[Block]:
    """Yield bounded-size blocks of complete lines, splitting oversized lines into pieces."""
    line_no, n_pieces, remainder = 1, 0, ""
    while text := stream.read(_BLOCK_CHARS):
        if n_pieces:
            piece, newline, text = text.partition("\n")
            yield Block(line_no, n_pieces, piece)
            line_no, n_pieces = (line_no + 1, 0) if newline else (line_no, n_pieces + 1)
        lines, newline, remainder = (remainder + text).rpartition("\n")
        if newline:
            yield Block(line_no, None, lines)
            line_no += lines.count("\n") + 1
        if len(remainder) >= _BLOCK_CHARS:
            yield Block(line_no, 0, remainder)
            n_pieces, remainder = 1, ""
    if remainder:
        yield Block(line_no, None, remainder)
