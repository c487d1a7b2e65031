"""Locate the members of a ZIP or ZIP64 file with a few range reads, following the ZIP specification (APPNOTE)."""

import struct
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa

from fairnight.errors import InputError

STORED, DEFLATED = 0, 8

# The signature of each record type, and the struct layout of the fields read from it.
_END = b"PK\x05\x06", struct.Struct("<4xH4xHIIH")
_ZIP64_LOCATOR = b"PK\x06\x07", struct.Struct("<8xQ4x")
_ZIP64_END = b"PK\x06\x06", struct.Struct("<16xI12xQQQ")
_ENTRY = b"PK\x01\x02", struct.Struct("<8xHH8xIIHHH8xI")
_LOCAL_HEADER = b"PK\x03\x04", struct.Struct("<26xHH")
_ZIP64_FIELD = 1
_OVERFLOWED = 0xFFFFFFFF
_MAX_COMMENT = 0xFFFF
_ENCRYPTED, _UTF8_NAME = 1 << 0, 1 << 11


class DamagedArchiveError(InputError):
    """Raised when an archive, its index or one of its records is malformed."""


class Member(NamedTuple):
    """A file in an archive, with its data offset (``start``) and compressed ``size`` in bytes."""

    name: str
    method: int
    start: int
    size: int
    original_size: int


def iter_members(file: pa.NativeFile) -> Iterator[Member]:
    """Yield the archive's members in central directory order."""
    count, size, start = _locate_directory(file)
    directory = read_range(file, start, size)
    offset = 0
    for _ in range(count):
        (
            flags,
            method,
            size,
            original_size,
            name_size,
            extra_size,
            comment_size,
            header_offset,
        ) = _unpack(_ENTRY, directory, offset)
        name_start = offset + _ENTRY[1].size
        extra_start = name_start + name_size
        name = directory[name_start:extra_start].decode(
            "utf-8" if flags & _UTF8_NAME else "cp437", "replace"
        )
        if flags & _ENCRYPTED:
            raise DamagedArchiveError(f"The member {name} is encrypted")
        original_size, size, header_offset = _apply_zip64_extra(
            (original_size, size, header_offset),
            directory[extra_start : extra_start + extra_size],
        )
        # The local header repeats the name, but its extra fields may differ from the central directory's.
        local_sizes = _unpack(
            _LOCAL_HEADER, read_range(file, header_offset, _LOCAL_HEADER[1].size)
        )
        yield Member(
            name,
            method,
            header_offset + _LOCAL_HEADER[1].size + sum(local_sizes),
            size,
            original_size,
        )
        offset = extra_start + extra_size + comment_size


def read_range(file: pa.NativeFile, start: int, size: int) -> bytes:
    """Read exactly ``size`` bytes at offset ``start``."""
    if start < 0 or size < 0 or start + size > file.size():
        raise DamagedArchiveError(f"The {size} bytes at {start} lie outside the file")
    return file.read_at(size, start)


def _unpack(
    record_format: tuple[bytes, struct.Struct], data: bytes, offset: int = 0
) -> tuple[int, ...]:
    signature, layout = record_format
    if not data.startswith(signature, offset) or offset + layout.size > len(data):
        raise DamagedArchiveError(
            f"A ZIP record with the signature {signature.hex()} is missing"
        )
    return layout.unpack_from(data, offset)


def _locate_directory(file: pa.NativeFile) -> tuple[int, int, int]:
    """Return the entry count, size and start offset of the central directory."""
    signature, layout = _END
    tail_size = min(file.size(), _ZIP64_LOCATOR[1].size + layout.size + _MAX_COMMENT)
    tail = read_range(file, file.size() - tail_size, tail_size)
    # The signature may also occur in the archive comment, so only accept a record whose comment ends at EOF.
    offset = tail.rfind(signature, 0, max(tail_size - layout.size + len(signature), 0))
    while (
        offset >= 0
        and offset + layout.size + _unpack(_END, tail, offset)[-1] != tail_size
    ):
        offset = tail.rfind(signature, 0, offset)
    if offset < 0:
        raise DamagedArchiveError("The file has no ZIP directory; it may be cut off")

    disk_number, count, size, start, _ = _unpack(_END, tail, offset)
    locator_offset = offset - _ZIP64_LOCATOR[1].size
    if locator_offset >= 0 and tail.startswith(_ZIP64_LOCATOR[0], locator_offset):
        (record_offset,) = _unpack(_ZIP64_LOCATOR, tail, locator_offset)
        disk_number, count, size, start = _unpack(
            _ZIP64_END, read_range(file, record_offset, _ZIP64_END[1].size)
        )
    if disk_number:
        raise DamagedArchiveError("The archive is split over several files")
    return count, size, start


def _apply_zip64_extra(values: tuple[int, ...], extra: bytes) -> list[int]:
    """Replace values that overflowed 32 bits, in order, with those from the ZIP64 extra field."""
    zip64_data, offset = b"", 0
    while offset + 4 <= len(extra):
        header_id, size = struct.unpack_from("<HH", extra, offset)
        if header_id == _ZIP64_FIELD:
            zip64_data = extra[offset + 4 : offset + 4 + size]
        offset += 4 + size
    overflow_count = values.count(_OVERFLOWED)
    if len(zip64_data) < 8 * overflow_count:
        raise DamagedArchiveError("A directory entry lacks its ZIP64 sizes")
    replacements = iter(struct.unpack_from(f"<{overflow_count}Q", zip64_data))
    return [next(replacements) if value == _OVERFLOWED else value for value in values]
