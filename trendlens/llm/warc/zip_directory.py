"""Locate the members of a ZIP or ZIP64 file using a few small byte-range reads."""

import struct
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa

# Signatures and layouts from the ZIP specification. Unused fields are skipped as padding.
_END = b"PK\x05\x06", struct.Struct("<4x H 4x H I I H")
_ZIP64_LOCATOR = b"PK\x06\x07", struct.Struct("<8x Q 4x")
_ZIP64_END = b"PK\x06\x06", struct.Struct("<16x I 12x Q Q Q")
_ENTRY = b"PK\x01\x02", struct.Struct("<8x H H 8x I I H H H 8x I")
_LOCAL_HEADER = b"PK\x03\x04", struct.Struct("<26x H H")
_ZIP64_FIELD = 0x0001
_SEE_ZIP64 = 0xFFFFFFFF
_LONGEST_COMMENT = 0xFFFF
_ENCRYPTED, _UTF8_NAME = 0x0001, 0x0800
STORED, DEFLATED = 0, 8

_READ_BYTES = 1 << 16


class BadPackage(ValueError):
    """Raised when a package is unreadable or inconsistent with its central directory or index."""


class Member(NamedTuple):
    name: str
    method: int
    header_offset: int
    stored_size: int


def read_directory(file: pa.NativeFile) -> dict[str, Member]:
    """Read the central directory and return all members keyed by name."""
    num_entries, size, offset = _locate_directory(file)
    directory = file.read_at(size, offset)
    members, pos = {}, 0
    for _ in range(num_entries):
        flags, method, stored_size, uncompressed_size, *lengths, header_offset = (
            _unpack(_ENTRY, directory, pos)
        )
        name_pos = pos + _ENTRY[1].size
        extra_pos = name_pos + lengths[0]
        name = directory[name_pos:extra_pos].decode(
            "utf-8" if flags & _UTF8_NAME else "cp437"
        )
        if flags & _ENCRYPTED:
            raise BadPackage(f"{name} is encrypted")
        extra = directory[extra_pos : extra_pos + lengths[1]]
        _, stored_size, header_offset = _apply_zip64_extra(
            [uncompressed_size, stored_size, header_offset], extra
        )
        members[name] = Member(name, method, header_offset, stored_size)
        pos = name_pos + sum(lengths)
    return members


def data_offset(file: pa.NativeFile, member: Member) -> int:
    """Return the byte offset of a member's data.

    Reads the local header, whose length may differ from that of the central directory entry.
    """
    size = _LOCAL_HEADER[1].size
    lengths = _unpack(_LOCAL_HEADER, file.read_at(size, member.header_offset), 0)
    return member.header_offset + size + sum(lengths)


def read_member(file: pa.NativeFile, member: Member) -> Iterator[bytes]:
    """Yield the uncompressed content of a stored or deflated member in chunks."""
    if member.method not in (STORED, DEFLATED):
        raise BadPackage(
            f"{member.name} is compressed by the unknown method {member.method}"
        )
    decompress = (
        zlib.decompressobj(-zlib.MAX_WBITS).decompress if member.method else bytes
    )
    data_start = data_offset(file, member)
    for pos in range(0, member.stored_size, _READ_BYTES):
        yield decompress(
            file.read_at(min(_READ_BYTES, member.stored_size - pos), data_start + pos)
        )


def _locate_directory(file: pa.NativeFile) -> list[int]:
    """Return the central directory's entry count, size and offset."""
    signature, layout = _END
    length = min(file.size(), _ZIP64_LOCATOR[1].size + layout.size + _LONGEST_COMMENT)
    tail = file.read_at(length, file.size() - length)
    # The signature can also appear in the ZIP comment, so only accept an end-of-central-directory
    # record whose comment ends at EOF.
    pos = max(length - layout.size + 1, 0)
    while (pos := tail.rfind(signature, 0, pos + len(signature) - 1)) >= 0:
        disk_number, *directory_info, comment_length = _unpack(_END, tail, pos)
        if pos + layout.size + comment_length == length:
            break
    else:
        raise BadPackage(
            "there is no central directory; the file is cut off or no ZIP file"
        )
    locator_pos = pos - _ZIP64_LOCATOR[1].size
    if locator_pos >= 0 and tail.startswith(_ZIP64_LOCATOR[0], locator_pos):
        (offset,) = _unpack(_ZIP64_LOCATOR, tail, locator_pos)
        disk_number, *directory_info = _unpack(
            _ZIP64_END, file.read_at(_ZIP64_END[1].size, offset), 0
        )
    if disk_number:
        raise BadPackage("the package spans several files")
    return directory_info


def _apply_zip64_extra(values: list[int], extra: bytes) -> list[int]:
    """Replace 32-bit overflow sentinels with the 64-bit values from the ZIP64 extra field."""
    num_overflows, pos = values.count(_SEE_ZIP64), 0
    if not num_overflows:
        return values
    while pos + 4 <= len(extra):
        field_id, length = struct.unpack_from("<HH", extra, pos)
        if (
            field_id == _ZIP64_FIELD
            and 8 * num_overflows <= length <= len(extra) - pos - 4
        ):
            zip64_values = iter(
                struct.unpack_from(f"<{num_overflows}Q", extra, pos + 4)
            )
            return [
                next(zip64_values) if value == _SEE_ZIP64 else value for value in values
            ]
        pos += 4 + length
    raise BadPackage("an entry lacks its ZIP64 field")


def _unpack(record_spec: tuple[bytes, struct.Struct], data: bytes, pos: int) -> tuple:
    signature, layout = record_spec
    if not data.startswith(signature, pos) or pos + layout.size > len(data):
        raise BadPackage(
            f"a record with the signature {signature!r} is missing or cut off"
        )
    return layout.unpack_from(data, pos)
