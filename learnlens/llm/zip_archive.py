"""Read stored members of a ZIP file by byte ranges, without extracting it."""

from __future__ import annotations

import struct
from typing import BinaryIO, NamedTuple

END = b"PK\x05\x06"
END64_LOCATOR = b"PK\x06\x07"
END64 = b"PK\x06\x06"
ENTRY = b"PK\x01\x02"
LOCAL = b"PK\x03\x04"
IN_ZIP64 = 0xFFFFFFFF
LONGEST_COMMENT = 65_535


class Member(NamedTuple):
    method: int
    size: int
    header_offset: int


def directory_range(file: BinaryIO) -> tuple[int, int]:
    """(offset, size) of the central directory, from the ZIP64 record where there is one."""
    length = file.seek(0, 2)
    tail_start = max(0, length - LONGEST_COMMENT - 22 - 20)
    file.seek(tail_start)
    tail = file.read()
    end = tail.rfind(END)
    while end >= 0 and end + 22 + int.from_bytes(tail[end + 20:end + 22], "little") > len(tail):
        end = tail.rfind(END, 0, end)
    if end < 0:
        raise ValueError("no ZIP directory")
    size, offset = struct.unpack_from("<II", tail, end + 12)
    if end >= 20 and tail[end - 20:end - 16] == END64_LOCATOR:
        file.seek(struct.unpack_from("<Q", tail, end - 12)[0])
        record = file.read(56)
        if record[:4] != END64:
            raise ValueError("damaged ZIP64 directory")
        size, offset = struct.unpack_from("<QQ", record, 40)
    return offset, size


def read_directory(file: BinaryIO) -> dict[str, Member]:
    """Members by name."""
    offset, size = directory_range(file)
    file.seek(offset)
    data = file.read(size)
    members, at = {}, 0
    while data[at:at + 4] == ENTRY:
        method, = struct.unpack_from("<H", data, at + 10)
        packed, full, name_size, extra_size, comment_size = struct.unpack_from("<IIHHH", data, at + 20)
        header, = struct.unpack_from("<I", data, at + 42)
        name = data[at + 46:at + 46 + name_size].decode()
        extra_at, extra_end = at + 46 + name_size, at + 46 + name_size + extra_size
        while extra_at + 4 <= extra_end:
            kind, n = struct.unpack_from("<HH", data, extra_at)
            if kind == 1:  # ZIP64: only the fields that do not fit above, in this order
                wide = iter(struct.unpack_from(f"<{n // 8}Q", data, extra_at + 4))
                full = next(wide) if full == IN_ZIP64 else full
                packed = next(wide) if packed == IN_ZIP64 else packed
                header = next(wide) if header == IN_ZIP64 else header
            extra_at += 4 + n
        members[name] = Member(method, packed, header)
        at = extra_end + comment_size
    return members


class StoredMember:
    """Byte ranges of one uncompressed member."""

    def __init__(self, file: BinaryIO, member: Member):
        if member.method != 0:
            raise ValueError("only stored members can be read by range")
        file.seek(member.header_offset)
        header = file.read(30)
        if header[:4] != LOCAL:
            raise ValueError("damaged ZIP member")
        name_size, extra_size = struct.unpack_from("<HH", header, 26)
        self.file, self.size = file, member.size
        self.start = member.header_offset + 30 + name_size + extra_size

    def read(self, offset: int = 0, length: int | None = None) -> bytes:
        self.file.seek(self.start + offset)
        return self.file.read(self.size - offset if length is None else length)
