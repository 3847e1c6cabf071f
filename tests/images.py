"""Small image files built by hand for the tests (no imaging library needed)."""

from __future__ import annotations

import struct
import zlib


def png(width: int, height: int, colour_type: int = 2, depth: int = 8) -> bytes:
    def chunk(kind: bytes, data: bytes) -> bytes:
        return struct.pack(">I", len(data)) + kind + data + struct.pack(
            ">I", zlib.crc32(kind + data) & 0xFFFFFFFF)
    ihdr = struct.pack(">IIBBBBB", width, height, depth, colour_type, 0, 0, 0)
    raw = b"".join(b"\x00" + b"\x00" * width * 3 for _ in range(height))
    return (b"\x89PNG\r\n\x1a\n" + chunk(b"IHDR", ihdr) + chunk(b"IDAT", zlib.compress(raw))
            + chunk(b"IEND", b""))


def jpeg(width: int, height: int, components: int = 3, marker: int = 0xC0,
         exif: bytes | None = None) -> bytes:
    out = b"\xff\xd8"
    out += b"\xff\xe0" + struct.pack(">H", 16) + b"JFIF\x00\x01\x01\x00\x00\x01\x00\x01\x00\x00"
    if exif is not None:
        out += b"\xff\xe1" + struct.pack(">H", len(exif) + 2) + exif
    out += b"\xff\xdb" + struct.pack(">H", 67) + b"\x00" + bytes(64)
    frame = struct.pack(">BHHB", 8, height, width, components) + bytes(3 * components)
    out += bytes([0xFF, marker]) + struct.pack(">H", len(frame) + 2) + frame
    out += b"\xff\xda" + struct.pack(">H", 8) + bytes(6) + b"\x00\x00\xff\xd9"
    return out
