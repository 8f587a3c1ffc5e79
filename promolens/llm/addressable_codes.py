"""Directly addressable codes (Brisaboa, Ladra and Navarro, 2013) for token ids.

Level 0 stores the least significant chunk of every id, level 1 the next chunk of the ids that need
one, and so on. Every level except the last has a continuation bitmap. An id's index in the next
level is the number of set bits before it, which a rank directory provides in constant time. Any id
can therefore be accessed in a few small reads, without decoding its neighbours.

Layout, little-endian: the number of levels (1 byte); per level its chunk width in bits (1 byte)
and its number of chunks (4 bytes); then per level the chunks, the bitmap and the directory.
"""

import struct
from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np

# Chunk widths in bits, least significant first; each is 4 or 8, and they sum to 32 to fit any id.
CHUNK_BITS = (8, 4, 4, 8, 8)

_BLOCK_BITS = 512
_LEVEL_HEADER = "<BI"
_RANK = np.dtype("<u4")


def pack_codes(ids: np.ndarray, chunk_bits: Sequence[int] = CHUNK_BITS) -> bytes:
    """Encode a sequence of unsigned 32-bit ids as directly addressable codes."""
    if not set(chunk_bits) <= {4, 8} or sum(chunk_bits) != 32:
        raise ValueError("Chunks must have 4 or 8 bits each, and 32 bits together.")
    headers, sections = [], []
    remaining = ids.astype(np.uint32)
    for bits in chunk_bits:
        headers.append(struct.pack(_LEVEL_HEADER, bits, len(remaining)))
        chunks = remaining.astype(np.uint8)
        if bits == 4:
            nibbles = np.pad(chunks & 15, (0, len(chunks) % 2))
            chunks = nibbles[::2] | nibbles[1::2] << 4
        sections.append(chunks)
        remaining >>= bits
        has_next = remaining != 0
        if not has_next.any():
            break
        bitmap = np.packbits(
            np.pad(has_next, (0, -len(remaining) % _BLOCK_BITS)), bitorder="little"
        )
        popcounts = (
            np.bitwise_count(bitmap.view(np.uint64))
            .reshape(-1, _BLOCK_BITS // 64)
            .sum(axis=1)
        )
        sections += [bitmap, (popcounts.cumsum() - popcounts).astype(_RANK)]
        remaining = remaining.compress(has_next)
    return b"".join([bytes([len(headers)]), *headers, *sections])


class _Level(NamedTuple):
    bits: int
    chunks_at: int
    bitmap_at: int
    directory_at: int


class CodeReader:
    """Random-access reader for encoded ids, backed by ``read(offset, size)``."""

    def __init__(self, read: Callable[[int, int], bytes]):
        self._read = read
        headers = read(1, read(0, 1)[0] * struct.calcsize(_LEVEL_HEADER))
        self._levels, offset = [], 1 + len(headers)
        for bits, num_chunks in struct.iter_unpack(_LEVEL_HEADER, headers):
            num_blocks = -(-num_chunks // _BLOCK_BITS)
            bitmap_offset = offset + (num_chunks * bits + 7) // 8
            directory_offset = bitmap_offset + num_blocks * _BLOCK_BITS // 8
            self._levels.append(_Level(bits, offset, bitmap_offset, directory_offset))
            offset = directory_offset + num_blocks * _RANK.itemsize

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Decode the ids in ``[start, stop)``; the cost depends only on the range length."""
        return self._assemble(0, start, stop)

    def _assemble(self, depth: int, start: int, stop: int) -> np.ndarray:
        level = self._levels[depth]
        values = self._fields(level.chunks_at, level.bits, start, stop).astype(
            np.uint32
        )
        if depth + 1 < len(self._levels):
            continuations = np.flatnonzero(
                self._fields(level.bitmap_at, 1, start, stop).view(bool)
            )
            if len(continuations):
                next_start = self._rank(level, start)
                high_bits = self._assemble(
                    depth + 1, next_start, next_start + len(continuations)
                )
                values[continuations] |= high_bits << level.bits
        return values

    def _rank(self, level: _Level, position: int) -> int:
        """Count the ids before ``position`` that continue into the next level."""
        block = position // _BLOCK_BITS
        entry = self._read(level.directory_at + block * _RANK.itemsize, _RANK.itemsize)
        prefix_bits = self._fields(level.bitmap_at, 1, block * _BLOCK_BITS, position)
        return int.from_bytes(entry, "little") + int(np.count_nonzero(prefix_bits))

    def _fields(self, offset: int, bits: int, start: int, stop: int) -> np.ndarray:
        """Unpack a range of the 1-, 4- or 8-bit fields stored at byte ``offset``."""
        first_byte, field_offset = divmod(start, 8 // bits)
        num_bytes = (stop * bits + 7) // 8 - first_byte
        fields = np.frombuffer(self._read(offset + first_byte, num_bytes), np.uint8)
        if bits == 1:
            fields = np.unpackbits(fields, bitorder="little")
        elif bits == 4:
            fields = np.column_stack([fields & 15, fields >> 4]).ravel()
        return fields[field_offset : field_offset + stop - start]
