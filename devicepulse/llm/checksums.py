"""CRC-32 of many spans of a byte array at once, from tables of what each byte adds.

The checksum is linear: it is the exclusive or of one value for each byte, which depends only on the byte and on
its distance from the end of the span, and of one value for the span's length.
"""

from __future__ import annotations

import zlib

import numpy as np

#: Distances in the table. A longer span is cut into blocks of this many bytes, counted from its end.
BLOCK = 64
#: Blocks looked up at once, which bounds the memory whatever the spans' lengths.
AT_ONCE = 1 << 14

#: What a byte in the last place adds, and from it what it adds with more bytes behind it.
_LAST = np.array([zlib.crc32(bytes([b])) ^ zlib.crc32(b"\0") for b in range(256)], np.uint32)
_table = [_LAST]
for _ in range(BLOCK - 1):
    _table.append((_table[-1] >> np.uint32(8)) ^ _LAST[_table[-1] & np.uint32(0xFF)])
BY_DISTANCE = np.concatenate(_table)


def moved(values: np.ndarray, by: np.ndarray) -> np.ndarray:
    """Checksum parts after more bytes follow; ``by`` has a row of 256 values for each of their four bytes."""
    out = by[0][values & np.uint32(0xFF)]
    for k in (1, 2, 3):
        out = out ^ by[k][(values >> np.uint32(8 * k)) & np.uint32(0xFF)]
    return out


def block_shift() -> np.ndarray:
    """The table for ``moved`` by one block."""
    values = (np.arange(256, dtype=np.uint32)[None, :] << np.uint32(8) * np.arange(4, dtype=np.uint32)[:, None]).ravel()
    for _ in range(BLOCK):
        values = (values >> np.uint32(8)) ^ _LAST[values & np.uint32(0xFF)]
    return values.reshape(4, 256)


ONE_BLOCK = block_shift()


def of_blocks(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """What the bytes of each span add, for spans of 1 to BLOCK bytes."""
    out = np.empty(len(starts), np.uint32)
    for a in range(0, len(starts), AT_ONCE):
        s, e = starts[a : a + AT_ONCE], ends[a : a + AT_ONCE]
        size = e - s
        first = np.cumsum(size) - size
        back = np.repeat(first + size - 1, size) - np.arange(size.sum())
        byte = data[np.repeat(e - 1, size) - back]
        out[a : a + AT_ONCE] = np.bitwise_xor.reduceat(BY_DISTANCE[back * 256 + byte], first)
    return out


def length_values(lengths: np.ndarray) -> np.ndarray:
    """What the length alone adds: the checksum of as many zero bytes."""
    known, place = np.unique(lengths, return_inverse=True)
    value, at, out = 0, 0, np.empty(len(known), np.uint32)
    for i, n in enumerate(known.tolist()):
        while at < n:
            step = min(n - at, 1 << 20)
            value, at = zlib.crc32(bytes(step), value), at + step
        out[i] = value
    return out[place]


def crc32_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """CRC-32 of ``data[start:end]`` for each span; spans may overlap and have any length from 1."""
    if not len(starts):
        return np.zeros(0, np.uint32)
    lengths = ends - starts
    long = np.flatnonzero(lengths > BLOCK)
    out = of_blocks(data, np.maximum(starts, ends - BLOCK), ends)
    if len(long):
        # Blocks of the long spans from the last one back; then neighbours are folded until each has one.
        count = -(-lengths[long] // BLOCK)
        span = np.repeat(np.arange(len(long)), count)
        back = np.arange(len(span)) - np.repeat(np.cumsum(count) - count, count)
        end = ends[long][span] - back * BLOCK
        value, by = of_blocks(data, np.maximum(starts[long][span], end - BLOCK), end), ONE_BLOCK
        while len(value) > len(long):
            odd = np.flatnonzero(back % 2)
            value[odd - 1] ^= moved(value[odd], by)
            even = back % 2 == 0
            value, back = value[even], back[even] // 2
            by = np.stack([moved(row, by) for row in by])
        out[long] = value
    return out ^ length_values(lengths)
