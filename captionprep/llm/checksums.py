"""CRC-32C, the checksum of record files, with NumPy."""

from __future__ import annotations

from functools import lru_cache

import numpy as np

_POLYNOMIAL = 0x82F63B78
_BLOCK = 2048


@lru_cache(maxsize=1)
def _table() -> np.ndarray:
    """What each byte adds to the checksum of a block, by its place in the block; flat."""
    last = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        last = last >> 1 ^ (last & 1) * np.uint32(_POLYNOMIAL)
    rows = [last]
    while len(rows) < _BLOCK:  # one more byte of zeros behind it
        rows.append(last[rows[-1] & 0xFF] ^ rows[-1] >> 8)
    return np.concatenate(rows[::-1])


_PLACES = np.arange(_BLOCK) * 256


def crc32c(data: bytes) -> int:
    """The checksum is linear: all bytes of a block are looked up at once and combined."""
    table, crc = _table(), 0xFFFFFFFF
    for at in range(0, len(data), _BLOCK):
        block = np.frombuffer(data, np.uint8, min(_BLOCK, len(data) - at), at).copy()
        n = min(4, len(block))  # the checksum so far goes into the first bytes
        block[:n] ^= np.frombuffer(crc.to_bytes(4, "little"), np.uint8, n)
        crc = int(np.bitwise_xor.reduce(table.take(_PLACES[_BLOCK - len(block) :] + block))) ^ crc >> 8 * n
    return crc ^ 0xFFFFFFFF
