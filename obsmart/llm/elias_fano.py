"""Elias-Fano encoding of sorted integers (Vigna, "Quasi-succinct indices", WSDM 2013).

For n values below u, the low log2(u / n) bits are stored verbatim. The high bits are stored in
unary: value i sets bit `high + i` of a bit vector. This takes at most 2 + log2(u / n) bits per value,
rounded up. The position of every 256th set bit is sampled to speed up select queries.

Layout, little-endian: count (u32), low-bit width (u32), the sampled positions and the length
of the bit vector (u32 each), the low bits, the bit vector.
"""

from __future__ import annotations

import numpy as np

_SAMPLE_INTERVAL = 256


def encode(values: np.ndarray) -> bytes:
    """Encode a non-empty, non-decreasing array of unsigned 64-bit integers."""
    values = np.asarray(values, np.uint64)
    if not len(values) or (values[1:] < values[:-1]).any():
        raise ValueError("expected one or more values in ascending order")
    width = max((int(values[-1]) // len(values)).bit_length() - 1, 0)
    low_bits = np.unpackbits(
        values.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"
    )[:, :width]
    set_positions = (values >> width).astype(np.int64) + np.arange(len(values))
    high_bits = np.zeros(set_positions[-1] + 1, bool)
    high_bits[set_positions] = True
    header = np.array(
        [len(values), width, *set_positions[::_SAMPLE_INTERVAL], len(high_bits)], "<u4"
    )
    return header.tobytes() + b"".join(
        np.packbits(bits, bitorder="little").tobytes() for bits in (low_bits, high_bits)
    )


class EliasFano:
    """Random-access reader for an encoded sequence that decodes only the requested values."""

    def __init__(self, encoded: bytes):
        self._count, self._width = np.frombuffer(encoded, "<u4", 2).tolist()
        self._samples = np.frombuffer(
            encoded, "<u4", -(-self._count // _SAMPLE_INTERVAL) + 1, 8
        )
        payload = np.frombuffer(encoded, np.uint8, offset=8 + self._samples.nbytes)
        self._low, self._high = np.split(payload, [-(-self._count * self._width // 8)])

    def __len__(self) -> int:
        return self._count

    def __getitem__(self, index: int) -> int:
        return int(self.select(index, index + 1)[0])

    def select(self, start: int, stop: int) -> np.ndarray:
        """Decode the values in the index range `[start, stop)`."""
        if not 0 <= start < stop <= self._count:
            raise IndexError(f"{start}:{stop} is not a part of {self._count} values")
        sample_index, offset = divmod(start, _SAMPLE_INTERVAL)
        first_bit = int(self._samples[sample_index])
        end_bit = int(self._samples[-(-stop // _SAMPLE_INTERVAL)])
        set_positions = (
            first_bit
            + np.flatnonzero(_unpack_bits(self._high, first_bit, end_bit))[
                offset : offset + stop - start
            ]
        )
        low_bits = _unpack_bits(
            self._low, start * self._width, stop * self._width
        ).reshape(stop - start, self._width)
        low_values = (
            low_bits.astype(np.uint64) << np.arange(self._width, dtype=np.uint64)
        ).sum(axis=1, dtype=np.uint64)
        return (set_positions - np.arange(start, stop)).astype(
            np.uint64
        ) << self._width | low_values


def _unpack_bits(packed: np.ndarray, start: int, stop: int) -> np.ndarray:
    return np.unpackbits(packed[start // 8 : -(-stop // 8)], bitorder="little")[
        start % 8 :
    ][: stop - start]
