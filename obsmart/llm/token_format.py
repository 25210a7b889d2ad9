"""Binary file format for the token IDs consumed by a training job.

    token IDs    concatenated token IDs of all documents, as uint16 or uint32
    boundaries   Elias-Fano encoded start offset of each document, plus the end offset of the last one
    doc IDs      Elias-Fano encoded document IDs, relative to the first document's ID
    footer       token count, byte length of each Elias-Fano section, first doc ID, bytes per token, magic

All values are little-endian. Token IDs start at byte 0, so the file can be memory-mapped as an array.
"""

from __future__ import annotations

import struct
from bisect import bisect_left

import numpy as np
import pyarrow as pa

from obsmart.llm import elias_fano
from obsmart.llm.arrays import lengths_to_offsets

_MAGIC = b"TOKEF01"
_FOOTER = struct.Struct("<QQQqB7s")


def token_id_dtype(max_token_id: int) -> np.dtype:
    return np.dtype("<u2" if max_token_id < 1 << 16 else "<u4")


def serialize_index(
    doc_ids: np.ndarray, lengths: np.ndarray, token_dtype: np.dtype
) -> bytes:
    """Serialize the index and footer that follow the token IDs, given ascending `doc_ids` and their token counts."""
    offsets = lengths_to_offsets(lengths)
    sections = [
        elias_fano.encode(offsets),
        elias_fano.encode((doc_ids - doc_ids[:1]).view(np.uint64)),
    ]
    return b"".join(sections) + _FOOTER.pack(
        offsets[-1], *map(len, sections), doc_ids[0], token_dtype.itemsize, _MAGIC
    )


class TokenFileReader:
    """Reads documents from an open token file by position or ID. Only the index is held in memory."""

    def __init__(self, source: pa.NativeFile):
        footer = source.read_at(_FOOTER.size, max(source.size() - _FOOTER.size, 0))
        if len(footer) < _FOOTER.size or not footer.endswith(_MAGIC):
            raise ValueError("not a complete token file")
        (
            self.tokens,
            boundary_bytes,
            doc_id_bytes,
            self._first_doc_id,
            bytes_per_token,
            _,
        ) = _FOOTER.unpack(footer)
        index = source.read_at(
            boundary_bytes + doc_id_bytes, self.tokens * bytes_per_token
        )
        self.boundaries = elias_fano.EliasFano(index[:boundary_bytes])
        self._doc_ids = elias_fano.EliasFano(index[boundary_bytes:])
        self._source = source
        self._ids_as = np.dtype(f"<u{bytes_per_token}")

    def __len__(self) -> int:
        return len(self._doc_ids)

    def read(self, start: int, stop: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the document IDs, token offsets and token IDs for the documents at positions [start, stop)."""
        offsets = self.boundaries.select(start, stop + 1).view(np.int64)
        bytes_per_token = self._ids_as.itemsize
        token_bytes = self._source.read_at(
            (offsets[-1] - offsets[0]) * bytes_per_token, offsets[0] * bytes_per_token
        )
        doc_ids = self._doc_ids.select(start, stop).view(np.int64) + self._first_doc_id
        return doc_ids, offsets, np.frombuffer(token_bytes, self._ids_as)

    def find(self, doc_id: int) -> np.ndarray | None:
        """Return the token IDs of the first document with `doc_id`, or None if it is not in the file."""
        position = bisect_left(self._doc_ids, doc_id - self._first_doc_id)
        if (
            position == len(self)
            or self._doc_ids[position] != doc_id - self._first_doc_id
        ):
            return None
        return self.read(position, position + 1)[2]
