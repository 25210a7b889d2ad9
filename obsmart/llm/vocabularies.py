"""Helpers for loading and using `tokenizers` library files. Only the driver needs access to the file."""

from __future__ import annotations

import os
from collections.abc import Sequence
from functools import lru_cache
from itertools import batched
from pathlib import Path

import numpy as np
from tokenizers import Tokenizer

from obsmart.llm.arrays import lengths_to_offsets

# Sample text for checking that a tokenizer produces the same ids word by word as for the full text.
PROBE_TEXT = "It's  a\ttest:\n\n 12 naïve ΣΟΦΟΣ, 漢字 <|endoftext|> of the end. "
_WORD_BATCH_SIZE = 256

# A byte-level vocabulary maps printable bytes to themselves and the rest, in order, to code points starting at U+0100.
_PRINTABLE_BYTES = [
    byte for byte in range(256) if chr(byte).isprintable() and chr(byte) != " "
]
_NON_PRINTABLE_BYTES = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
_CHAR_TO_BYTE = {chr(byte): byte for byte in _PRINTABLE_BYTES} | {
    chr(256 + n): byte for n, byte in enumerate(_NON_PRINTABLE_BYTES)
}


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of `name` in `directory`, which defaults to the `TOKENIZER_DIR` environment variable."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def read_tokenizer_definition(path: str) -> str:
    return Path(path).read_text(encoding="utf-8")


@lru_cache(maxsize=2)
def load(definition: str) -> Tokenizer:
    """Build a tokenizer with truncation and padding disabled. The result is cached per process."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def encode_words(
    tokenizer: Tokenizer, words: Sequence[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Encode each word independently and return the flattened token ids and per-word offsets."""
    ids = [np.zeros(0, np.int32)]
    lengths = [np.zeros(0, np.int64)]
    for batch in batched(words, _WORD_BATCH_SIZE):
        encoding = tokenizer.encode(
            batch, is_pretokenized=True, add_special_tokens=False
        )
        ids.append(np.array(encoding.ids, np.int32))
        lengths.append(
            np.bincount(np.array(encoding.word_ids, np.int64), minlength=len(batch))
        )
    return np.concatenate(ids), lengths_to_offsets(np.concatenate(lengths))


def piece_bytes(piece: str) -> bytes:
    """Convert a byte-level vocabulary piece to raw bytes. Added tokens outside the byte alphabet are encoded as UTF-8."""
    return (
        bytes(map(_CHAR_TO_BYTE.get, piece))
        if _CHAR_TO_BYTE.keys() >= set(piece)
        else piece.encode()
    )


def matches_probe_encoding(tokenizer: Tokenizer, words: Sequence[str]) -> bool:
    """Check whether encoding `words`, a split of `PROBE_TEXT`, one at a time gives the same ids as the full text."""
    return (
        encode_words(tokenizer, words)[0].tolist()
        == tokenizer.encode(PROBE_TEXT, add_special_tokens=False).ids
    )
