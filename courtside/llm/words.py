"""Word hashes of whole Arrow text columns, computed on their UTF-8 bytes with numpy.

A *byte class* table gives each of the 256 byte values a class. Class 0 separates
words; a word is a longest run of bytes of one other class. Bytes from 0x80 up belong
to characters outside ASCII and are always word bytes here.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa

_CHUNK = 1 << 19
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BYTE_CODES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)

WHITE_SPACE = b" \t\n\v\f\r"


def byte_classes(separators: bytes, second: bytes = b"") -> np.ndarray:
    """Class 0 for ``separators``, 2 for ``second`` and 1 for every other byte."""
    classes = np.ones(256, np.uint8)
    classes[np.frombuffer(separators, np.uint8)] = 0
    classes[np.frombuffer(second, np.uint8)] = 2
    return classes


def lower_ascii() -> np.ndarray:
    """Byte table that maps A-Z to a-z and leaves the rest."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    return table


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xFF51AFD7ED558CCD)
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column and the offsets of its rows; null counts as empty."""
    texts = texts.fill_null("").cast(pa.large_string())
    if not len(texts):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    inverse = np.uint64(pow(int(_BASE), -1, 2**64))
    return tuple(
        np.concatenate([np.ones(1, np.uint64), np.multiply.accumulate(np.full(n, x, np.uint64))])
        for x in (_BASE, inverse)
    )


def word_spans(
    data: np.ndarray, offsets: np.ndarray, classes: np.ndarray, fold: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and 64-bit hash of every word, and each row's first word number.

    The last array has one entry more than there are rows. Bytes are taken through
    ``fold`` before hashing. Work goes by chunks that end between words, so memory
    stays small however long a text is.
    """
    row_start = np.zeros(len(data) + 1, bool)
    row_start[offsets] = True
    starts, ends, hashes = [], [], []
    low = 0
    while low < len(data):
        high = min(low + _CHUNK, len(data))
        while high < len(data) and not row_start[high] and classes[data[high]]:
            high += 1
        piece = data[low:high]
        kind = classes[piece]
        change = row_start[low:high].copy()
        change[0] = True
        change[1:] |= kind[1:] != kind[:-1]
        edge = np.flatnonzero(change)
        word = kind[edge] > 0
        start, end = edge[word], np.append(edge[1:], len(piece))[word]
        power, inverse = _powers(max(2 * _CHUNK, 1 << (high - low).bit_length()))
        codes = _BYTE_CODES if fold is None else _BYTE_CODES[fold]
        total = np.zeros(len(piece) + 1, np.uint64)
        np.cumsum(codes[piece] * power[: len(piece)], out=total[1:])
        hashes.append(mix((total[end] - total[start]) * inverse[start]))
        starts.append(start + low)
        ends.append(end + low)
        low = high
    if not starts:
        none = np.empty(0, np.int64)
        return none, none, np.empty(0, np.uint64), np.zeros(len(offsets), np.int64)
    start = np.concatenate(starts)
    return start, np.concatenate(ends), np.concatenate(hashes), np.searchsorted(start, offsets)


def slices_by_bytes(texts: pa.Array, limit: int = 8 << 20):
    """Consecutive slices of a text column of about ``limit`` bytes; a longer text stands alone."""
    lengths = np.diff(text_bytes(texts)[1])
    first, held = 0, 0
    for i, n in enumerate(lengths):
        if held and held + n > limit:
            yield texts.slice(first, i - first)
            first, held = i, 0
        held += n
    yield texts.slice(first)
