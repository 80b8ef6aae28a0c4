"""Vectorised hashes of the words of many texts.

A word is a run of bytes other than white space (space, tab, line feed,
vertical tab, form feed, carriage return), with A-Z in lower case. Texts are
read straight from an Arrow column's UTF-8 buffer; no Python string is made.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are hashed in groups of about this many bytes; a longer text is a group of its own.
GROUP_BYTES = 1 << 20
#: A part of a batch has about this many bytes of text.
PART_BYTES = 1 << 22

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def _byte_codes() -> np.ndarray:
    """A random 64-bit code for each byte; upper case as lower case, white space as 0."""
    codes = np.random.Generator(np.random.PCG64(7)).integers(1, 1 << 64, 256, dtype=np.uint64, endpoint=False)
    codes[ord("A"):ord("Z") + 1] = codes[ord("a"):ord("z") + 1]
    codes[[0x20, *range(0x09, 0x0E)]] = 0
    return codes


_CODES = _byte_codes()
_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, modulo 2**64."""
    if size > GROUP_BYTES:
        return tuple(np.concatenate([np.ones(1, np.uint64), np.full(size - 1, base, np.uint64)]).cumprod(dtype=np.uint64)
                     for base in (_BASE, _INVERSE))
    if not _powers:
        _powers[0] = tuple(np.concatenate([np.ones(1, np.uint64), np.full(GROUP_BYTES - 1, base, np.uint64)])
                           .cumprod(dtype=np.uint64) for base in (_BASE, _INVERSE))
    return _powers[0]


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on every other."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def in_parts(batches: Iterator[pa.RecordBatch], text: str = "text") -> Iterator[pa.RecordBatch]:
    """The batches in parts of neighbouring rows, so that long texts don't need more memory; a longer text is a part of its own."""
    for batch in batches:
        ends = np.cumsum(pc.binary_length(batch[text]).fill_null(0).to_numpy(), dtype=np.int64)
        first = 0
        while first < len(ends):
            before = ends[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(ends, before + PART_BYTES, "right")))
            yield batch.slice(first, last - first)
            first = last


def text_groups(texts: pa.Array, size: int = GROUP_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Groups of neighbouring texts: index of the first, their bytes, and each text's offsets there.

    Null texts count as empty.
    """
    texts = texts.fill_null("") if texts.null_count else texts
    wide = pa.types.is_large_string(texts.type)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
        yield first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word, and where each text's words start among them (with the end)."""
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    codes = _CODES[data]
    solid = codes != 0
    begins = solid.copy()
    begins[1:] &= ~solid[:-1]
    inner = offsets[offsets < len(data)]
    begins[inner] = solid[inner]  # a text's first byte never continues the text before
    begins = np.flatnonzero(begins)
    if not len(begins):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    powers, inverses = _power_tables(len(data))
    hashes = np.add.reduceat(codes * powers[:len(data)], begins) * inverses[begins]
    return mix(hashes), np.searchsorted(begins, offsets)


def shingle_hashes(hashes: np.ndarray, starts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every run of ``size`` words and each text's start among them.

    A text with fewer words has one shingle of all its words; one without words has none.
    """
    n_words = np.diff(starts)
    counts = np.where(n_words >= size, n_words - size + 1, np.minimum(n_words, 1))
    out_starts = np.concatenate([[0], counts.cumsum()])
    first = np.repeat(starts[:-1] - out_starts[:-1], counts) + np.arange(out_starts[-1])
    short = np.repeat(np.where(n_words < size, n_words, size), counts)
    padded = np.concatenate([hashes, np.zeros(size, np.uint64)])
    total = np.zeros(len(first), np.uint64)
    for place in range(size):
        word = padded[first + place]
        total = total * np.uint64(_BASE) + np.where(place < short, word, np.uint64(0))
    return mix(total), out_starts
