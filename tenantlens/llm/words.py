"""Words and word hashes of whole texts, an Arrow batch at a time.

A word is a maximal run of bytes other than space, tab, line feed, vertical
tab, form feed and carriage return.  Hashes ignore the case of A-Z only.
Everything works on the UTF-8 bytes of a batch with numpy, so that a task
holds a few megabytes of text at a time however long its partition is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SPACES = (0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D)
#: Texts are hashed in slices of about this many bytes; a longer text is a slice of its own.
SLICE_BYTES = 1 << 18

_IS_WORD = np.ones(256, dtype=bool)
_IS_WORD[list(SPACES)] = False
_LOWER = np.arange(256, dtype=np.uint64)
_LOWER[ord("A"):ord("Z") + 1] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit integers over the whole word (the splitmix64 finaliser)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_STEP = np.uint64(0x9E3779B97F4A7C55)


def _powers(n: int) -> np.ndarray:
    out = np.full(max(n, 1), _STEP, dtype=np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def text_slices(texts: pa.Array | pa.ChunkedArray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(index of the first text, bytes, offsets) of consecutive texts; a null text is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, side="right")) - 1)
        yield first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def byte_hashes(inside: np.ndarray) -> np.ndarray:
    """What each byte adds to the hash of its word; 0 for bytes that separate words."""
    return np.where(inside, mix(_LOWER + np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1), np.uint64(0))


_BYTE = byte_hashes(_IS_WORD)


def hash_words(data: np.ndarray, offsets: np.ndarray, table: np.ndarray = _BYTE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash of each word, position of its first byte, and each text's range in them."""
    inside = table[data] != 0
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = offsets[:-1][offsets[:-1] < offsets[1:]]
    begins[edges] = inside[edges]
    starts = np.flatnonzero(begins)
    bounds = np.searchsorted(starts, offsets)
    if not len(starts):
        return np.zeros(0, dtype=np.uint64), starts, bounds
    spans = np.diff(starts, append=len(data))
    place = np.arange(starts[0], len(data)) - np.repeat(starts, spans)
    values = table[data[starts[0]:]] * _powers(int(spans.max()))[place]
    return mix(np.add.reduceat(values, starts - starts[0])), starts, bounds


def word_hashes(texts: pa.Array | pa.ChunkedArray) -> Iterator[np.ndarray]:
    """The word hashes of each text, in order."""
    for _, data, offsets in text_slices(texts):
        hashes, _, bounds = hash_words(data, offsets)
        for a, b in zip(bounds[:-1], bounds[1:]):
            yield hashes[a:b]


def shingle_set(words: np.ndarray, length: int) -> np.ndarray:
    """Sorted distinct hashes of the runs of `length` words; a shorter text is one run."""
    if not len(words):
        return words
    span = min(length, len(words))
    runs = np.zeros(len(words) - span + 1, dtype=np.uint64)
    for i in range(span):
        runs = mix(runs + words[i:len(words) - span + 1 + i] + np.uint64(i + 1))
    return np.unique(runs)
