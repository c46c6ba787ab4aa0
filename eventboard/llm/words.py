"""Words, lines and their hashes, read straight from Arrow string buffers.

Texts of a batch lie end to end in one byte buffer.  The helpers here find
spans (words, lines) in that buffer with numpy and hash every span at once,
so no Python object is made per word.  All positions are byte positions in
the buffer.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
#: True for bytes of words that end at ASCII white space only.
NOT_SPACE = ~SPACE
#: True for bytes of words made of ASCII letters, digits and any non-ASCII character.
LETTERS = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])

_BLOCK_BYTES = 1 << 20
_HASH_BYTES = 1 << 17
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every input bit changes about half of the output."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_EXACT = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_LOWERED = _EXACT.copy()
_LOWERED[65:91] = _EXACT[97:123]


@functools.lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = np.full(n, _BASE, np.uint64), np.full(n, _INVERSE, np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


def text_blocks(batch: pa.RecordBatch, column: str = "text") -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Slices of a batch with about 1 MB of text (or one longer text), with their bytes and text offsets.

    A null text counts as empty.
    """
    texts = batch.column(batch.schema.get_field_index(column))
    if texts.null_count:
        texts = texts.fill_null("")
    if not len(texts):
        return
    wide = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, ends, data = texts.buffers()
    offsets = np.frombuffer(ends, wide)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    bytes_ = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        until = int(np.searchsorted(offsets, offsets[row] + _BLOCK_BYTES, "right")) - 1
        until = min(max(until, row + 1), len(texts))
        yield (batch.slice(row, until - row), bytes_[offsets[row]:offsets[until]],
               offsets[row:until + 1] - offsets[row])
        row = until


def word_spans(data: np.ndarray, offsets: np.ndarray, letters: np.ndarray = NOT_SPACE):
    """Start, end and text index of every word: a longest run of ``letters`` within one text."""
    inside = letters[data]
    before = np.zeros(len(data) + 1, bool)
    before[1:] = inside
    before[offsets] = False
    after = np.zeros(len(data) + 1, bool)
    after[:-1] = inside
    after[offsets] = False
    starts = np.flatnonzero(inside & ~before[:-1])
    ends = np.flatnonzero(inside & ~after[1:]) + 1
    return starts, ends, np.searchsorted(offsets, starts, "right") - 1


def line_spans(data: np.ndarray, offsets: np.ndarray):
    """Start, end and text index of every line, split at line feeds only."""
    feeds = np.flatnonzero(data == 10)
    starts = np.sort(np.concatenate([offsets[:-1], feeds + 1]))
    ends = np.sort(np.concatenate([feeds, offsets[1:]]))
    lines = np.diff(np.searchsorted(feeds, offsets)) + 1
    return starts, ends, np.repeat(np.arange(len(offsets) - 1), lines)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool = False) -> np.ndarray:
    """A 64-bit hash of each span's bytes; ``lower`` folds A-Z.  Spans come in order and do not overlap.

    Prefix sums of a polynomial hash give every span's hash as a difference,
    shifted back by the inverse power of its start.
    """
    table = _LOWERED if lower else _EXACT
    out = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        j = max(int(np.searchsorted(ends, starts[i] + _HASH_BYTES, "right")), i + 1)
        first, size = starts[i], int(ends[j - 1] - starts[i])
        up, down = _powers(max(_HASH_BYTES, 1 << size.bit_length()) + 1)
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum(table[data[first:first + size]] * up[:size], out=sums[1:])
        a, b = starts[i:j] - first, ends[i:j] - first
        out[i:j] = mix((sums[b] - sums[a]) * down[a] + (b - a).astype(np.uint64))
        i = j
    return out


def sequence_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """One hash for each run of ``n`` successive hashes (``len(hashes) - n + 1`` of them, or none)."""
    size = max(len(hashes) - n + 1, 0)
    out = np.zeros(size, np.uint64)
    for k in range(n):
        out *= np.uint64(_BASE)
        out += hashes[k:k + size]
    return mix(out)


def hash_of(text: str) -> int:
    """The hash that ``span_hashes`` gives a span of this text."""
    data = np.frombuffer(text.encode(), np.uint8)
    return int(span_hashes(data, np.array([0]), np.array([len(data)]))[0])
