"""Texts as byte arrays: words, hashes and shingles computed a batch at a time.

An Arrow string column already holds its texts as one UTF-8 buffer with
offsets.  The functions here work on that buffer directly, so a batch of
documents costs a few NumPy passes and no Python string per word.

Words are maximal runs of bytes other than space and ``\\t \\n \\v \\f \\r``.
Hashes have 64 bits and depend on content only, never on the batch or machine.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

SHINGLE_WORDS = 5

# Texts are handled in slices of about this many bytes, which keeps the working
# arrays (tens of bytes per byte of text) small; a longer text is its own slice.
SLICE_BYTES = 1 << 20

_rng = np.random.Generator(np.random.PCG64(20240611))
_BYTE_CODES = _rng.integers(0, 2 ** 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_FOLDED_CODES = _BYTE_CODES.copy()
_FOLDED_CODES[ord("A"):ord("Z") + 1] = _BYTE_CODES[ord("a"):ord("z") + 1]
_WORD_FACTORS = _rng.integers(0, 2 ** 63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2 ** 64)
SPACES = np.zeros(256, bool)
SPACES[[9, 10, 11, 12, 13, 32]] = True
_powers: dict[int, np.ndarray] = {}


def _powers_of(base: int, n: int) -> np.ndarray:
    """``base ** i`` modulo 2**64 for i below n, kept between calls."""
    known = _powers.get(base)
    if known is None or len(known) < n:
        known = np.full(max(n, SLICE_BYTES + 1), base, np.uint64)
        known[0] = 1
        np.multiply.accumulate(known, out=known)
        if n <= 16 * SLICE_BYTES:
            _powers[base] = known
    return known[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    h = h ^ (h >> np.uint64(31))
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(29)
    h *= np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(32)
    return h


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and the n + 1 offsets of its texts; nulls are empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)
    return data, offsets


def text_slices(column: pa.Array, limit: int = SLICE_BYTES
                ) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a column into runs of rows of about ``limit`` bytes: (first, end, bytes, offsets)."""
    data, offsets = text_buffer(column)
    first, rows = 0, len(offsets) - 1
    while first < rows:
        end = int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1
        end = min(max(end, first + 1), first + 60_000, rows)
        yield (first, end, data[offsets[first]:offsets[end]],
               offsets[first:end + 1] - offsets[first])
        first = end


def word_bounds(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray = SPACES
                ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and text number of each word, cut at bytes marked in ``separators``."""
    space = np.ones(len(data) + 2, bool)
    space[1:-1] = separators[data]
    change = space[1:] != space[:-1]
    # A word also ends where its text does.
    inner = offsets[1:-1]
    inner = inner[(inner > 0) & (inner < len(data))]
    cut = np.unique(inner[~space[inner] & ~space[inner + 1]])
    edges = np.flatnonzero(change)
    if len(cut):  # there one word ends and the next starts
        edges = np.sort(np.concatenate([edges, cut, cut]), kind="stable")
    starts, ends = edges[::2], edges[1::2]
    return starts, ends, np.searchsorted(offsets, starts, side="right") - 1


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray,
                fold_case: bool = False) -> np.ndarray:
    """Hash of each ``data[start:end]``, by differences of one running sum."""
    codes = (_FOLDED_CODES if fold_case else _BYTE_CODES)[data]
    codes *= _powers_of(_BASE, len(data))
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(codes, out=total[1:])
    return mix((total[ends] - total[starts]) * _powers_of(_INVERSE, len(data) + 1)[starts])


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of every ``length`` consecutive word hashes, from each position that has as many."""
    n = max(0, len(words) - length + 1)
    total = np.full(n, length, np.uint64)
    for k in range(length):
        total += words[k:k + n] * _WORD_FACTORS[k]
    return mix(total)


def word_runs(words: np.ndarray, text: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of ``length``-word runs inside one text, and the word number each starts at."""
    n = max(0, len(words) - length + 1)
    at = np.flatnonzero(text[:n] == text[length - 1:length - 1 + n])
    return run_hashes(words, length)[at], at


def shingle_sets(data: np.ndarray, offsets: np.ndarray, length: int = SHINGLE_WORDS
                 ) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text: hashes and text numbers, ordered by (text, hash).

    ASCII capitals count as small letters.  A text of fewer words than a shingle
    has one shingle, its whole word sequence; a text without words has none.
    """
    starts, ends, text = word_bounds(data, offsets)
    words = span_hashes(data, starts, ends, fold_case=True)
    hashes, at = word_runs(words, text, length)
    owner = text[at]
    counts = np.bincount(text, minlength=len(offsets) - 1)
    first = np.concatenate([[0], np.cumsum(counts)])
    for few in range(1, length):
        short = np.flatnonzero(counts == few)
        if len(short):
            total = np.full(len(short), few, np.uint64)
            for k in range(few):
                total += words[first[short] + k] * _WORD_FACTORS[k]
            hashes = np.concatenate([hashes, mix(total)])
            owner = np.concatenate([owner, short])
    return distinct_per_text(hashes, owner)


def distinct_per_text(hashes: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort (hash, text number) pairs by text, then hash, and drop repeats."""
    order = np.argsort(hashes)
    order = order[np.argsort(owner[order].astype(np.uint16), kind="stable")]
    hashes, owner = hashes[order], owner[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    return hashes[new], owner[new]


def map_batches(df: DataFrame, function: Callable[[pa.RecordBatch], Iterator[dict]],
                schema: str) -> DataFrame:
    """Apply ``function`` to every Arrow batch; it yields columns by name as arrays."""
    names = [part.split()[0] for part in schema.split(", ")]

    def run(batches):
        for batch in batches:
            for columns in function(batch):
                yield pa.RecordBatch.from_arrays(
                    [c if isinstance(c, pa.Array) else pa.array(c)
                     for c in (columns[n] for n in names)], names)

    return df.mapInArrow(run, schema)
