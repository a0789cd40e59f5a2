"""Words of many texts at once, as numpy arrays.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return, with A-Z lower-cased.  Every word gets a 64-bit hash
computed with array operations over a whole batch of texts, so no Python code
runs per word.  Equal words always have equal hashes; two different words
share one with a chance of about 1 in 2**64.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Texts are handled in groups of about this many bytes, which bounds memory; a longer text forms a group of its own.
GROUP_BYTES = 1 << 21
SPACES = b" \t\n\x0b\x0c\r"

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[list(SPACES)] = True
_BASE = 0x9E3779B97F4A7C15 | 1
_BYTE_VALUES = np.random.Generator(np.random.PCG64(20240229)).integers(1, 1 << 63, 256).astype(np.uint64)
_FIRST_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], dtype=np.uint64)
_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, size: int) -> np.ndarray:
    """``base ** i mod 2**64`` for i below ``size``, kept for the next batch."""
    known = _powers.get(base)
    if known is None or len(known) < size:
        steps = np.full(max(size, GROUP_BYTES + 1), base, dtype=np.uint64)
        steps[0] = 1
        known = _powers[base] = np.multiply.accumulate(steps)
    return known


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that all output bits depend on all input bits."""
    values = values ^ (values >> np.uint64(33))
    values = values * np.uint64(0xFF51AFD7ED558CCD)
    values ^= values >> np.uint64(33)
    values *= np.uint64(0xC4CEB9FE1A85EC53)
    values ^= values >> np.uint64(33)
    return values


def text_groups(texts: pa.Array, lower: bool = True) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Split a string column into groups: first row, bytes (A-Z lower-cased unless told otherwise), row offsets.

    A null text counts as empty.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + GROUP_BYTES, side="right")) - 1
        last = min(max(last, first + 1), len(texts))
        own = data[offsets[first]:offsets[last]]
        yield first, _LOWER[own] if lower else own, offsets[first:last + 1] - offsets[first]
        first = last


def spans_between(data: np.ndarray, offsets: np.ndarray, is_gap: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of bytes that ``is_gap`` (by byte value) doesn't mark; no run crosses a row's end."""
    gap = is_gap[data]
    # A run starts where a non-gap follows a gap or a row's start.
    starts = ~gap
    starts[1:] &= gap[:-1]
    row_starts = offsets[:-1][offsets[:-1] < offsets[1:]]
    starts[row_starts] = ~gap[row_starts]
    ends = ~gap
    ends[:-1] &= gap[1:]
    last = offsets[1:][offsets[:-1] < offsets[1:]] - 1
    ends[last] = ~gap[last]
    return np.flatnonzero(starts), np.flatnonzero(ends) + 1


def hash_sums(data: np.ndarray) -> np.ndarray:
    """Running sums from which ``span_hashes`` takes the hash of any span."""
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    values = _BYTE_VALUES[data]
    values *= _power_table(_BASE, len(data))[:len(data)]
    np.cumsum(values, out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the bytes of each span; equal bytes have equal hashes wherever they stand."""
    return mix((sums[ends] - sums[starts]) * _power_table(pow(_BASE, -1, 1 << 64), len(sums))[starts])


def hashes_of_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the bytes of each word (which is not empty).

    Every eight bytes are mixed with their place in the word before they are
    added up.  The sums behind ``span_hashes`` give long words of some regular
    patterns, such as the Thue-Morse sequence and its complement, one hash.
    """
    if not len(starts):
        return np.zeros(0, dtype=np.uint64)
    padded = np.zeros(len(data) + 8, dtype=np.uint8)
    padded[:len(data)] = data
    eights = np.ndarray(len(data), dtype="<u8", buffer=padded, strides=(1,))
    lengths = ends - starts
    parts = (lengths + 7) >> 3
    first = np.cumsum(parts) - parts
    part = np.arange(first[-1] + parts[-1]) - np.repeat(first, parts)
    used = np.minimum(np.repeat(lengths, parts) - 8 * part, 8)
    values = eights[np.repeat(starts, parts) + 8 * part] & _FIRST_BYTES[used]
    values = mix(values ^ mix(part.astype(np.uint64) + np.uint64(_BASE)))
    return mix(np.add.reduceat(values, first) + lengths.astype(np.uint64) * np.uint64(_BASE))


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and each row's position among them (n + 1 values)."""
    starts, ends = spans_between(data, offsets, _IS_SPACE)
    return hashes_of_words(data, starts, ends), np.searchsorted(starts, offsets)


def row_numbers(bounds: np.ndarray) -> np.ndarray:
    """For every item its row, given the rows' positions among the items."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def shingle_sets(hashes: np.ndarray, bounds: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each row, and the rows' bounds among them.

    A row with fewer words than a shingle has its whole word sequence as its
    only shingle; a row without words has none.
    """
    counts = np.diff(bounds)
    total = len(hashes)
    if not total:
        return hashes, np.zeros(len(counts) + 1, dtype=np.int64)
    padded = np.concatenate([hashes, np.zeros(words - 1, dtype=np.uint64)])
    row = row_numbers(bounds)
    left = bounds[1:][row] - np.arange(total)  # words from here to the row's end
    shingles = np.zeros(total, dtype=np.uint64)
    for k in range(words):
        part = padded[k:k + total] * np.uint64(pow(0xD6E8FEB86659FD93, k + 1, 1 << 64))
        shingles += np.where(left > k, part, np.uint64(0))
    keep = (left >= words) | ((left == counts[row]) & (counts[row] < words))
    # Short rows are set apart by their word count: their sequence is no part of a longer one.
    shingles = mix(shingles + np.minimum(left, words).astype(np.uint64))[keep]
    row = row[keep]
    order = np.lexsort((shingles, row))
    shingles, row = shingles[order], row[order]
    new = np.ones(len(shingles), dtype=bool)
    new[1:] = (shingles[1:] != shingles[:-1]) | (row[1:] != row[:-1])
    return shingles[new], np.searchsorted(row[new], np.arange(len(counts) + 1))
