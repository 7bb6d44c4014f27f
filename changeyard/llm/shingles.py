"""Word shingles of whole texts as 64-bit hashes, computed with numpy on Arrow buffers.

Words are runs of characters other than ASCII white space, with A-Z lower-cased.
A text's set holds the hashes of its distinct runs of ``size`` words; a text
with fewer words has one shingle, the whole sequence; a text without words has
none.  Hashes are 64 bits wide, so two different shingles of one pair of texts
are taken for one with a chance below 1e-10 even at 20,000 words each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

WORDS = 5

# Texts are hashed in runs of about this many bytes, to bound working memory.
RUN_BYTES = 1 << 20

_random = np.random.default_rng(20240501)
_BYTE = _random.integers(1, 2**63, 256, dtype=np.uint64)
_BYTE[ord("A"):ord("Z") + 1] = _BYTE[ord("a"):ord("z") + 1]
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_BYTE[_SPACE] = 0
_BASE = np.uint64(0x9E3779B97F4A7C15)
_STEP = np.uint64(0xD6E8FEB86659FD93)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that all output bits depend on all input bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: np.uint64, count: int) -> np.ndarray:
    return np.multiply.accumulate(np.concatenate([np.ones(1, np.uint64), np.full(count - 1, base)]))


def _words(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word in ``data`` and the number of words of each text."""
    word = ~_SPACE[data]
    begins = word.copy()
    begins[1:] &= ~word[:-1]
    inner = starts[:-1][starts[:-1] < len(data)]
    begins[inner] = word[inner]
    at = np.flatnonzero(begins)
    counts = np.diff(np.searchsorted(at, starts))
    if not len(at):
        return np.zeros(0, np.uint64), counts
    lengths = np.diff(np.append(at, len(data)))
    offset = np.arange(at[0], len(data)) - np.repeat(at, lengths)
    values = _BYTE[data[at[0]:]] * _powers(_BASE, int(lengths.max()))[offset]
    return mix(np.add.reduceat(values, at - at[0])), counts


def _shingles(words: np.ndarray, counts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of ``size`` words within a text, and their number per text."""
    ends = np.cumsum(counts)
    begins = ends - counts
    factors = _powers(_STEP, size)
    long_texts = np.where(counts >= size, counts - size + 1, 0)
    total = max(0, len(words) - size + 1)
    rolled = np.zeros(total, np.uint64)
    for i in range(size):
        rolled += words[i:i + total] * factors[i]
    at = np.arange(int(long_texts.sum())) - np.repeat(np.cumsum(long_texts) - long_texts - begins, long_texts)
    out = np.zeros(int(long_texts.sum()) + int(((counts > 0) & (counts < size)).sum()), np.uint64)
    per_text = np.where(counts >= size, long_texts, (counts > 0).astype(long_texts.dtype))
    first = np.cumsum(per_text) - per_text
    is_short = np.zeros(len(out), dtype=bool)
    short = np.flatnonzero((counts > 0) & (counts < size))
    is_short[first[short]] = True
    out[~is_short] = rolled[at]
    whole = counts[short].astype(np.uint64) * _BASE
    for i in range(size - 1):
        has = counts[short] > i
        whole[has] += words[begins[short[has]] + i] * factors[i]
    out[is_short] = whole
    return mix(out), per_text


def text_runs(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a string column into runs (first row, end row, bytes, text starts in them)."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)[texts.offset:texts.offset + len(texts) + 1]
    offsets = offsets.astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + RUN_BYTES, side="right")) - 1)
        end = min(end, len(texts))
        yield row, end, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


def shingle_runs(texts: pa.Array, size: int = WORDS) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """All shingles in text order: (first row, hashes, hashes per row)."""
    for row, _, data, starts in text_runs(texts):
        yield row, *_shingles(*_words(data, starts), size)


def shingle_sets(texts: pa.Array, size: int = WORDS) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Distinct shingles of each text, sorted: (first row, hashes, hashes per row)."""
    for row, hashes, counts in shingle_runs(texts, size):
        ends = np.cumsum(counts)
        keep = np.ones(len(hashes), dtype=bool)
        for start, end in zip((ends - counts).tolist(), ends.tolist()):
            hashes[start:end].sort()
        keep[1:] = hashes[1:] != hashes[:-1]
        keep[(ends - counts)[counts > 0]] = True
        kept = np.concatenate([[0], np.cumsum(keep)])
        yield row, hashes[keep], kept[ends] - kept[ends - counts]
