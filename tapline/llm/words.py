"""Words of whole texts as numpy arrays over Arrow string buffers.

A word is a run of bytes other than ASCII white space; A-Z count as a-z.
Words are found and hashed for a whole batch at once, so no Python object is
made per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = np.zeros(256, dtype=bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C15
_LETTER = np.random.default_rng(20260101).integers(0, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SPAN = 1 << 18
_powers: dict[int, np.ndarray] = {}


def _power(base: int, n: int) -> np.ndarray:
    """``base`` to the 0th, 1st, ... power modulo 2**64, at least ``n`` of them."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        steps = np.full(max(n, _SPAN + 1), base, dtype=np.uint64)
        steps[0] = 1
        have = _powers[base] = np.multiply.accumulate(steps)
    return have


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes, so that any of them can pick a bucket."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def slices(batches: Iterator[pa.RecordBatch], column: str, max_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``max_bytes`` of text, or one row where a text is longer."""
    for batch in batches:
        sizes = np.asarray(pc.binary_length(batch[column]).fill_null(0)).astype(np.int64)
        ends = np.cumsum(sizes)
        at = 0
        while at < len(sizes):
            done = ends[at] - sizes[at]
            to = max(at + 1, int(np.searchsorted(ends, done + max_bytes, side="right")))
            yield batch.slice(at, to - at)
            at = to


def text_bytes(texts: pa.Array, lower: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts (null: empty), A-Z as a-z if ``lower``, and where each text starts, with the end last."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, dtype=np.uint8)[at[0] : at[-1]] if data is not None and at[-1] > at[0] else np.zeros(0, np.uint8)
    return LOWER[raw] if lower else raw, at - at[0]


def word_spans(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and the first word of each text with the number of words last."""
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(at), np.int64)
    gap = np.ones(len(data) + 1, dtype=bool)
    gap[1:] = SPACE[data]
    word = ~gap[1:]
    cuts = at[:-1][at[:-1] < len(data)]
    before = gap[:-1].copy()
    before[cuts] = True
    after = np.append(gap[2:], True)
    after[cuts[cuts > 0] - 1] = True
    starts = np.flatnonzero(word & before)
    ends = np.flatnonzero(word & after) + 1
    return starts, ends, np.searchsorted(starts, at)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of bytes (spans in order, not overlapping)."""
    out = np.empty(len(starts), dtype=np.uint64)
    i = 0
    while i < len(starts):
        j = max(i + 1, int(np.searchsorted(starts, starts[i] + _SPAN)))
        lo, hi = starts[i], ends[j - 1]
        sums = np.zeros(hi - lo + 1, dtype=np.uint64)
        np.cumsum(_LETTER[data[lo:hi]] * _power(_BASE, hi - lo)[: hi - lo], out=sums[1:])
        s, e = starts[i:j] - lo, ends[i:j] - lo
        out[i:j] = (sums[e] - sums[s]) * _power(pow(_BASE, -1, 1 << 64), hi - lo)[s]
        i = j
    return mix(out)


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash per word of all texts, and the first word of each text with the number of words last.

    Different words share a hash with a probability of about 2**-60 a pair.
    """
    data, at = text_bytes(texts)
    starts, ends, first = word_spans(data, at)
    return hash_spans(data, starts, ends), first
