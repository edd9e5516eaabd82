"""Words and hashes of whole Arrow text columns, computed with numpy.

A word is a run of characters other than ASCII white space (space, tab, line
feed, vertical tab, form feed, carriage return). A null text has no words.
Hashes are 64-bit, the same in every process, and ignore the case of A-Z.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_MIX = np.uint64(0x9E3779B97F4A7C15)
_SHIFT = np.uint64(32)


@dataclass
class Words:
    """Words of a text column in order: byte spans, owning row and hash; ``rows`` is the number of texts."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    row: np.ndarray
    hash: np.ndarray
    rows: int

    def per_row(self) -> np.ndarray:
        return np.bincount(self.row, minlength=self.rows)


def mix(seed: np.ndarray, value: np.ndarray) -> np.ndarray:
    """Combine two arrays of 64-bit hashes into one; the order of the arguments matters."""
    h = (seed ^ value) * _MIX
    h ^= h >> _SHIFT
    h *= _MIX
    return h ^ (h >> _SHIFT)


def text_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts end to end, and the offsets where each begins and the last ends."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if isinstance(texts, pa.ChunkedArray):
        texts = pa.concat_arrays(texts.chunks) if texts.num_chunks else pa.array([], pa.string())
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8)[at[0]:at[-1]] if data is not None else np.zeros(0, np.uint8)
    return raw, at - at[0]


def split_words(texts: pa.Array | pa.ChunkedArray) -> Words:
    """All words of a text column."""
    data, at = text_bytes(texts)
    rows = len(at) - 1
    lower = data + ((data >= 65) & (data <= 90)).astype(np.uint8) * np.uint8(32)
    solid = ~((data == 32) | ((data >= 9) & (data <= 13)))
    begins, ends = solid.copy(), solid.copy()
    begins[1:] &= ~solid[:-1]
    ends[:-1] &= ~solid[1:]
    edge = np.unique(at[:-1])
    edge = edge[edge < len(data)]
    begins[edge] = solid[edge]
    edge = edge[edge > 0] - 1
    ends[edge] = solid[edge]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    row = np.searchsorted(at, start, side="right") - 1
    return Words(data, start, end, row, span_hashes(lower, start, end), rows)


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash each span eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eights = np.ndarray((len(data) + 1,), "<u8", padded, strides=(1,))
    length = end - start
    out = length.astype(np.uint64)
    live = np.arange(len(start))
    done = 0
    while len(live):
        left = length[live] - done
        value = eights[start[live] + done]
        short = np.minimum(left, 8).astype(np.uint64) * np.uint64(8)
        value = value & (np.uint64(0xFFFFFFFFFFFFFFFF) >> (np.uint64(64) - short))
        out[live] = mix(out[live], value)
        done += 8
        live = live[left > 8]
    return out


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashes of ``size`` consecutive words per row, sorted by row and hash: (rows, hashes).

    A row with fewer words than ``size`` has one shingle, its whole word
    sequence; a row without words has none.
    """
    count = words.per_row()
    first = np.concatenate([[0], np.cumsum(count)])[:-1]
    hashes, rows = [], []
    if len(words.row) >= size:
        n = len(words.row) - size + 1
        whole = words.row[:n] == words.row[size - 1:]
        h = np.full(n, size, np.uint64)
        for k in range(size):
            h = mix(h, words.hash[k:k + n])
        hashes.append(h[whole])
        rows.append(words.row[:n][whole])
    for length in range(1, size):
        few = np.flatnonzero(count == length)
        h = np.full(len(few), length, np.uint64)
        for k in range(length):
            h = mix(h, words.hash[first[few] + k])
        hashes.append(h)
        rows.append(few)
    h, r = np.concatenate(hashes), np.concatenate(rows).astype(np.int64)
    order = np.lexsort((h, r))
    h, r = h[order], r[order]
    new = np.ones(len(h), bool)
    new[1:] = (h[1:] != h[:-1]) | (r[1:] != r[:-1])
    return r[new], h[new]
