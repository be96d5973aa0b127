"""Columns of texts as flat byte arrays, and their words, without a Python
object per word."""

from __future__ import annotations

import ctypes
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa

#: The characters that separate words: space and tab to carriage return.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32


def flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, one after another, and each text's bounds.
    A null text counts as empty."""
    column = column.fill_null("").cast(pa.large_string())
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    if data is None or len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def release() -> None:
    """Give freed memory back to the system. A worker lives on between tasks,
    and what it keeps counts against its executor."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # glibc only
    if trim:
        trim(0)


def slices(batches: Iterator[pa.RecordBatch], text: str = "text", limit: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``limit`` bytes of text, so that the
    arrays made from a batch stay small. A longer text gets its own batch."""
    for batch in batches:
        size = np.cumsum(np.diff(flat(batch.column(text))[1]))
        at = 0
        while at < batch.num_rows:
            done = size[at - 1] if at else 0
            end = max(at + 1, int(np.searchsorted(size, done + limit, "right")))
            yield batch.slice(at, end - at)
            release()
            at = end


def word_bounds(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and the number of words before each text
    (with the total at the end). A word never spans two texts."""
    solid = ~SPACE[data]
    first, last = solid.copy(), solid.copy()
    first[1:] &= ~solid[:-1]
    last[:-1] &= ~solid[1:]
    filled = bounds[1:] > bounds[:-1]
    head, tail = bounds[:-1][filled], bounds[1:][filled] - 1
    first[head], last[tail] = solid[head], solid[tail]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, bounds)


def word_codes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A number for every word, equal for equal words only, and the distinct
    words as bytes objects in the order of their numbers."""
    return piece_codes(data[~SPACE[data]], ends - starts)


def piece_codes(data: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Like ``word_codes``, for pieces that follow each other without gaps."""
    codes, distinct = piece_dictionary(data, lengths)
    return codes, distinct.to_numpy(zero_copy_only=False)


def piece_dictionary(data: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """Like ``piece_codes``, with the distinct pieces as an Arrow array."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    pieces = pa.Array.from_buffers(
        pa.large_binary(), len(lengths), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(data))]
    ).dictionary_encode()
    return pieces.indices.to_numpy().astype(np.int64), pieces.dictionary


def hashes(values: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each bytes object, the same in every process."""
    if len(values) == 0:
        return np.zeros(0, np.uint64)
    return pd.util.hash_array(values, categorize=False)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on all input bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def rolling(values: np.ndarray, width: int) -> np.ndarray:
    """One hash for every run of ``width`` consecutive 64-bit values."""
    count = max(0, len(values) - width + 1)
    out = np.zeros(count, np.uint64)
    for i in range(width):
        out *= np.uint64(0x9E3779B97F4A7C15)
        out += values[i : i + count]
    return mix(out)


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` consecutive values, by doubling."""
    out, done = values, 1
    while done < width:
        step = min(done, width - done)
        out = np.minimum(out[:-step], out[step:]) if len(out) > step else out[:0]
        done += step
    return out


def range_hashes(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each of the given ranges of bytes, none of them empty."""
    power = np.multiply.accumulate(np.full(lengths.max(initial=0), 0x9E3779B97F4A7C15, np.uint64))
    out = np.zeros(len(starts), np.uint64)
    edges = np.flatnonzero(np.diff(np.cumsum(lengths) >> 20, prepend=-1, append=-1))
    for part in map(slice, edges[:-1], edges[1:]):  # about a megabyte at a time
        size = lengths[part]
        values = data[ranges(starts[part], size)].astype(np.uint64) + np.uint64(1)
        out[part] = np.add.reduceat(values * power[ranges(np.zeros_like(size), size)], np.cumsum(size) - size)
    return mix(out).view(np.int64)


def settled_heads(settled: np.ndarray, begin: np.ndarray, run: np.ndarray) -> np.ndarray:
    """Which runs to keep so that settled ones that continue each other count
    as one run, which starts where the first of them does."""
    follows = np.zeros(len(run), bool)
    follows[1:] = settled[1:] & settled[:-1] & (begin[1:] == (begin + run)[:-1])
    return np.flatnonzero(~follows)


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All positions of the given ranges, one range after another."""
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(int(lengths.sum()))
