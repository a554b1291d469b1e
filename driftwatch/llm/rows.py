"""Helpers shared by the corpus operators: whole input rows, batches of text, byte buffers."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Text handled at once inside a task; numpy temporaries are a small multiple of it.
SLICE_BYTES = 2 << 20


def packed(docs: DataFrame, **named: Column) -> DataFrame:
    """Keep each input row whole in the struct ``doc`` beside the columns an operator works on.

    Input columns can then have any name without clashing with the operator's own.
    """
    return docs.select(F.struct("*").alias("doc"), *[c.alias(n) for n, c in named.items()])


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text",
                size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches into slices of about ``size`` bytes of text (one row at least)."""
    for batch in batches:
        if not batch.num_rows:
            continue
        lengths = np.asarray(pc.fill_null(pc.binary_length(batch[column]), 0), dtype=np.int64)
        part = (np.cumsum(lengths) - lengths) // size
        cuts = np.flatnonzero(np.diff(part)) + 1
        for start, end in zip([0, *cuts.tolist()], [*cuts.tolist(), batch.num_rows]):
            yield batch.slice(start, end - start)


def byte_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All UTF-8 bytes of a text column, and the offsets of its rows in them (null: empty)."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


_BYTE_VALUES = np.random.default_rng(20260302).integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15 | 1
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power(kind: str, size: int) -> np.ndarray:
    """Powers of the base (or of its inverse modulo 2**64) up to ``size``, kept for later calls."""
    if len(_powers[kind]) <= size:
        base = _BASE if kind == "up" else pow(_BASE, -1, 1 << 64)
        steps = np.full(max(size + 1, SLICE_BYTES), base, np.uint64)
        steps[0] = 1
        _powers[kind] = np.multiply.accumulate(steps)
    return _powers[kind]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


def run_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of each byte run ``data[start:end]``; the same bytes hash alike everywhere."""
    terms = _BYTE_VALUES[data] * _power("up", len(data))[: len(data)]
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(terms, dtype=np.uint64)])
    return mix((sums[ends] - sums[starts]) * _power("down", len(data))[starts] + (ends - starts).astype(np.uint64))


class WordIndex:
    """Numbers distinct words by their hash, in the order in which they are first seen."""

    def __init__(self):
        self._hashes, self._places = np.zeros(0, np.uint64), np.zeros(0, np.int64)

    def __len__(self) -> int:
        return len(self._hashes)

    def places(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, list[str]]:
        """Number of each word ``data[start:end]``, and the texts of those that are new, by number."""
        hashes, first, word = np.unique(run_hashes(data, starts, ends), return_index=True, return_inverse=True)
        at = np.searchsorted(self._hashes, hashes)
        known = np.zeros(len(hashes), bool)
        inside = at < len(self._hashes)
        known[inside] = self._hashes[at[inside]] == hashes[inside]
        new = ~known
        raw = data.tobytes() if new.any() else b""
        texts = [raw[starts[i] : ends[i]].decode() for i in first[new]]
        numbers = np.arange(len(texts)) + len(self._hashes)
        self._hashes, self._places = np.insert(self._hashes, at[new], hashes[new]), np.insert(self._places, at[new], numbers)
        return self._places[np.searchsorted(self._hashes, hashes)][word], texts


def runs(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All positions of the runs ``start, start + 1, ...`` of the given lengths, one run after the other."""
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(lengths.sum())
