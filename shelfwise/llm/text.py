"""Array helpers shared by the text operators.

Spark hands a task its rows as Arrow batches.  These helpers view the text
column of a batch as one byte array and find words, lines and 64-bit content
hashes for all of its rows at once, so no Python loop runs per word.  Words are
runs of bytes other than space, tab, line feed, vertical tab, form feed and
carriage return; in UTF-8 no other character contains those bytes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SLICE_BYTES = 4 << 20

_U = np.uint64
_RANDOM = np.random.default_rng(20240229)
_VALUE = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64) * _U(2) + _U(1)
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_VALUE_LOWER = _VALUE[_LOWER]
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def text_bytes(column: str = "text") -> Column:
    """The column's UTF-8 bytes, with null read as empty text."""
    return F.coalesce(F.col(column).cast("string").cast("binary"), F.lit(b""))


def map_text(docs: DataFrame, text: str, fields: str, measure: Callable[[pa.Array], list]) -> DataFrame:
    """``docs`` without its text column, with the columns ``fields`` that ``measure`` finds in the texts.

    ``measure`` gets the UTF-8 bytes of some rows' texts as one binary array and
    returns one array or list a field.  Columns travel under plain numbers, so a
    column of ``docs`` named like a field can't clash; the field takes its place.
    """
    new = [f.split()[0] for f in fields.split(", ")]
    others = [c for c in docs.columns if c != text and c not in new]
    sent = docs.select(*[F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(others)],
                       text_bytes(f"`{text}`").alias("body"))
    kinds = [f"c{i} {sent.schema[i].dataType.simpleString()}" for i in range(len(others))]
    names = [*(f"c{i}" for i in range(len(others))), *(f"m_{n}" for n in new)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "body", SLICE_BYTES // 2):
                found = measure(part.column(len(others)))
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[:-1], *(x if isinstance(x, pa.Array) else pa.array(x) for x in found)], names)

    done = sent.mapInArrow(run, ", ".join([*kinds, *(f"m_{f}" for f in fields.split(", "))]))
    return done.select(*[F.col(f"c{i}").alias(c) for i, c in enumerate(others)],
                       *[F.col(f"m_{n}").alias(n) for n in new])


def slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batch in runs of rows of about ``limit`` text bytes; a longer text is a run of its own."""
    if not batch.num_rows:
        return
    _, offsets = byte_view(batch.column(column))
    first = 0
    while first < batch.num_rows:
        last = int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1
        last = min(max(last, first + 1), batch.num_rows)
        yield batch.slice(first, last - first)
        first = last


def byte_view(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a binary column and the offsets of its rows, without copying the bytes."""
    wide = pa.types.is_large_binary(column.type) or pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    n = len(column)
    off = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset:column.offset + n + 1]
    off = off.astype(np.int64)
    raw = np.frombuffer(data, np.uint8)[off[0]:off[-1]] if data is not None else np.zeros(0, np.uint8)
    return raw, off - off[0]


def _power(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers[0]) < n:
        size = 1 << (n - 1).bit_length()
        for k, base in enumerate((_BASE, _BASE_INVERSE)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[k] = np.multiply.accumulate(steps)
    return _powers[0], _powers[1]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all bits."""
    h = (h ^ (h >> _U(32))) * _U(0xD6E8FEB86659FD93)
    h = (h ^ (h >> _U(29))) * _U(0xD6E8FEB86659FD93)
    return h ^ (h >> _U(32))


class SpanHash:
    """64-bit hashes of any byte ranges of one array, each in constant time."""

    def __init__(self, raw: np.ndarray, lower: bool = False):
        up, self._down = _power(len(raw) + 1)
        sums = np.empty(len(raw) + 1, np.uint64)
        sums[0] = 0
        np.cumsum((_VALUE_LOWER if lower else _VALUE)[raw] * up[:len(raw)], out=sums[1:])
        self._sums = sums

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self._sums[end] - self._sums[start]) * self._down[start])

    def windows(self, width: int) -> np.ndarray:
        """The hash of every window of ``width`` bytes."""
        n = max(len(self._sums) - width, 0)
        return mix((self._sums[width:] - self._sums[:n]) * self._down[:n])


@dataclass
class Words:
    raw: np.ndarray       # the bytes of all rows
    offsets: np.ndarray   # where each row starts, and the end
    start: np.ndarray     # byte range of each word
    end: np.ndarray
    row: np.ndarray       # row of each word
    hash: np.ndarray      # content hash of each word
    spans: SpanHash


def words(column: pa.Array, lower: bool = False) -> Words:
    """The words of every row of a binary column; ``lower`` folds A-Z in the hashes."""
    raw, offsets = byte_view(column)
    solid = ~_SPACE[raw]
    cut = np.zeros(len(raw) + 1, bool)
    cut[offsets] = True
    before = np.empty(len(raw), bool)
    before[:1] = False
    before[1:] = solid[:-1]
    start = np.flatnonzero(solid & (~before | cut[:-1]))
    after = np.empty(len(raw), bool)
    after[-1:] = False
    after[:-1] = solid[1:]
    end = np.flatnonzero(solid & (~after | cut[1:])) + 1
    row = np.searchsorted(offsets, start, "right") - 1
    spans = SpanHash(raw, lower)
    return Words(raw, offsets, start, end, row, spans(start, end), spans)


def per_row(row: np.ndarray, rows: int, weights: np.ndarray | None = None) -> np.ndarray:
    """Sums of integer ``weights`` (or counts) by row."""
    if weights is None:
        return np.bincount(row, minlength=rows).astype(np.int64)
    sums = np.concatenate([[0], np.cumsum(weights, dtype=np.int64)])
    edges = np.searchsorted(row, np.arange(rows + 1))
    return sums[edges[1:]] - sums[edges[:-1]]
