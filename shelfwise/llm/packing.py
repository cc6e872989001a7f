"""Packing documents into training sequences along a space-filling curve.

Each document becomes a vector of hashed token counts, projected to three
dimensions; its place on the Hilbert curve through that cube is one number, and
documents near each other on the curve have similar vocabularies.  Spark sorts
the tokenised documents by that number into ranges, and every range is cut into
sequences in order, so neighbours share sequences.

All sequences are full.  What remains at the end of a range is cut into
sequences whose lengths are powers of two, which need no padding either.
Documents are tokenised once and stored, as range sorting reads them twice.
Ties on the curve, such as thousands of equal documents, are broken by row, so
no range outgrows the others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm import text as tx
from shelfwise.llm.tokens import encoding, tokenizer_file
from shelfwise.session import stored

DIMENSIONS = 3
BITS = 16
BUCKETS = 1024


def directions(vocabulary: int) -> np.ndarray:
    """For each token id, the step its hashed count makes in the projected space."""
    hashed = tx.mix(np.arange(vocabulary, dtype=np.uint64) + np.uint64(1))
    sign = np.where(hashed >> np.uint64(63), 1.0, -1.0)
    space = np.random.default_rng(7).uniform(-1, 1, (BUCKETS, DIMENSIONS))
    return (space[hashed % np.uint64(BUCKETS)] * sign[:, None]).astype(np.float32)


def hilbert_key(points: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Position on the Hilbert curve of integer points (one row each, ``bits`` bits a coordinate).

    From the top bit down, the cube's orientation is undone (a coordinate is
    mirrored or swapped with the first), which turns the coordinates into the
    Gray code of the position.
    """
    x = [points[:, d].astype(np.int64) for d in range(points.shape[1])]
    for level in range(bits - 1, 0, -1):
        top, below = 1 << level, (1 << level) - 1
        for d in range(len(x)):
            mirrored = (x[d] & top) != 0
            swap = np.where(mirrored, 0, (x[0] ^ x[d]) & below)
            x[0] = np.where(mirrored, x[0] ^ below, x[0]) ^ swap
            if d:
                x[d] = x[d] ^ swap
    for d in range(1, len(x)):
        x[d] ^= x[d - 1]
    flip = np.zeros(len(points), np.int64)
    for level in range(bits - 1, 0, -1):
        flip ^= np.where(x[-1] & (1 << level), (1 << level) - 1, 0)
    key = np.zeros(len(points), np.int64)
    for level in range(bits - 1, -1, -1):
        for d in range(len(x)):
            key = key << 1 | ((x[d] ^ flip) >> level & 1)
    return key


def tokenized(docs: DataFrame, key: str, text: str, tokenizer: bytes, end_id: int) -> DataFrame:
    """``key``, place on the curve and token ids (little-endian, two or four bytes each) of every row."""
    wide = max(encoding(tokenizer).n_vocab, end_id + 1) > 1 << 16

    def measure(column: pa.Array) -> list:
        coder = encoding(tokenizer)
        ids = [coder.encode(t, allowed_special="all") + [end_id] for t in column.cast(pa.string()).to_pylist()]
        sizes = np.fromiter(map(len, ids), np.int64, len(ids))
        flat = np.fromiter((i for doc in ids for i in doc), "<u4" if wide else "<u2", sizes.sum())
        starts = np.concatenate([[0], np.cumsum(sizes)])
        steps = directions(max(coder.n_vocab, end_id + 1))
        place = np.stack([np.add.reduceat(steps[flat, d], starts[:-1], dtype=np.float64)
                          for d in range(DIMENSIONS)], 1) / sizes[:, None]
        cells = np.clip((place + 1) / 2 * (1 << BITS), 0, (1 << BITS) - 1)
        packed = pa.Array.from_buffers(pa.binary(), len(ids), [
            None, pa.py_buffer((starts * flat.itemsize).astype(np.int32)), pa.py_buffer(flat)])
        return [hilbert_key(cells), packed]

    return tx.map_text(docs.select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").alias("text")),
                       "text", "curve long, ids binary", measure)


class _Filler:
    """Cuts one stream of documents into full sequences."""

    def __init__(self, length: int, first_id: int):
        self.length, self.sequence = length, first_id
        self.open: list[tuple] = []  # pieces of the unfinished sequence
        self.filled = 0

    def add(self, key, ids: np.ndarray) -> Iterator[tuple]:
        at = 0
        while at < len(ids):
            size = min(self.length - self.filled, len(ids) - at)
            self.open.append((key, at, ids[at:at + size], len(ids)))
            self.filled += size
            at += size
            if self.filled == self.length:
                yield from self._close(self.length)

    def finish(self) -> Iterator[tuple]:
        while self.filled:
            yield from self._close(1 << (self.filled.bit_length() - 1))

    def _close(self, size: int) -> Iterator[tuple]:
        offset, rest = 0, []
        for key, start, ids, total in self.open:
            head = ids[:size - offset]
            if len(head):
                yield key, start, head, total, self.sequence, offset
                offset += len(head)
            if len(head) < len(ids):
                rest.append((key, start + len(head), ids[len(head):], total))
        self.open, self.filled = rest, self.filled - size
        self.sequence += 1


def pack_documents(docs: DataFrame, key: str, text: str = "text", length: int = 2048,
                   tokenizer: bytes | None = None, end_id: int = 1) -> DataFrame:
    """The pieces of every document and their places in sequences of at most ``length`` tokens.

    One row a piece: ``key``, ``start`` (the document's tokens before it),
    ``length``, ``tokens`` (ids as little-endian unsigned 32-bit integers),
    ``doc_tokens``, ``sequence_id`` and ``offset``.  Every document ends in
    ``end_id``, so a null or empty text has that one token.  Rows that share a
    key, or lack one, are packed as documents of their own.
    """
    tokenizer = tokenizer or tokenizer_file()
    kind = docs.schema[key].dataType.simpleString()
    held = stored(tokenized(docs, key, text, tokenizer, end_id)
                  .withColumn("row", F.monotonically_increasing_id()), "tokens", compression="zstd")
    width = "<u4" if max(encoding(tokenizer).n_vocab, end_id + 1) > 1 << 16 else "<u2"
    names = ["key", "start", "length", "tokens", "doc_tokens", "sequence_id", "offset"]

    def rows(pieces: list[tuple], key_type: pa.DataType) -> pa.RecordBatch:
        keys, starts, ids, totals, sequences, offsets = zip(*pieces)
        longs = lambda values: pa.array(values, pa.int64())
        return pa.RecordBatch.from_arrays(
            [pa.array(keys, key_type), longs(starts), longs([len(i) for i in ids]),
             pa.array([i.astype("<u4").tobytes() for i in ids], pa.binary()),
             longs(totals), longs(sequences), longs(offsets)], names)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filler, key_type = _Filler(length, TaskContext.get().partitionId() << 33), None
        for batch in batches:
            key_type = batch.schema.field(0).type
            for part in tx.slices(batch, "ids"):
                raw, offsets = tx.byte_view(part.column(1))
                pieces = [piece for k, a, b in zip(part.column(0).to_pylist(), offsets[:-1], offsets[1:])
                          for piece in filler.add(k, raw[a:b].view(width))]
                if pieces:
                    yield rows(pieces, key_type)
                # What stays open must not keep the whole batch in memory.
                filler.open = [(k, s, ids.copy(), t) for k, s, ids, t in filler.open]
        if last := list(filler.finish()):
            yield rows(last, key_type)

    packed = (held.repartitionByRange("curve", "row").sortWithinPartitions("curve", "row").select("key", "ids")
              .mapInArrow(pack, f"key {kind}, start long, length long, tokens binary, doc_tokens long, "
                                "sequence_id long, offset long"))
    return packed.withColumnRenamed("key", key)


def document_sequences(spark, root: str) -> DataFrame:
    """Every document's pieces in sequences of 2048 tokens."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    return pack_documents(docs, "doc_id").select(
        "doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
