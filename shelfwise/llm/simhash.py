"""Near-duplicate groups by SimHash fingerprints, with pigeonring filtering.

A text's fingerprint holds, for each of 64 bits, the majority of that bit over
the hashes of its word shingles; similar texts differ in few bits.  Two
fingerprints link when they differ in at most ``max_bits`` bits.

The pigeonring principle finds the links without comparing all pairs.  Lay a
fingerprint's bits out as a ring of ``max_bits + 1`` segments.  If two
fingerprints differ in at most ``max_bits`` bits in all, then from some segment
on, every chain of the next k segments differs in at most
``k * max_bits / (max_bits + 1)`` bits: the first segment not at all, the
first two in one bit at most, and so on.  Each fingerprint is therefore filed
under the first segment's value together with the second one's, as it is and
with each of its bits flipped, for each place on the ring.  Fingerprints that
meet in a file are kept as candidates if the whole chain holds, and linked
after the full bit count.

Equal fingerprints are one entry from the start, however many texts share
them.  A file emits a spanning forest of its links, never all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm import text as tx
from shelfwise.operators.components import connected_components
from shelfwise.session import stored

WORD_SEED = 42
LOTS = 32
SMALL_FILE = 16


def fingerprint(text: bytes, shingle: int) -> int:
    """The 64-bit SimHash of a text's word shingles; zero without words."""
    found = text.lower().split()
    if not found:
        return 0
    joined, digest = b" ".join(found), xxhash.xxh64_intdigest
    ends = np.cumsum(np.fromiter(map(len, found), np.int64, len(found)) + 1)
    starts = np.concatenate([[0], ends[:-1]])
    reach = min(shingle, len(found)) - 1
    hashes = [digest(joined[a:b], WORD_SEED)
              for a, b in zip(starts[:len(found) - reach].tolist(), (ends[reach:] - 1).tolist())]
    ones = np.zeros(64, np.int64)
    for first in range(0, len(hashes), 1 << 16):
        part = np.array(hashes[first:first + (1 << 16)], ">u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big", signed=True)


def _segments(max_bits: int) -> list[tuple[int, int]]:
    """(shift, width) of the ring's segments."""
    edges = [64 * k // (max_bits + 1) for k in range(max_bits + 2)]
    return [(a, b - a) for a, b in zip(edges, edges[1:])]


def _values(prints: np.ndarray, max_bits: int) -> np.ndarray:
    """The segments of each fingerprint, one row a segment."""
    bits = prints.view(np.uint64)
    return np.stack([(bits >> np.uint64(s)) & np.uint64((1 << w) - 1) for s, w in _segments(max_bits)])


def _files(prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """(key, fingerprint) of every file that each fingerprint enters."""
    segments, values = _segments(max_bits), _values(prints, max_bits)
    keys = []
    for i, value in enumerate(values):
        j = (i + 1) % len(values)
        for flip in [0, *(1 << b for b in range(segments[j][1]))] if len(values) > 1 else [0]:
            keys.append(np.uint64(i) << np.uint64(56)
                        ^ value << np.uint64(segments[j][1]) ^ values[j] ^ np.uint64(flip))
    return np.concatenate(keys).view(np.int64), np.tile(prints, len(keys))


def _chained(one: int, others: np.ndarray, max_bits: int) -> np.ndarray:
    """Which fingerprints have, from some segment on, only chains within their proportional budgets."""
    apart = np.bitwise_count(_values(others ^ np.int64(one), max_bits)).astype(np.int64)
    m = len(apart)
    found = np.zeros(len(others), bool)
    for i in range(m):
        sums = np.cumsum(np.roll(apart, -i, axis=0), axis=0)
        found |= (sums * m <= max_bits * np.arange(1, m + 1)[:, None]).all(0)
    return found


def _forest(members: np.ndarray, max_bits: int) -> Iterator[tuple[int, np.ndarray]]:
    """Links that connect the members of one file just as all their links would."""
    left = members
    while len(left) > 1:
        queue, left = [int(left[0])], left[1:]
        while queue and len(left):
            one = queue.pop()
            near = _chained(one, left, max_bits)
            near[near] = np.bitwise_count((left[near] ^ np.int64(one)).view(np.uint64)) <= max_bits
            if near.any():
                yield one, left[near]
                queue.extend(left[near].tolist())
                left = left[~near]


def _promising(prints: np.ndarray, starts: np.ndarray, ends: np.ndarray, max_bits: int) -> np.ndarray:
    """Which files may hold links: the large ones, and small ones with two members close enough.

    Most files hold a few fingerprints that met by chance; comparing all
    members of all small files at once is far cheaper than file by file.
    """
    sizes = ends - starts
    promising = sizes > SMALL_FILE
    small = np.flatnonzero((sizes > 1) & ~promising)
    file = np.repeat(small, sizes[small])
    at = _ranges(starts[small], sizes[small])
    for step in range(1, SMALL_FILE):
        inside = at + step < ends[file]
        at, file = at[inside], file[inside]
        close = np.bitwise_count((prints[at] ^ prints[at + step]).view(np.uint64)) <= max_bits
        promising[file[close]] = True
    return promising


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All positions of many ranges, one after the other."""
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def fingerprint_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links ``a, b`` between distinct fingerprints (column ``print``) that hold their groups together."""
    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            got = batch.column(0).to_numpy()
            for first in range(0, len(got), 2048):
                keys, values = _files(got[first:first + 2048], max_bits)
                yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(values)], ["key", "print"])

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held_key, held = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in _closed(batches):
            last = batch is None
            if not last:
                held_key = np.concatenate([held_key, batch.column(0).to_numpy()])
                held = np.concatenate([held, batch.column(1).to_numpy()])
            if not len(held_key):
                continue
            starts = np.flatnonzero(np.append(True, held_key[1:] != held_key[:-1]))
            ends = np.append(starts[1:], len(held_key))
            if not last:  # the newest file may go on in the next batch
                starts, ends = starts[:-1], ends[:-1]
            promising = _promising(held, starts, ends, max_bits)
            a, b = [], []
            for s, e in zip(starts[promising].tolist(), ends[promising].tolist()):
                for one, near in _forest(held[s:e], max_bits):
                    a.append(np.full(len(near), one))
                    b.append(near)
            if a:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(a)), pa.array(np.concatenate(b))],
                                                 ["a", "b"])
            done = ends[-1] if len(ends) else 0
            held_key, held = held_key[done:], held[done:]

    filed = prints.mapInArrow(file, "key long, print long")
    return filed.repartition("key").sortWithinPartitions("key", "print").mapInArrow(link, "a long, b long")


def _closed(batches: Iterator) -> Iterator:
    yield from batches
    yield None


def near_duplicates(docs: DataFrame, key: str, text: str = "text", shingle: int = 4,
                    max_bits: int = 4) -> DataFrame:
    """``key``, ``print`` (the fingerprint as a long) and ``component_id`` of every row.

    ``component_id`` is the smallest key reachable over links, the row's own
    included.  Null, empty and blank texts share fingerprint zero and link like
    any other.  Repeated rows stay, each with its group; a null key joins its
    group but never names it, unless the group has no other key.
    """
    def prints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = [fingerprint(x.as_py(), shingle) for x in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(marks, pa.int64())], ["key", "print"])

    kind = docs.schema[key].dataType.simpleString()
    held = stored(docs.select(F.col(key).alias("key"), tx.text_bytes(text).alias("body"))
                  .mapInArrow(prints, f"key {kind}, print long"), "simhash")
    smallest = stored(held.groupBy("print").agg(F.min("key").alias("first_key")), "simhash-distinct")
    groups = connected_components(fingerprint_links(smallest.select("print"), max_bits), "a", "b")
    rooted = smallest.join(groups, smallest["print"] == groups["node"], "left")
    linked = rooted.where(F.col("component").isNotNull())
    # A group may hold a third of all fingerprints: its name is copied, so that its members meet it in many tasks.
    named = (linked.groupBy(F.col("component").alias("of")).agg(F.min("first_key").alias("component_id"))
             .withColumn("lot", F.explode(F.sequence(F.lit(0), F.lit(LOTS - 1)))))
    members = (linked.withColumn("in", F.pmod(F.xxhash64("print"), F.lit(LOTS)).cast("int"))
               .join(named, (F.col("component") == F.col("of")) & (F.col("in") == F.col("lot")))
               .select(F.col("print").alias("mark"), "component_id")
               .union(rooted.where(F.col("component").isNull()).select("print", "first_key")))
    return (held.join(members, F.col("print") == F.col("mark"))
            .select(F.col("key").alias(key), "print", "component_id"))


def document_near_duplicates(spark, root: str) -> DataFrame:
    """Every document's fingerprint and near-duplicate group."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    return near_duplicates(docs, "doc_id").select(
        "doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")
