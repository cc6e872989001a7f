"""Removal of passages that an earlier document already holds, by a family of suffix arrays.

A byte goes when a string of ``length`` bytes covers it that also starts in a
document with a smaller id.  Whether such a string repeats is a question about
suffixes: two suffixes must agree in their first ``length`` bytes, their heads.

*Dealing out.*  The smallest hash among the 8-byte windows of a head decides
its bucket, so equal heads meet wherever they occur.  Windows that are common in a
sample of the text (a space and a frequent word, say) are only chosen where a
head has no other, so no window gathers a fixed share of the corpus.
Neighbouring suffixes mostly share their window; each such run travels as one
stretch of text, packed with others of its bucket.  A stretch that a smaller
document of the same package repeats in full is settled on the spot and not
sent, so a passage found in a third of all documents reaches its bucket once a
package.

*The family.*  A bucket takes its stretches in batches of rising document ids.
Each batch gets an array of its suffixes, sorted by the 64-bit codes of their
heads; any order that puts equal heads together serves a search for matches of
fixed length.  (Two different heads of one bucket share a code about once in a
million buckets.)  The batch is merge-scanned against itself and the levels built
so far, then becomes a level, and levels of similar size merge, so there are
only logarithmically many.  Memory follows the bucket, whose size is a setting;
the number of buckets follows the corpus.

*Removal.*  The covered byte ranges join the documents again, which return with
what is left.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm import text as tx

WINDOW = 8
BATCHES = 8
PACKED_BYTES = 24 << 20
SLICE_BYTES = 1 << 20
SAMPLE_BYTES = 16 << 20
COMMON_SHARE = 1 / 4000
LAST_ID = np.iinfo(np.int64).max
_POSITION = np.uint64((1 << 23) - 1)
_SLOT = np.uint64((1 << 16) - 1)
_TOP = np.uint64(63)


class SuffixFamily:
    """Sorted arrays of suffix codes whose sizes shrink geometrically."""

    def __init__(self):
        self.levels: list[np.ndarray] = []

    def add(self, codes: np.ndarray, docs: np.ndarray) -> np.ndarray:
        """Index one batch; return which of its suffixes begin like one of a smaller document.

        All documents of earlier batches must be smaller than those of this one.
        """
        order = np.argsort(codes)
        ranked = codes[order]
        first = np.flatnonzero(np.append(True, ranked[1:] != ranked[:-1])[:len(ranked)])
        array = ranked[first]
        if not len(array):
            return np.zeros(0, bool)
        owner = docs[order]
        smallest = np.minimum.reduceat(owner, first)
        known = np.zeros(len(array), bool)
        for level in self.levels:  # merge-scan: both sides are sorted
            known |= level[np.minimum(np.searchsorted(level, array), len(level) - 1)] == array
        smallest[known] = np.iinfo(docs.dtype).min
        found = np.empty(len(codes), bool)
        found[order] = owner > np.repeat(smallest, np.diff(np.append(first, len(ranked))))
        array = array[~known]
        while self.levels and len(self.levels[-1]) < 2 * len(array):
            array = np.concatenate([self.levels.pop(), array])
            array.sort()  # in place: merging by insertion needs three times the memory
        if len(array):
            self.levels.append(array)
        return found


def _windowed_minimum(values: np.ndarray, width: int) -> np.ndarray:
    reach = 1
    while 2 * reach <= width:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    return np.minimum(values[:len(values) - (width - reach)], values[width - reach:])


def stretches(raw: np.ndarray, offsets: np.ndarray, length: int, common: np.ndarray) -> tuple[np.ndarray, ...]:
    """(start, end, bucket hash, code) of the runs of suffixes that share their smallest window.

    ``end`` is past the last suffix's head; runs never leave a document.
    ``common`` marks the lowest bits of hashes that rank behind all others.
    """
    starts, ends, picks, codes = [], [], [], []
    # Long texts are taken in steps; a position also has to fit beside the hash's upper bits.
    step = SLICE_BYTES
    for begin in range(0, max(len(raw) - length + 1, 0), step):
        part = raw[begin:begin + step + length - 1]
        spans = tx.SpanHash(part)
        hashes = spans.windows(WINDOW)
        marked = (hashes >> np.uint64(1) & ~_POSITION) | np.arange(len(hashes), dtype=np.uint64)
        marked |= common[(hashes & _SLOT).astype(np.int64)] << _TOP
        least = _windowed_minimum(marked, length - WINDOW + 1)
        cut = offsets[(offsets > begin) & (offsets < begin + len(part))] - begin
        crossing = np.zeros(len(least) + 1, np.int64)
        np.add.at(crossing, np.maximum(cut - length + 1, 0), 1)
        np.add.at(crossing, np.minimum(cut, len(least)), -1)
        inside = np.cumsum(crossing[:-1]) == 0
        new = np.append(True, (least[1:] != least[:-1]) | (inside[1:] != inside[:-1]))
        start = np.flatnonzero(new)
        end = np.append(start[1:], len(least)) + length - 1
        start, end = start[inside[start]], end[inside[start]]
        starts.append(start + begin)
        ends.append(end + begin)
        picks.append(hashes[(least[start] & _POSITION).astype(np.int64)])
        codes.append(spans(start, end))
    if not starts:
        return (np.zeros(0, np.int64),) * 2 + (np.zeros(0, np.uint64),) * 2
    return tuple(map(np.concatenate, (starts, ends, picks, codes)))


def _gather(raw: np.ndarray, start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The bytes of many ranges, one after the other."""
    shift = start - np.concatenate([[0], np.cumsum(size)[:-1]])
    return raw[np.repeat(shift, size) + np.arange(size.sum())]


def _pack(ids, marks, owner, start, size, body, sure) -> bytes:
    """One bucket's stretches, in columns whose first bytes come first, then all second bytes, and so on.

    The upper bytes of most numbers are zero; gathered like this they take next to no room.
    """
    steps = lambda x: np.diff(x, prepend=0).astype("<i4")
    columns = [np.diff(ids.astype("<i8"), prepend=np.int64(0)), marks.astype("<i8"), steps(owner), steps(start),
               size.astype("<u4"), body, sure.astype("<i8")]
    head = np.array([c.size for c in columns], "<i8")
    planes = [np.ascontiguousarray(c).reshape(-1, 1).view("u1").T.tobytes() for c in columns]
    return zstandard.ZstdCompressor(level=5).compress(b"".join([head.tobytes(), *planes]))


def _unpack(blob: bytes) -> list[np.ndarray]:
    data = zstandard.ZstdDecompressor().decompress(blob)
    at, columns = 56, []
    for n, kind in zip(np.frombuffer(data, "<i8", 7), ("<i8", "<i8", "<i4", "<i4", "<u4", "u1", "<i8")):
        width = np.dtype(kind).itemsize
        planes = np.frombuffer(data, "u1", n * width, at).reshape(width, n)
        columns.append(np.ascontiguousarray(planes.T).view(kind).ravel())
        at += n * width
    for k in (0, 2, 3):
        columns[k] = np.cumsum(columns[k], dtype=np.int64)
    return columns


def _span(start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Byte ranges as single numbers."""
    return start << 32 | end


class _Dealer:
    """Gathers the stretches of a task's documents by bucket and batch."""

    def __init__(self, length: int, routes: np.ndarray, bounds: list[int], common: np.ndarray):
        self.length, self.routes, self.bounds = length, routes, np.array(bounds, np.int64)
        self.common, self.parts, self.bytes = common, defaultdict(list), 0

    def add(self, ids: np.ndarray, marks: np.ndarray, column: pa.Array) -> None:
        raw, offsets = tx.byte_view(column)
        start, end, pick, code = stretches(raw, offsets, self.length, self.common)
        if not len(start):
            return
        owner = np.searchsorted(offsets, start, "right") - 1
        group = ((pick >> np.uint64(23)) % np.uint64(len(self.routes))).astype(np.int64) * (len(self.bounds) + 1)
        group += np.searchsorted(self.bounds, ids[owner], "left")
        order = np.argsort(group, kind="stable")
        edges = np.flatnonzero(np.diff(group[order], prepend=-1))
        for at in np.split(order, edges[1:]):
            size = end[at] - start[at]
            self.parts[int(group[at[0]])].append(
                (ids[owner[at]], marks[owner[at]], start[at] - offsets[owner[at]], size, code[at],
                 _gather(raw, start[at], size)))
            self.bytes += int(size.sum()) + 40 * len(at)

    def rows(self) -> Iterator[pa.RecordBatch]:
        """One package a bucket and batch, without the stretches that a smaller document here holds too."""
        settled = np.zeros((0, 3), np.int64)
        for turn, group in enumerate(sorted(self.parts), 1):
            ids, marks, start, size, code, body = map(np.concatenate, zip(*self.parts.pop(group)))
            _, first, same = np.unique(code, return_index=True, return_inverse=True)
            smallest = np.full(len(first), np.iinfo(np.int64).max)
            np.minimum.at(smallest, same, ids)
            repeats = ids > smallest[same]
            settled = np.concatenate([settled, np.stack([ids, marks, _span(start, start + size)], 1)[repeats]])
            kept = np.flatnonzero(~repeats)
            body = _gather(body, (np.cumsum(size) - size)[kept], size[kept])
            # Settled ranges ride along with one bucket after another, so a frequent passage burdens none.
            sure, settled = np.split(settled, [-(-len(settled) // (len(self.parts) + 1))])
            # A document's stretches follow one another; documents numbered as they come take less room.
            ids, marks = ids[kept], marks[kept]
            new = np.append(True, (ids[1:] != ids[:-1]) | (marks[1:] != marks[:-1]))[:len(ids)]
            blob = _pack(ids[new], marks[new], np.cumsum(new) - 1, start[kept], size[kept], body, sure.ravel())
            bucket, batch = divmod(group, len(self.bounds) + 1)
            yield pa.RecordBatch.from_arrays([pa.array([self.routes[bucket]], pa.int64()), pa.array([batch], pa.int32()),
                                              pa.array([blob], pa.binary())], ["bucket", "batch", "blob"])
        self.parts, self.bytes = defaultdict(list), 0


def _codes(body: np.ndarray, size: np.ndarray, length: int) -> np.ndarray:
    """The codes of all heads of stretches that stand one after the other, hashed about a slice at a time."""
    last = np.cumsum(size)
    cuts = np.unique(np.searchsorted(last, np.arange(0, len(body), SLICE_BYTES), "left"))
    codes = []
    for a, b in zip(cuts, [*cuts[1:], len(size)]):
        base, some = last[a] - size[a], size[a:b]
        heads = some - length + 1
        shift = last[a:b] - some - base - np.cumsum(heads) + heads
        at = np.repeat(shift, heads) + np.arange(heads.sum())
        codes.append(tx.SpanHash(body[base:last[b - 1]])(at, at + length))
    return np.concatenate([np.zeros(0, np.uint64), *codes])


def _scan(family: SuffixFamily, blobs: list[bytes], length: int) -> np.ndarray:
    """Add one batch to a bucket's family; return (id, mark, span) of its repeated ranges."""
    codes, stretch, out = [], [], []
    for blob in blobs:
        ids, marks, owner, start, size, body, sure = _unpack(blob)
        out.append(sure.reshape(-1, 3))
        size = size.astype(np.int64)
        stretch.append(np.stack([ids[owner], marks[owner], start, size - length + 1]))
        codes.append(_codes(body, size, length))
    ids, marks, start, heads = np.concatenate(stretch, 1)
    docs = np.unique(ids, return_inverse=True)[1].astype(np.int32)
    found = family.add(np.concatenate(codes), np.repeat(docs, heads))
    first = np.cumsum(heads) - heads
    head = np.zeros(len(found) + 1, bool)
    head[first] = head[-1] = True
    opens = np.flatnonzero(found & (head[:-1] | ~np.append(False, found[:-1])))
    closes = np.flatnonzero(found & (head[1:] | ~np.append(found[1:], False)))
    of = np.searchsorted(first, opens, "right") - 1
    shift = start[of] - first[of]
    out.append(np.stack([ids[of], marks[of], _span(opens + shift, closes + shift + length)], 1))
    return np.concatenate(out)


def _routes(docs: DataFrame, partitions: int) -> np.ndarray:
    """One number for each partition that hash partitioning sends there, so no two buckets share a task."""
    place = F.pmod(F.hash("id"), F.lit(partitions))
    tried = docs.sparkSession.range(partitions * (16 + partitions.bit_length()), numPartitions=1)
    found = dict(tried.groupBy(place).agg(F.min("id")).collect())
    return np.array([found.get(p, p) for p in range(partitions)], np.int64)


def _common_windows(docs: DataFrame, body: str, length: int, total: int) -> np.ndarray:
    """Marks for the windows that would gather more than ``COMMON_SHARE`` of the text.

    They are found in a random sample of about ``SAMPLE_BYTES``.  The sample only
    balances the buckets; it has no influence on what is removed.
    """
    none = np.zeros(int(_SLOT) + 1, np.uint64)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = np.zeros(len(none), np.int64)
        for batch in batches:
            for part in tx.slices(batch, body, SLICE_BYTES):
                start, end, pick, _ = stretches(*tx.byte_view(part.column(0)), length, none)
                weights += np.bincount((pick & _SLOT).astype(np.int64), end - start, len(none)).astype(np.int64)
        slot = np.flatnonzero(weights)
        yield pa.RecordBatch.from_arrays([pa.array(slot), pa.array(weights[slot])], ["slot", "weight"])

    some = docs.select(body).sample(min(1.0, SAMPLE_BYTES / max(total, 1)), seed=1)
    weights = some.mapInArrow(weigh, "slot long, weight long").groupBy("slot").agg(F.sum("weight").alias("weight"))
    # A slot holds many rare windows, whose joint weight is the average; at most 1 / COMMON_SHARE slots exceed it.
    everything = weights.agg(F.sum("weight")).first()[0] or 0
    heavy = weights.where(F.col("weight") > everything * COMMON_SHARE).select("slot").collect()
    none[[r[0] for r in heavy]] = 1
    return none


def repeated_ranges(docs: DataFrame, key: str, body: str, length: int, bucket_bytes: int) -> DataFrame:
    """``id, mark, span`` of byte ranges that smaller documents repeat; ``docs`` has ``key, mark, body``."""
    totals = docs.agg(F.sum(F.octet_length(body)), F.percentile_approx(
        key, [(i + 1) / BATCHES for i in range(BATCHES - 1)], 1000)).first()
    buckets = max(1, -(-(totals[0] or 0) // bucket_bytes))
    bounds = sorted(set(totals[1] or []))
    routes = _routes(docs, buckets)
    common = _common_windows(docs, body, length, totals[0] or 0)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        dealer = _Dealer(length, routes, bounds, common)
        for batch in batches:
            for part in tx.slices(batch, body, SLICE_BYTES):
                ids = part.column(0).fill_null(LAST_ID).to_numpy()
                dealer.add(ids, part.column(1).to_numpy(), part.column(2))
                if dealer.bytes > PACKED_BYTES:
                    yield from dealer.rows()
        yield from dealer.rows()

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, family, blobs = None, SuffixFamily(), []

        def settle() -> Iterator[pa.RecordBatch]:
            if blobs:
                ranges = _scan(family, blobs, length)
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in ranges.T.copy()], ["id", "mark", "span"])

        for batch in batches:
            for bucket, number, blob in zip(*batch.columns):
                bucket, number, blob = bucket.as_py(), number.as_py(), blob.as_py()
                if (bucket, number) != now:
                    yield from settle()
                    family = family if now and now[0] == bucket else SuffixFamily()
                    now, blobs = (bucket, number), []
                blobs.append(blob)
        yield from settle()

    dealt = docs.select(F.col(key).cast("long"), "mark", body).mapInArrow(deal, "bucket long, batch int, blob binary")
    return (dealt.repartition(buckets, "bucket").sortWithinPartitions("bucket", "batch")
            .mapInArrow(match, "id long, mark long, span long"))


def _keep(text: np.ndarray, spans: np.ndarray, whole: bool) -> tuple[bytes, int, int]:
    """What is left of a text without its ranges, the bytes removed and their runs.

    With ``whole``, characters that a range cuts go completely.
    """
    first, last = spans >> 32, spans & 0xFFFFFFFF
    steps = np.bincount(first, minlength=len(text) + 1) - np.bincount(last, minlength=len(text) + 1)
    gone = np.cumsum(steps[:-1]) > 0
    if whole:
        character = np.cumsum((text & 0xC0) != 0x80)
        gone = (np.bincount(character, gone) > 0)[character]
    return text[~gone].tobytes(), int(gone.sum()), int((gone & ~np.append(False, gone[:-1])).sum())


def _squeeze(column: pa.Array) -> list:
    """Every text compressed, which makes the shuffle that brings text and ranges together smaller."""
    press = zstandard.ZstdCompressor(level=1)
    return [pa.array([press.compress(x.as_buffer()) for x in column], pa.binary())]


def remove_repeated_passages(docs: DataFrame, key: str, text: str = "text", length: int = 50,
                             bucket_bytes: int = 5 << 20, whole_characters: bool = False) -> DataFrame:
    """``docs`` without its text column, with ``kept`` (the bytes left), ``n_removed`` and ``n_spans``.

    ``key`` is an integer id; a null id counts as the largest and repeats
    nothing of another null.  Rows that share an id never remove each other's
    text.  Null and short texts come back as they are, null as empty bytes.
    A passage may begin or end inside a UTF-8 character; with
    ``whole_characters`` the rest of that character goes with it.
    """
    others = [c for c in docs.columns if c not in (text, "kept", "n_removed", "n_spans")]
    held = [f"c{i}" for i in range(len(others))]
    named = docs.select(*[F.col(f"`{c}`").alias(h) for h, c in zip(held, others)],
                        F.col(f"`{key}`").cast("long").alias("id"), tx.text_bytes(f"`{text}`").alias("body"))
    # Rows are told apart by id and mark; equal rows share all that is found for them.  A mark travels with every
    # package, so it is as short as texts of one id need.  Rows without an id may be many and have longer ones.
    mark = F.xxhash64("body")
    named = named.withColumn("mark", F.when(F.col("id").isNull(), mark).otherwise(F.shiftrightunsigned(mark, 24)))
    # Ranges are gathered where they arrive: a list for each bucket and document would double what is sent.
    found = (repeated_ranges(named.select("id", "mark", "body"), "id", "body", length, bucket_bytes)
             .repartition("id", "mark").groupBy(F.col("id").alias("of"), F.col("mark").alias("marked"))
             .agg(F.collect_list("span").alias("spans")))
    same = (F.coalesce("id", F.lit(int(LAST_ID))) == F.col("of")) & (F.col("mark") == F.col("marked"))
    joined = (tx.map_text(named, "body", "packed binary", _squeeze)
              .join(found.hint("shuffle_hash"), same, "left").select(*held, "packed", "spans"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        press = zstandard.ZstdDecompressor()
        for batch in batches:
            for part in tx.slices(batch, "packed", SLICE_BYTES):
                left = []
                for body, spans in zip(*part.columns[-2:]):
                    data = press.decompress(body.as_buffer())
                    left.append(_keep(np.frombuffer(data, np.uint8), spans.values.to_numpy(), whole_characters)
                                if spans.is_valid else (data, 0, 0))
                kept, removed, runs = zip(*left)
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[:-2], pa.array(kept, pa.binary()), pa.array(removed, pa.int64()),
                     pa.array(runs, pa.int64())], [*held, "kept", "n_removed", "n_spans"])

    kinds = [f"{c} {named.schema[c].dataType.simpleString()}" for c in held]
    done = joined.mapInArrow(cut, ", ".join([*kinds, "kept binary, n_removed long, n_spans long"]))
    return done.select(*[F.col(h).alias(c) for h, c in zip(held, others)], "kept", "n_removed", "n_spans")


def document_passages(spark, root: str) -> DataFrame:
    """What is left of every document without passages of smaller ones."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    return remove_repeated_passages(docs, "doc_id").select(
        "doc_id", (F.octet_length("kept") + F.col("n_removed")).cast("long").alias("n_bytes"),
        "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
