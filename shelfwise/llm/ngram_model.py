"""Scoring texts with a bigram model by deleted interpolation.

The probability of a word after another mixes three estimates: how often the
pair occurred after its first word, how often the word occurred at all, and a
uniform share.  The mixing weights depend on how often the first word occurred
(contexts fall into buckets by powers of two) and come from expectation
maximisation: every training word is predicted from counts without its own
occurrence, so the counts are held out one event at a time.

Counts cover the whole corpus and stay distributed.  Tasks cut the texts into
chunks and ask for the counts of a chunk's distinct words and pairs in sorted,
packed lists, one for each range of hash codes.  Each range sums what all chunks
brought and answers every list in its own order.  A chunk that has its answers
knows the counts of all its words, and is stored once for both the weights and
the scores.  The driver sees a histogram of fixed size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm import text as tx
from shelfwise.session import stored

CHUNK_TOKENS = 1_500_000
RANGE_BYTES = 16 << 20   # of text behind each range of hash codes
BUCKETS = 24             # of contexts, by the power of two of their count
BINS = 40                # of probabilities, by quarter powers of ten
_END = np.uint64(0x5851F42D4C957F2D)


def _pack(values: np.ndarray) -> bytes:
    """An array's bytes, compressed with bytes of equal weight together."""
    planes = values.view(np.uint8).reshape(len(values), -1).T
    return values.dtype.str.encode() + zstandard.ZstdCompressor(level=1).compress(np.ascontiguousarray(planes))


def _unpack(data: bytes) -> np.ndarray:
    kind = np.dtype(data[:3].decode())
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(data[3:]), np.uint8).reshape(kind.itemsize, -1)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


def _tokens(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all texts, each text followed by an end, and the tokens of each text."""
    w, rows = tx.words(column, lower=True), len(column)
    sizes = np.bincount(w.row, minlength=rows) + 1
    out = np.full(sizes.sum(), _END, np.uint64)
    out[np.arange(len(w.hash)) + w.row] = w.hash
    return out, sizes


def _pairs(tokens: np.ndarray) -> np.ndarray:
    """The code of each token with the one before it; a text's first token follows an end."""
    before = np.empty_like(tokens)
    before[1:] = tokens[:-1]
    before[:1] = _END
    return tx.mix(before * np.uint64(0xD1342543DE82EF95) + tokens)


def _codes(tokens: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Distinct codes of words and of pairs, and each token's place among them."""
    for codes in (tokens, _pairs(tokens)):
        order = np.argsort(codes)
        ranked = codes[order]
        new = np.append(True, ranked[1:] != ranked[:-1])
        place = np.empty(len(codes), np.int64)
        place[order] = np.cumsum(new) - 1
        yield ranked[new] >> np.uint64(8), place


def _chunks(docs: DataFrame, kind: str) -> DataFrame:
    """Rows of many texts: their keys, held-out flags, token counts and packed token hashes."""
    names = ["keys", "held", "sizes", "words", "places"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, count = [], 0

        def close() -> pa.RecordBatch:
            keys, held, tokens, sizes = zip(*parts)
            words, places = np.unique(np.concatenate(tokens), return_inverse=True)
            blobs = [_pack(np.concatenate(held)), _pack(np.concatenate(sizes).astype("<u4")), _pack(words),
                     _pack(places.astype("<u4"))]
            keys = pa.concat_arrays(keys)
            return pa.RecordBatch.from_arrays(
                [pa.ListArray.from_arrays(pa.array([0, len(keys)], pa.int32()), keys),
                 *(pa.array([b], pa.binary()) for b in blobs)], names)

        for batch in batches:
            for part in tx.slices(batch, "body"):
                tokens, sizes = _tokens(part.column(2))
                parts.append((part.column(0), part.column(1).to_numpy(zero_copy_only=False).astype(np.uint8),
                              tokens, sizes))
                count += len(tokens)
                if count > CHUNK_TOKENS:
                    yield close()
                    parts, count = [], 0
        if parts:
            yield close()

    return docs.mapInArrow(run, f"keys array<{kind}>, held binary, sizes binary, words binary, places binary")


def _opened(row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    held, sizes = _unpack(row["held"]).astype(bool), _unpack(row["sizes"]).astype(np.int64)
    return held, sizes, _unpack(row["words"])[_unpack(row["places"])]


def _asked(chunks: DataFrame, ranges: int) -> DataFrame:
    """``range, kind, chunk, codes, counts``: what each chunk adds to, and wants from, each range of codes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in (batch.slice(i, 1).to_pylist()[0] for i in range(batch.num_rows)):
                held, sizes, tokens = _opened(row)
                learned = np.repeat(~held, sizes)
                for kind, (codes, place) in enumerate(_codes(tokens)):
                    counts = np.bincount(place[learned], minlength=len(codes)).astype("<u4")
                    cuts = np.searchsorted(codes, _edges(ranges))
                    out = [(r, kind, row["chunk"], _pack(np.diff(codes[a:b], prepend=codes[a:a + 1] * 0)),
                            _pack(counts[a:b])) for r, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a]
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out)],
                                                     ["range", "kind", "chunk", "codes", "counts"])

    return chunks.select("chunk", "held", "sizes", "words", "places").mapInArrow(
        run, "range long, kind long, chunk long, codes binary, counts binary")


def _edges(ranges: int) -> np.ndarray:
    return np.array([(i << 56) // ranges for i in range(ranges)] + [1 << 56], np.uint64)


def _answer(group: pa.Table) -> pa.Table:
    """Corpus counts for every list of one range and kind, and the range's totals under chunk -1."""
    lists = [np.cumsum(_unpack(c), dtype=np.uint64) for c in group.column("codes").to_pylist()]
    counts = np.concatenate([_unpack(c) for c in group.column("counts").to_pylist()])
    _, place = np.unique(np.concatenate(lists), return_inverse=True)
    sums = np.bincount(place, counts).astype("<i8")
    answers = np.split(sums[place], np.cumsum([len(x) for x in lists])[:-1])
    n = len(lists)
    return pa.table({
        "range": group.column("range").to_pylist() + [group.column("range")[0].as_py()],
        "kind": group.column("kind").to_pylist() + [group.column("kind")[0].as_py()],
        "chunk": group.column("chunk").to_pylist() + [-1],
        "sums": pa.array([_pack(a) for a in answers] + [None], pa.binary()),
        "total": pa.array([0] * n + [int(sums.sum())], pa.int64()),
        "distinct": pa.array([0] * n + [int((sums > 0).sum())], pa.int64())})


def _counted(chunks: DataFrame, answers: DataFrame, kind: str) -> DataFrame:
    """Chunks with the corpus count of every token, of its context and of the two together."""
    lists = answers.where("chunk >= 0").groupBy(F.col("chunk").alias("of")).agg(
        F.array_sort(F.collect_list(F.struct("kind", "range", "sums"))).alias("sums"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                one = batch.slice(i, 1)
                row = one.drop_columns(["keys"]).to_pylist()[0]
                held, sizes, tokens = _opened(row)
                word, pair = (np.concatenate([_unpack(s["sums"]) for s in row["sums"] if s["kind"] == k])[place]
                              for k, (_, place) in enumerate(_codes(tokens)))
                yield pa.RecordBatch.from_arrays(
                    [one.column("keys"), *(pa.array([b], pa.binary()) for b in (
                        row["held"], row["sizes"], _pack(word), _pack(pair)))],
                    ["keys", "held", "sizes", "word", "pair"])

    return chunks.join(lists, F.col("chunk") == F.col("of")).drop("chunk", "of").mapInArrow(
        run, f"keys array<{kind}>, held binary, sizes binary, word binary, pair binary")


def _features(row: dict, texts: int) -> tuple[np.ndarray, ...]:
    """Held-out flags and sizes of the texts; counts of each token, its context and the pair."""
    held, sizes = _unpack(row["held"]).astype(bool), _unpack(row["sizes"]).astype(np.int64)
    word, pair = _unpack(row["word"]), _unpack(row["pair"])
    context = np.append(texts, word[:-1])
    context[np.cumsum(sizes)[:-1]] = texts  # ends stand before every text
    return held, sizes, word, context, pair


def _bucket(context: np.ndarray) -> np.ndarray:
    return np.minimum(np.frexp(context.astype(np.float64))[1], BUCKETS - 1)


def _histogram(counted: DataFrame, total: int, texts: int) -> list:
    """Training events by context bucket and binned estimates: number and sums of the estimates' logarithms."""
    def bins(p: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        log = np.log10(np.maximum(p, 1e-30))
        return np.where(p > 0, np.clip((-4 * log).astype(np.int64), 0, BINS - 2), BINS - 1), log

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = BUCKETS * BINS * BINS
        sums = np.zeros((3, size))
        for batch in batches:
            for i in range(batch.num_rows):
                held, sizes, word, context, pair = _features(batch.slice(i, 1).to_pylist()[0], texts)
                use = np.repeat(~held, sizes)
                word, context, pair = word[use] - 1, context[use] - 1, pair[use] - 1
                (b2, log2), (b1, log1) = bins(pair / np.maximum(context, 1)), bins(word / max(total - 1, 1))
                cell = (_bucket(context) * BINS + b2) * BINS + b1
                for k, weights in enumerate((None, log2, log1)):
                    sums[k] += np.bincount(cell, weights, minlength=size)
        cells = np.flatnonzero(sums[0])
        yield pa.RecordBatch.from_arrays([pa.array(cells), *(pa.array(s[cells]) for s in sums)],
                                         ["cell", "n", "log2", "log1"])

    return (counted.select("held", "sizes", "word", "pair")
            .mapInArrow(run, "cell long, n double, log2 double, log1 double")
            .groupBy("cell").agg(F.sum("n"), F.sum("log2"), F.sum("log1")).collect())  # at most one row a cell


def learn_weights(cells: list, distinct: int, steps: int = 60) -> np.ndarray:
    """Mixing weights of pair, word and uniform estimates for each bucket, by expectation maximisation."""
    weights = np.tile([0.0, 0.0, 1.0], (BUCKETS, 1))
    if not cells:
        return weights
    cell, n, log2, log1 = np.array([tuple(c) for c in sorted(cells)]).T
    cell = cell.astype(np.int64)
    estimates = np.stack([np.where(cell // BINS % BINS == BINS - 1, 0, 10 ** (log2 / n)),
                          np.where(cell % BINS == BINS - 1, 0, 10 ** (log1 / n)),
                          np.full(len(cell), 1 / (distinct + 1))], 1)
    bucket = cell // BINS ** 2
    seen = np.unique(bucket)
    weights[seen] = 1 / 3
    for _ in range(steps):
        share = weights[bucket] * estimates
        share *= (n / share.sum(1))[:, None]
        for b in seen:
            mass = share[bucket == b].sum(0)
            weights[b] = (mass + 1e-3) / (mass + 1e-3).sum()
    for b in range(BUCKETS):  # a bucket without events does as its nearest neighbour
        weights[b] = weights[seen[np.argmin(np.abs(seen - b))]]
    return weights


def score_texts(docs: DataFrame, key: str, held_out: Column, text: str = "text") -> DataFrame:
    """Log10 probability of every text under a model of the texts where ``held_out`` is false.

    Returns ``key, held_out, n_tokens, n_known, train_tokens, base_score,
    score``.  Words are compared with A-Z folded; a null or empty text is its
    end alone.  ``base_score`` uses single words with half a count added.
    Without training texts every token has probability one.
    """
    kind = docs.schema[key].dataType.simpleString()
    rows = docs.select(F.col(key).alias("key"), F.coalesce(held_out, F.lit(False)).alias("held"),
                       tx.text_bytes(text).alias("body"))
    size = rows.agg(F.sum(F.octet_length("body")), F.count_if(~F.col("held"))).first()
    ranges, texts = max(1, -(-(size[0] or 0) // RANGE_BYTES)), size[1]
    chunks = stored(_chunks(rows, kind).withColumn("chunk", F.monotonically_increasing_id()), "ngram-chunks")
    answers = stored(_asked(chunks, ranges).groupBy("range", "kind").applyInArrow(
        _answer, "range long, kind long, chunk long, sums binary, total long, distinct long"), "ngram-counts")
    total, distinct = (x or 0 for x in answers.where("chunk < 0 and kind = 0")
                       .agg(F.sum("total"), F.sum("distinct")).first())
    counted = stored(_counted(chunks, answers, kind), "ngram-counted")
    weights = learn_weights(_histogram(counted, total, texts), distinct)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                one = batch.slice(i, 1)
                held, sizes, word, context, pair = _features(one.drop_columns(["keys"]).to_pylist()[0], texts)
                mix = weights[_bucket(context)]
                p = (mix[:, 0] * pair / np.maximum(context, 1) + mix[:, 1] * word / max(total, 1)
                     + mix[:, 2] / (distinct + 1))
                base = np.log10((word + 0.5) / (total + 0.5 * (distinct + 1)))
                first = np.cumsum(sizes) - sizes
                n = len(sizes)
                yield pa.RecordBatch.from_arrays(
                    [one.column("keys").flatten(), pa.array(held), pa.array(sizes),
                     pa.array(np.add.reduceat((word > 0).astype(np.int64), first)), pa.array(np.full(n, total)),
                     pa.array(np.add.reduceat(base, first)), pa.array(np.add.reduceat(np.log10(p), first))],
                    ["key", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    return counted.mapInArrow(score, f"key {kind}, held_out boolean, n_tokens long, n_known long, "
                                     "train_tokens long, base_score double, score double").withColumnRenamed("key", key)


def document_scores(spark, root: str) -> DataFrame:
    """The score of every document; a fifth of them, by a checksum of the id, is not learned from."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    name = F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")
    return score_texts(docs, "doc_id", F.crc32(name) % 5 == 1)
