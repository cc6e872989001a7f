"""Nearest neighbours by a permutation index.

Pivots are a sample of the distinct vectors.  Every row is described by its
nearest pivots in order, and posted in the file of each of them together with
the pivot's place in that order.  A query orders the pivots in the same way and
adds up its files: rows whose orders have the smallest footrule distance to its
own come first.  A fixed share of the rows, with all ties, is then ranked again
by the inner product of the vectors themselves.

Rows are dealt over blocks with pivot files of their own.  A block's files are
built once, and its queries stream past them.  Of equal vectors in a block only
as many as a query can return are indexed.

With ``exact`` the result is that of comparing every row, whatever the vectors
look like.  Rows are then filed under their nearest pivot alone.  The first files
give a ``k``-th best inner product, and a file is left out only if no row in it
can reach that.  What a file can reach follows from its pivot ``c`` of length 1.  A
vector ``x`` has a part ``<x, c>`` along the pivot and a rest across it, and
``<q, x>`` is at most the product of the parts along plus the product of the
lengths across.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.session import stored

PIVOTS = 256   # sampled vectors, at most
PLACES = 64    # nearest pivots that describe a row
SHARE = 0.08   # of a block's rows, compared exactly for each query
COMPARED = 400  # rows compared exactly in any block, at least
ROW_BLOCK = 10_000, 200_000  # rows of a block: fewer in a small table, so that all cores have one
FILES = 16     # files that an exact search reads first, at least
FILE_ROWS = 1_000  # rows of a file that an exact search compares at once
QUERY_BLOCK = 2_000  # queries that an exact search answers at once


def _few_equal(vectors: np.ndarray, most: int) -> np.ndarray:
    """The positions of the first ``most`` of each group of equal vectors, ascending."""
    _, group = np.unique(vectors, axis=0, return_inverse=True)
    group = group.reshape(-1)
    order = np.argsort(group, kind="stable")
    at = np.arange(len(order))
    first = np.ones(len(order), bool)
    first[1:] = group[order[1:]] != group[order[:-1]]
    return np.sort(order[at - np.maximum.accumulate(np.where(first, at, 0)) < most])


def _across(vectors: np.ndarray, along: np.ndarray) -> np.ndarray:
    """The lengths of the vectors' parts across pivots, from those along them."""
    return np.sqrt(np.maximum((vectors * vectors).sum(axis=1).reshape(-1, *[1] * (along.ndim - 1)) - along ** 2, 0))


class PivotFiles:
    """The rows of a block, posted under each of their nearest pivots."""

    def __init__(self, ids: np.ndarray, rows: np.ndarray, vectors: np.ndarray, pivots: np.ndarray, k: int):
        by_id = np.argsort(ids, kind="stable")
        self.kept = by_id[_few_equal(vectors[by_id], k + 1)]  # one more, as a query passes over itself
        self.rows, self.vectors, self.pivots, self.k = rows[self.kept], vectors[self.kept], pivots, k
        near = self.nearest_pivots(self.vectors)
        self.places = near.shape[1]
        posted = np.argsort(near.reshape(-1), kind="stable")
        self.row = posted // self.places
        self.weight = (self.places - posted % self.places).astype(np.int32)
        self.ends = np.cumsum([0, *np.bincount(near.reshape(-1), minlength=len(pivots))])
        self.compared = min(len(self.rows), max(COMPARED, 20 * k, round(SHARE * len(self.rows))))

    def nearest_pivots(self, vectors: np.ndarray) -> np.ndarray:
        return np.argsort(-(vectors @ self.pivots.T), axis=1, kind="stable")[:, :PLACES]

    def candidates(self, near: np.ndarray) -> np.ndarray:
        """The rows with the smallest footrule distance to an order of pivots, with all ties.

        A pivot weighs more the earlier it stands, and nothing where it is missing.
        All orders weigh the same in total, so the distance, which is the sum of
        all differences in weight, falls as the sum of common weight rises.
        """
        common = np.zeros(len(self.rows), np.int32)
        for place, pivot in enumerate(near.tolist()):
            file = slice(self.ends[pivot], self.ends[pivot + 1])
            common[self.row[file]] += np.minimum(self.weight[file], self.places - place)
        return np.flatnonzero(common >= np.partition(common, -self.compared)[-self.compared])

    def search(self, query_rows: np.ndarray, queries: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each query the positions and scores of its ``k`` nearest found, ties to smaller ids."""
        found = []
        for own, query, near in zip(query_rows, queries, self.nearest_pivots(queries)):
            rows = self.candidates(near)
            rows = rows[self.rows[rows] != own]
            # Summed row by row, equal vectors score exactly alike.
            score = (self.vectors[rows] * query).sum(axis=1)
            best = np.lexsort((rows, -score))[:self.k]
            found.append((self.kept[rows[best]], score[best]))
        return found


def search_block(ids: np.ndarray, rows: np.ndarray, vectors: np.ndarray, query_rows: np.ndarray,
                 queries: np.ndarray, pivots: np.ndarray, k: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each query the positions and scores of its ``k`` nearest in the block, ties to smaller ids."""
    by_id = np.argsort(ids, kind="stable")
    by_id = by_id[_few_equal(vectors[by_id], k + 1)]  # one more, as a query passes over itself
    near = vectors[by_id] @ pivots.T
    home = near.argmax(axis=1)
    filed = np.argsort(home, kind="stable")
    by_id, home, along = by_id[filed], home[filed], near[filed, home[filed]]
    rows, vectors = rows[by_id], vectors[by_id]
    across = _across(vectors, along)

    sizes = np.bincount(home, minlength=len(pivots))
    ends = np.cumsum(sizes)
    files = [(f, slice(a, min(a + FILE_ROWS, ends[f]))) for f in np.flatnonzero(sizes)
             for a in range(ends[f] - sizes[f], ends[f], FILE_ROWS)]
    query_along = queries @ pivots.T
    query_across = _across(queries, query_along)
    order = np.argsort(-query_along, axis=1, kind="stable")
    before = np.cumsum(sizes[order], axis=1) - sizes[order]
    first = np.empty(order.shape, bool)
    # The first files, and more until they hold enough rows.
    np.put_along_axis(first, order, (np.arange(len(pivots)) < FILES) | (before <= k), axis=1)

    def scores(who: np.ndarray, part: slice) -> np.ndarray:
        found = queries[who] @ vectors[part].T
        found[query_rows[who][:, None] == rows[part]] = -np.inf
        return found

    best = np.full((len(queries), k), -np.inf)
    for f, part in files:
        who = np.flatnonzero(first[:, f])
        both = np.concatenate([best[who], scores(who, part)], axis=1)
        best[who] = np.partition(both, -k, axis=1)[:, -k:]
    # Room for rounding, so that ties are settled below.
    length = np.sqrt((queries * queries).sum(axis=1)) * np.sqrt((vectors * vectors).sum(axis=1).max(initial=0))
    bar = best.min(axis=1) - 1e-15 * (8 + 4 * queries.shape[1]) * length
    hits = []
    for f, part in files:
        a, b = query_along[:, f], query_across[:, f]
        reach = np.maximum(a * along[part].min(), a * along[part].max()) + b * across[part].max()
        who = np.flatnonzero(~(reach + 1e-7 * length < bar))
        q, r = np.nonzero(~(scores(who, part) < bar[who][:, None]))
        q, r = who[q], r + part.start
        other = rows[r] != query_rows[q]
        q, r = q[other], r[other]
        # Summed row by row, equal vectors score exactly alike.
        hits.append((q, r, (vectors[r] * queries[q]).sum(axis=1)))
    q, r, score = (np.concatenate(x) for x in zip(*hits)) if hits else (np.zeros(0, np.int64),) * 3
    ranked = np.lexsort((filed[r], -score, q))
    q, r, score = q[ranked], r[ranked], score[ranked]
    cut = np.searchsorted(q, np.arange(len(queries) + 1))
    return [(by_id[r[a:min(a + k, b)]], score[a:min(a + k, b)]) for a, b in zip(cut[:-1], cut[1:])]


def nearest(vectors: DataFrame, key: str, vector: str, is_query: Column, k: int = 20,
            exact: bool = False) -> DataFrame:
    """``query_id, rank, key, score``: the ``k`` rows with the largest inner product for each query row.

    Queries are the rows where ``is_query`` holds; each is searched among every
    row but itself, so another row with the same id is a candidate.  Rows
    without an id and vectors that are null, zero, or hold a null or non-finite
    component take no part, nor do vectors of another length than most.
    """
    given = F.col(vector).cast("array<double>")
    finite = F.forall(given, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    held = stored(vectors.select(F.col(key).alias("id"), is_query.alias("query"), given.alias("vector"))
                  .where(F.col("id").isNotNull() & F.coalesce(finite, F.lit(False))
                         & F.exists("vector", lambda x: x != 0))
                  .withColumn("row", F.monotonically_increasing_id()), "vectors")
    size = held.agg(F.count(F.lit(1)), F.mode(F.size("vector"))).first()
    held = held.where(F.size("vector") == F.lit(size[1]))
    sample = held.orderBy(F.xxhash64("row"), "row").limit(PIVOTS).select("vector").collect()
    pivots = np.unique(np.array([r[0] for r in sample]).reshape(len(sample), size[1] or 1), axis=0)
    pivots /= np.maximum(np.linalg.norm(pivots, axis=1, keepdims=True), 1e-300)
    blocks = max(1, -(-size[0] // min(max(size[0] // 256, ROW_BLOCK[0]), ROW_BLOCK[1])))
    columns = ["block", "asks", "id", "row", "vector"]
    sides = (held.withColumns({"block": F.pmod(F.xxhash64("row"), F.lit(blocks)).cast("int"), "asks": F.lit(False)})
             .select(columns)
             .union(held.where("query").withColumn("asks", F.lit(True))
                    .withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).select(columns)))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, block = [], None  # a block's rows come first
        for batch in batches:
            asks, ids, row = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("asks", "id", "row"))
            flat = batch.column("vector").flatten().to_numpy().reshape(len(asks), -1)
            if not asks.all():
                rows.append((ids[~asks], row[~asks], flat[~asks]))
            if not asks.any() or not rows and block is None:
                continue
            if block is None:
                block = [np.concatenate(part) for part in zip(*rows)]
                rows, files = [], None if exact else PivotFiles(*block, pivots, k)
            for a in range(int((~asks).sum()), len(asks), QUERY_BLOCK):
                part = slice(a, a + QUERY_BLOCK)
                found = (search_block(*block, row[part], flat[part], pivots, k) if exact
                         else files.search(row[part], flat[part]))
                sizes = [len(hits) for hits, _ in found]
                yield pa.RecordBatch.from_pydict({
                    "query_id": np.repeat(ids[part], sizes), "query_row": np.repeat(row[part], sizes),
                    "id": block[0][np.concatenate([hits for hits, _ in found])],
                    "score": np.concatenate([scores for _, scores in found])})

    near = (sides.repartitionById(blocks, F.col("block")).sortWithinPartitions("asks")
            .mapInArrow(search, "query_id long, query_row long, id long, score double"))
    ranked = Window.partitionBy("query_row").orderBy(F.desc("score"), "id")
    return (near.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(key), "score"))


def embedding_neighbours(spark, root: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    rows = spark.read.parquet(f"{root}/embeddings.parquet").select("vec_id", "embedding")
    return nearest(rows, "vec_id", "embedding", F.col("vec_id") % 20 == 0)
