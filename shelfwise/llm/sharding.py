"""Sharding by a consistent-hash ring with bounded loads.

Every shard owns many points (virtual nodes) on a ring, and a row belongs to
the next point clockwise of its own hash.  Loads are bounded: a shard takes
rows up to its capacity and the rest continue clockwise to the next shard with
room.  With the default ``slack`` of zero the capacities add up to exactly the
number of rows, so shard counts differ by one at most; a larger slack moves
fewer rows when shards or rows change.

The ring has a fixed number of cells.  Spark counts the rows of each cell, the
driver lets the counts flow around the ring (its work depends on the ring's
size alone, never on the rows), and the resulting pieces, each a range of ranks
of one cell, tell every row its shard and its slot there.  Equal rows travel as
one row with a count until the very end, so a row repeated any number of times
weighs no more than others.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.session import stored

CELLS = 1 << 15
BLOCK = 4096


def ring_points(shards: int, replicas: int, cells: int) -> list[tuple[int, int]]:
    """(cell, shard) of every virtual node, clockwise."""
    points = []
    for shard in range(shards):
        for copy in range(replicas):
            digest = hashlib.blake2b(f"{shard}/{copy}".encode(), digest_size=8).digest()
            points.append((int.from_bytes(digest, "big") % cells, shard))
    return sorted(points)


def flow(counts: dict[int, int], shards: int, replicas: int, slack: float,
         cells: int = CELLS) -> list[tuple[int, int, int, int, int]]:
    """Pieces ``(cell, first, last, shard, slot)``: ranks first to last - 1 of a cell and their first slot."""
    points = ring_points(shards, replicas, cells)
    total = sum(counts.values())
    room = [int((total // shards + (s < total % shards)) * (1 + slack)) + (slack > 0) for s in range(shards)]
    used = [0] * shards
    pieces, waiting, at = [], [], 0
    for cell in sorted(counts):
        while at < len(points) and points[at][0] < cell:
            at += 1
        shard = points[at % len(points)][1]
        taken = min(counts[cell], room[shard] - used[shard])
        if taken:
            pieces.append((cell, 0, taken, shard, used[shard]))
            used[shard] += taken
        if taken < counts[cell]:
            waiting.append((cell, taken, at))
    for cell, first, at in waiting:
        while first < counts[cell]:
            at += 1
            shard = points[at % len(points)][1]
            taken = min(counts[cell] - first, room[shard] - used[shard])
            if taken:
                pieces.append((cell, first, first + taken, shard, used[shard]))
                used[shard] += taken
                first += taken
    return pieces


def ring_shards(rows: DataFrame, shards: int, replicas: int = 128, slack: float = 0.0) -> DataFrame:
    """``rows`` with ``shard`` (0 to shards - 1) and ``slot`` (gapless from 0 in each shard).

    All columns of ``rows`` together are the key, so pass narrow rows: ids,
    sizes and checksums rather than texts.  Nulls are values like any other.
    Equal rows get slots of their own.  An empty table gives an empty result.
    The same rows get the same shards however they are partitioned.
    """
    names = rows.columns
    packed = rows.select(*[F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(names)])
    keys = packed.columns
    held = stored(packed.groupBy(*keys).agg(F.count(F.lit(1)).alias("copies"))
                  .withColumn("point", F.xxhash64(*keys, F.array(*[F.col(k).isNull() for k in keys])))
                  .withColumn("cell", F.pmod("point", F.lit(CELLS)).cast("int")), "ring")
    counts = {r[0]: r[1] for r in held.groupBy("cell").agg(F.sum("copies")).collect()}  # at most CELLS rows
    pieces = rows.sparkSession.createDataFrame(
        flow(counts, shards, replicas, slack), "at_cell int, first long, last long, shard int, slot0 long")
    in_cell = Window.partitionBy("cell").orderBy("point", *keys).rowsBetween(Window.unboundedPreceding, -1)
    runs = (held.withColumn("start", F.coalesce(F.sum("copies").over(in_cell), F.lit(0)))
            .join(F.broadcast(pieces),  # at most one row a cell and a few a shard
                  (F.col("cell") == F.col("at_cell")) & (F.col("start") < F.col("last"))
                  & (F.col("start") + F.col("copies") > F.col("first")))
            .withColumn("head", F.greatest("start", "first"))
            .withColumn("size", F.least(F.col("start") + F.col("copies"), F.col("last")) - F.col("head"))
            .withColumn("slot0", F.col("slot0") + F.col("head") - F.col("first"))
            # A long run of equal rows is dealt out in blocks before it is spelled out.
            .withColumn("block", F.explode(F.sequence(F.lit(0), F.expr(f"(size - 1) div {BLOCK}")))))
    return (runs.hint("rebalance")
            .withColumn("step", F.explode(F.sequence(
                F.lit(0), F.least(F.lit(BLOCK), F.col("size") - F.col("block") * BLOCK) - 1)))
            .select(*[F.col(f"c{i}").alias(c) for i, c in enumerate(names) if c not in ("shard", "slot")],
                    "shard", (F.col("slot0") + F.col("block") * BLOCK + F.col("step")).alias("slot")))


def document_shards(spark, root: str) -> DataFrame:
    """Every document's place in 40 shards whose row counts differ by one at most."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    body = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    rows = docs.select("doc_id", (F.octet_length(body) + 16).cast("long").alias("size"),
                       F.crc32(body).alias("text_crc32"))
    return (ring_shards(rows, 40)
            .select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                    F.lit(None).cast("int").alias("grown_shard")))
