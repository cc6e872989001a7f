"""Market-basket analysis of store tickets.

A basket is one ticket with its distinct items.  Pair counting is pruned
a-priori style: an item in a pair found on at least ``s`` tickets is itself on
at least ``s`` tickets, so only frequent items take part.  Pairs are formed
inside each ticket only (a receipt's own lines), counted with partial
aggregation, and never across tickets.  A ticket with very many items is cut
into blocks, and every two of its blocks are paired by a task of their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.plans.common import distinct_fact


BLOCK_ITEMS = 1000


def ticket_pairs(baskets: DataFrame, block_items: int = BLOCK_ITEMS) -> DataFrame:
    """(item_a, item_b) once for each ticket that holds both, the smaller item first.

    An item falls into one of its ticket's blocks by hash.  It is sent to the
    meeting of its block with each block of the ticket; items of one block meet
    only where the block meets itself.
    """
    large = (baskets.groupBy("ticket").agg(F.ceil(F.count(F.lit(1)) / block_items).cast("int").alias("blocks"))
             .where(F.col("blocks") > 1))
    sent = (baskets.join(large, "ticket", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
            .withColumn("block", F.pmod(F.xxhash64("item"), F.col("blocks")).cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .select("ticket", "item", "block", F.least("block", "other").alias("low"),
                    F.greatest("block", "other").alias("high")))
    a, b = sent.alias("a"), sent.alias("b")
    same = [F.col(f"a.{c}") == F.col(f"b.{c}") for c in ("ticket", "low", "high")]
    apart = (F.col("a.block") != F.col("b.block")) | (F.col("a.low") == F.col("a.high"))
    return (a.join(b, [*same, F.col("a.item") < F.col("b.item"), apart])
            .select(F.col("a.item").alias("item_a"), F.col("b.item").alias("item_b")))


def frequent_item_pairs(baskets: DataFrame, min_support: int = 20) -> DataFrame:
    """Pairs of items on at least ``min_support`` tickets, with support and confidence.

    ``baskets`` holds distinct (ticket, item) rows.
    """
    support = (baskets.groupBy("item").agg(F.count(F.lit(1)).alias("support"))
               .where(F.col("support") >= min_support))
    frequent = baskets.join(support.select("item"), "item")
    pairs = (ticket_pairs(frequent).groupBy("item_a", "item_b").agg(F.count(F.lit(1)).alias("tickets"))
             .where(F.col("tickets") >= min_support))
    sa = support.select(F.col("item").alias("sa_item"), F.col("support").alias("support_a"))
    sb = support.select(F.col("item").alias("sb_item"), F.col("support").alias("support_b"))
    return (pairs.join(sa, pairs.item_a == sa.sa_item).join(sb, pairs.item_b == sb.sb_item)
            .select("item_a", "item_b", F.col("tickets").cast("long"),
                    F.col("support_a").cast("long"), F.col("support_b").cast("long"),
                    (F.col("tickets").cast("double") / F.col("support_a").cast("double"))
                    .alias("confidence")))


def run_frequent_item_pairs(spark: SparkSession, root: str, min_support: int = 20) -> DataFrame:
    b = distinct_fact(spark, root, "store_sales", []).select(
        F.col("ss_ticket_number").alias("ticket"), F.col("ss_item_sk").alias("item"))
    return frequent_item_pairs(b, min_support)


FREQUENT_ITEM_PAIRS_SQL = """
WITH b AS (SELECT DISTINCT ss_ticket_number AS t, ss_item_sk AS i FROM store_sales),
s AS (SELECT i, COUNT(*) AS n FROM b GROUP BY i),
p AS (SELECT x.i AS item_a, y.i AS item_b, COUNT(*) AS tickets
      FROM b x JOIN b y ON x.t = y.t AND x.i < y.i GROUP BY 1, 2 HAVING COUNT(*) >= 20)
SELECT item_a, item_b, CAST(tickets AS BIGINT) AS tickets, CAST(sa.n AS BIGINT) AS support_a,
       CAST(sb.n AS BIGINT) AS support_b, CAST(tickets AS DOUBLE) / CAST(sa.n AS DOUBLE) AS confidence
FROM p JOIN s sa ON p.item_a = sa.i JOIN s sb ON p.item_b = sb.i
"""
