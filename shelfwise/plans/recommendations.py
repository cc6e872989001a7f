"""Products to recommend to each customer, learned from what is bought together.

Two products are alike when many tickets and orders hold both, relative to how
many hold either (the cosine of their baskets).  A product a customer hasn't
bought scores the sum of its likeness to those they have.  Best sellers follow
with a score of zero, so customers with little or no history get a full list.
A product is an ``i_item_id``: buying one version counts for all of them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.plans.baskets import ticket_pairs
from shelfwise.plans.common import distinct_fact
from shelfwise.session import stored
from shelfwise.sources.tables import read_delivered

PAIRS_AT_ONCE = 2_000_000
BASKET_ROWS_PER_TASK = 250_000
PURCHASES_PER_GROUP = 2_000_000


def _best(df: DataFrame, group: str, order: list, n: int) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy(group).orderBy(*order))
    return df.withColumn("rank", rank).where(F.col("rank") <= n)


def _tasks(spark: SparkSession, rows: int, each: int) -> int:
    return max(spark.sparkContext.defaultParallelism, -(-rows // each))


def _numbered(items: DataFrame) -> DataFrame:
    """``item`` and ``number``: its place among the distinct items in ascending order."""
    ordered = items.orderBy("item").rdd.zipWithIndex().map(lambda x: (x[0][0], x[1]))
    kind = items.schema["item"].dataType.simpleString()
    return stored(items.sparkSession.createDataFrame(ordered, f"item {kind}, number int"), "item-numbers")


def _tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count pairs, a few million at a time, into one row an item with lists of those it met."""
    def counted(some: list[pa.RecordBatch]) -> pa.RecordBatch:
        a, size_a, b, size_b = (c.to_numpy() for c in pa.Table.from_batches(some).columns)
        pairs = np.concatenate([a.astype(np.int64) << 32 | b, b.astype(np.int64) << 32 | a])
        pairs, first, both = np.unique(pairs, return_index=True, return_counts=True)
        item, other = (pairs >> 32).astype(np.int32), pairs.astype(np.int32)
        start = np.flatnonzero(np.diff(item, prepend=-1))
        cuts = pa.array(np.append(start, len(item)), pa.int32())
        lists = [pa.ListArray.from_arrays(cuts, pa.array(x))
                 for x in (other, np.concatenate([size_b, size_a])[first], both.astype(np.int32))]
        size = np.concatenate([size_a, size_b])[first[start]]
        return pa.RecordBatch.from_arrays([pa.array(item[start]), pa.array(size), *lists],
                                          ["item", "size", "other", "other_size", "both"])

    held, rows = [], 0
    for batch in batches:
        held.append(batch)
        rows += batch.num_rows
        if rows >= PAIRS_AT_ONCE:
            yield counted(held)
            held, rows = [], 0
    if rows:
        yield counted(held)


def alike_products(baskets: DataFrame, neighbours: int) -> DataFrame:
    """``item``, ``other`` and ``likeness`` for each item's most alike others.

    ``baskets`` holds distinct (ticket, item) rows with items numbered from 0.
    Pairs travel as lists, one an item and a few million pairs, which takes a
    fraction of the room of single rows; each item's lists meet in one task.
    """
    sizes = stored(baskets.groupBy("item").agg(F.count(F.lit(1)).alias("size")), "item-sizes")
    sized = baskets.join(sizes, "item").select("ticket", F.struct("item", "size").alias("item"))
    tallies = (ticket_pairs(sized).select("item_a.item", "item_a.size", "item_b.item", "item_b.size")
               .toDF("a", "size_a", "b", "size_b")
               .mapInArrow(_tally, "item int, size long, other array<int>, other_size array<long>, both array<int>"))
    pairs = (tallies.repartition(_tasks(baskets.sparkSession, baskets.count(), BASKET_ROWS_PER_TASK), "item")
             .select("item", "size", F.inline(F.arrays_zip("other", "other_size", "both")))
             .groupBy("item", "size", "other", "other_size").agg(F.sum("both").alias("both")))
    scored = pairs.select("item", "other", (F.col("both") / F.sqrt(F.col("size").cast("double") * F.col("other_size")))
                          .alias("likeness"))
    return _best(scored, "item", [F.desc("likeness"), "other"], neighbours).drop("rank")


def _scorer(popular: np.ndarray, sold: np.ndarray, per_customer: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Ranks products for a group of customers, given the lists of products like those they hold."""
    def score(people: pa.Table, alike: pa.Table) -> pa.Table:
        known = alike["item"].to_numpy() if len(alike) else np.zeros(0, np.int32)
        order = np.argsort(known)
        known = known[order]
        lists = alike["alike"].combine_chunks().take(pa.array(order)) if len(alike) else None
        size = lists.value_lengths().to_numpy() if len(alike) else np.zeros(0, np.int64)
        # Shorter lists are filled up with product -1, which nobody is offered.
        filled = np.arange(size.max(initial=0)) < size[:, None]
        others, likeness = np.full(filled.shape, -1, np.int32), np.zeros(filled.shape)
        if len(alike):
            others[filled], likeness[filled] = (x.to_numpy() for x in lists.flatten().flatten())
        ended, found = np.append(known, -1), []
        for held in people["held"]:
            own = np.sort(held.values.to_numpy()) if held.is_valid else np.zeros(0, np.int32)
            at = np.searchsorted(known, own)
            at = at[ended[at] == own]
            item, place = np.unique(np.concatenate([popular, others[at].ravel()]), return_inverse=True)
            total = np.bincount(place[len(popular):], likeness[at].ravel(), len(item))
            sales = np.zeros(len(item), np.int64)
            sales[place[:len(popular)]] = sold
            new = np.flatnonzero(~np.isin(item, own) & (item >= 0))
            rounded = np.round(total[new], 9)
            if len(new) > per_customer:
                near = rounded >= np.partition(rounded, -per_customer)[-per_customer]
                new, rounded = new[near], rounded[near]
            best = new[np.lexsort((item[new], -sales[new], -rounded))[:per_customer]]
            found.append((item[best], total[best]))
        count = np.array([len(x) for x, _ in found])
        row = np.repeat(np.arange(len(found)), count)
        rank = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count) + 1
        item, total = map(np.concatenate, zip(*found))
        return pa.table({"customer_sk": people["customer_sk"].take(pa.array(row)), "rank": pa.array(rank, pa.int32()),
                         "number": pa.array(item, pa.int32()), "score": pa.array(total, pa.float64())})
    return score


def recommend(purchases: DataFrame, customers: DataFrame, per_customer: int = 10,
              neighbours: int = 50) -> DataFrame:
    """``customer_sk, rank, product, score``: the best products each customer hasn't bought.

    ``purchases`` has ``customer_sk``, ``ticket`` and ``item``; rows without a
    customer still teach which products go together.  ``customers`` holds the
    distinct ``customer_sk`` to serve.  Best sellers fill the lists from a pool of
    ``neighbours`` products; ties go to the smaller product id.

    Customers are served in groups.  A group is sent the list of products like
    each product that anyone in it holds once, not once for every purchase.
    """
    spark = purchases.sparkSession
    numbers = _numbered(purchases.select("item").where(F.col("item").isNotNull()).distinct())
    taken = purchases.join(numbers, "item").select("customer_sk", "ticket", F.col("number").alias("item"))
    baskets = stored(taken.where(F.col("ticket").isNotNull()).select("ticket", "item").distinct(), "baskets")
    alike = stored(alike_products(baskets, neighbours).groupBy("item")
                   .agg(F.collect_list(F.struct("other", "likeness")).alias("alike")), "alike-products")
    popular = (baskets.groupBy("item").agg(F.count(F.lit(1)).alias("sold"))
               .orderBy(F.desc("sold"), "item").limit(neighbours).collect())
    held = (taken.where(F.col("customer_sk").isNotNull()).groupBy("customer_sk")
            .agg(F.collect_set("item").alias("held")))
    groups = _tasks(spark, purchases.count(), PURCHASES_PER_GROUP)
    served = stored(customers.join(held, "customer_sk", "left")
                    .withColumn("group", F.pmod(F.xxhash64("customer_sk"), F.lit(groups))), "served")
    needed = (served.select(F.col("group").alias("part"), F.explode("held").alias("item")).distinct()
              .join(alike, "item"))
    score = _scorer(np.array([r["item"] for r in popular], np.int32), np.array([r["sold"] for r in popular], np.int64),
                    per_customer)
    kind = customers.schema["customer_sk"].dataType.simpleString()
    ranked = served.groupBy("group").cogroup(needed.groupBy("part")).applyInArrow(
        score, f"customer_sk {kind}, rank int, number int, score double")
    return ranked.join(numbers, "number").select("customer_sk", "rank", F.col("item").alias("product"), "score")


def run_product_recommendations(spark: SparkSession, root: str) -> DataFrame:
    """Ten products for every customer."""
    store = distinct_fact(spark, root, "store_sales", ["ss_customer_sk"]).select(
        F.col("ss_customer_sk").alias("customer_sk"),
        F.concat(F.lit("s"), F.col("ss_ticket_number")).alias("ticket"), F.col("ss_item_sk").alias("item_sk"))
    web = distinct_fact(spark, root, "web_sales", ["ws_bill_customer_sk"]).select(
        "ws_bill_customer_sk", F.concat(F.lit("w"), F.col("ws_order_number")), "ws_item_sk")
    item = read_delivered(spark, root, "item").select(F.col("i_item_sk").alias("item_sk"), F.col("i_item_id").alias("item"))
    purchases = stored(store.union(web).join(item, "item_sk").drop("item_sk"), "purchases")
    customers = read_delivered(spark, root, "shopper").select(F.col("c_customer_sk").alias("customer_sk")).distinct()
    return recommend(purchases, customers)
