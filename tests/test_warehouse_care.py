"""Compaction, comparison, customer merges, power runs and recommendations."""

import glob
import math
import os
import random
import shutil
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shelfwise.operators import compaction as cp
from shelfwise.operators.compare import compare_tables
from shelfwise.operators.dedupe import distinct_rows
from shelfwise.plans import merge_shoppers as ms
from shelfwise.plans import power_run as pr
from shelfwise.plans import recommendations as rec
from shelfwise.plans.recommendations import recommend
from shelfwise.session import scratch_database
from shelfwise.sources.tables import read_delivered
from tests.compare import same_multiset


@pytest.fixture
def scattered(spark, tmp_path):
    """A table filled by four appends, with a NULL partition, a large and a settled one."""
    db, path = scratch_database("compact"), str(tmp_path / "table")
    rows = spark.range(4000).select(
        F.when(F.col("id") % 5 > 0, F.col("id") % 5).alias("day"), F.col("id"), F.lit("x").alias("note"))
    for turn in range(4):
        rows.where(F.col("id") % 4 == turn).coalesce(1).write.mode("append").partitionBy("day").parquet(path)
    spark.createDataFrame([(9, 1, "y")] * 2, "day long, id long, note string").coalesce(1).write.mode("append") \
        .partitionBy("day").parquet(path)
    spark.sql(f"CREATE DATABASE {db}")
    spark.sql(f"CREATE TABLE {db}.facts (id LONG, note STRING, day LONG) USING parquet PARTITIONED BY (day) "
              f"LOCATION '{path}'")
    spark.catalog.recoverPartitions(f"{db}.facts")
    return f"{db}.facts", path


def _files(path):
    return {f: os.stat(f).st_mtime_ns for f in glob.glob(f"{path}/day=*/*.parquet")}


def test_compaction_leaves_one_file_and_the_same_rows(spark, scattered):
    table, path = scattered
    before, files = Counter(map(tuple, spark.table(table).collect())), _files(path)
    got = {r[0]: tuple(r)[1:] for r in cp.compact_table(spark, table).collect()}
    assert got == {None: (800, 4, 1), 1: (800, 4, 1), 2: (800, 4, 1), 3: (800, 4, 1), 4: (800, 4, 1), 9: (2, 1, 1)}
    assert Counter(map(tuple, spark.table(table).collect())) == before
    settled = _files(path)
    assert {f for f in files if "day=9" in f} == {f for f in settled if "day=9" in f}
    cp.compact_table(spark, table)
    assert _files(path) == settled


def test_compaction_merges_rows_once_and_counts_files_by_listing(spark, scattered, monkeypatch):
    table, path = scattered
    # A file without rows beside a settled one doesn't count, and both stay.
    spark.table(table).drop("day").limit(0).coalesce(1).write.mode("append").parquet(f"{path}/day=9")
    files, merged, scans = _files(path), [], []
    pieces, counted = cp._in_pieces, cp.partition_files
    monkeypatch.setattr(cp, "_in_pieces", lambda *a: merged.append(1) or pieces(*a))
    monkeypatch.setattr(cp, "partition_files", lambda *a: scans.append(1) or counted(*a))
    got = {r[0]: tuple(r)[1:] for r in cp.compact_table(spark, table).collect()}
    assert got[9] == (2, 1, 1) and got[None] == got[1] == (800, 4, 1)
    assert {f for f in files if "day=9" in f} == {f for f in _files(path) if "day=9" in f}
    assert len(merged) == len(scans) == 1


def test_compaction_of_a_table_without_data(spark, tmp_path):
    db = scratch_database("empty")
    spark.sql(f"CREATE DATABASE {db}")
    spark.sql(f"CREATE TABLE {db}.facts (id LONG, day LONG) USING parquet PARTITIONED BY (day) LOCATION '{tmp_path}/none'")
    assert cp.compact_table(spark, f"{db}.facts").collect() == []


def test_large_partitions_keep_several_files(spark, scattered):
    table, _ = scattered
    size = cp.partition_files(spark, table).where("part = 1").first()["bytes"]
    got = {r[0]: tuple(r)[1:] for r in cp.compact_table(spark, table, int(size / 2.5)).collect()}
    assert got[1] == (800, 4, 4) or got[1] == (800, 4, 2)


def test_compaction_stopped_while_replacing_is_completed(spark, scattered):
    table, path = scattered
    before = Counter(map(tuple, spark.table(table).collect()))
    cp._copy(spark, table, cp.TARGET_BYTES, cp.partition_files(spark, table))
    # The stopped run had already removed two partitions' old files.
    shutil.rmtree(f"{path}/day=1")
    shutil.rmtree(f"{path}/day=__HIVE_DEFAULT_PARTITION__")
    cp.compact_table(spark, table)
    assert Counter(map(tuple, spark.table(table).collect())) == before


def test_comparison_pairs_equal_rows_one_to_one(spark, tmp_path):
    kind = "a long, b string"
    one = spark.createDataFrame([(1, "x"), (1, "x"), (1, "x"), (2, None), (3, "é"), (4, "A")], kind)
    two = spark.createDataFrame([(1, "x"), (2, None), (3, "e"), (4, "a"), (5, "")], kind)
    got = compare_tables(one, two, "t", str(tmp_path / "ab"))
    assert [tuple(r) for r in got.collect()] == [("t", 6, 5, 2, 4, 3)]
    left = {tuple(r) for r in spark.read.parquet(str(tmp_path / "ab")).collect()}
    assert left == {(1, "x", "first", 2), (3, "é", "first", 1), (4, "A", "first", 1),
                    (3, "e", "second", 1), (4, "a", "second", 1), (5, "", "second", 1)}
    assert tuple(compare_tables(two, one, "t", str(tmp_path / "ba")).first()) == ("t", 5, 6, 2, 3, 4)
    assert tuple(compare_tables(one, one, "t", str(tmp_path / "aa")).first()) == ("t", 6, 6, 6, 0, 0)


def test_comparison_counts_rows_while_it_pairs_them(spark, tmp_path):
    rows = spark.createDataFrame([(1, "x"), (1, "x"), (None, None)], "a long, b string")
    rows.write.parquet(str(tmp_path / "one"))
    rows.where("a > 1").write.parquet(str(tmp_path / "none"))
    one, none = (spark.read.parquet(str(tmp_path / n)) for n in ("one", "none"))
    for k, (first, second, counts) in enumerate([(one, one, (3, 3, 3, 0, 0)), (one, none, (3, 0, 0, 3, 0)),
                                                 (none, one, (0, 3, 0, 0, 3)), (none, none, (0, 0, 0, 0, 0))]):
        got = compare_tables(first, second, "t", str(tmp_path / f"d{k}"))
        assert tuple(got.first()) == ("t", *counts)
        assert not got.inputFiles()  # neither table is read again for its counts


def test_merged_shoppers_keep_every_line(spark, sf001, tmp_path):
    got = ms.merge_duplicate_shoppers(spark, sf001, str(tmp_path / "m")).cache()
    shopper = read_delivered(spark, sf001, "shopper")
    keys = dict(map(tuple, spark.read.parquet(str(tmp_path / "m/customer_keys")).collect()))
    assert got.columns == [*shopper.columns, "merged_rows", "store_lines", "web_lines"]
    assert got.agg(F.sum("merged_rows")).first()[0] == shopper.count() == len(keys)
    people = {}
    for row in sorted(shopper.collect(), key=lambda r: r.c_customer_sk):
        held = people.setdefault(keys[row.c_customer_sk], list(row))
        people[keys[row.c_customer_sk]] = [b if a is None else a for a, b in zip(held, row)]
    assert {tuple(r)[:-3] for r in got.collect()} == set(map(tuple, people.values()))
    for table, columns in ms.CUSTOMER_KEYS.items():
        fact = distinct_rows(read_delivered(spark, sf001, table), table)
        at = [fact.columns.index(c) for c in columns]
        expect = Counter(tuple(keys.get(v, v) if i in at else v for i, v in enumerate(r)) for r in fact.collect())
        assert Counter(map(tuple, spark.read.parquet(str(tmp_path / "m" / table)).collect())) == expect


def test_power_run_saves_each_report(spark, sf001):
    got = pr.run_benchmark_power_run(spark, sf001).collect()
    assert [(r.position, r.report) for r in got] == list(enumerate(pr.REPORTS, 1))
    assert all(r.seconds > 0 for r in got)
    database = max((d.name for d in spark.catalog.listDatabases("shelfwise_power_*")))
    for name in ("top_items_per_store", "category_class_rollup"):
        assert same_multiset(spark.table(f"{database}.{name}"), pr.REPORTS[name](spark, sf001))


def test_recommendations_follow_shared_baskets(spark):
    # Made-up baskets: a and b sell together, c and d sell together; e is bought alone.
    baskets = {1: "ab", 2: "ab", 3: "cd", 4: "cd", 5: "a", 6: "c", 7: "e", 8: "abcde"}
    buyers = {1: 10, 2: 11, 3: 12, 4: 13, 5: 14, 6: 15, 7: None, 8: 16}
    rows = [(buyers[t], str(t), i) for t, items in baskets.items() for i in items]
    purchases = spark.createDataFrame(rows + rows[:2], "customer_sk long, ticket string, item string")
    customers = spark.createDataFrame([(c,) for c in (14, 15, 16, 17)], "customer_sk long")
    got = {}
    for r in sorted(recommend(purchases, customers, per_customer=2).collect()):
        got.setdefault(r.customer_sk, []).append(r["product"])
    assert got[14][0] == "b" and got[15][0] == "d"
    assert 16 not in got                # has everything
    assert got[17] == ["a", "c"]        # best sellers


def test_recommendations_equal_a_plain_calculation_over_many_groups(spark, monkeypatch):
    # Made-up purchases of 40 products by 30 customers, a few of them without a customer.
    draw = random.Random(3)
    rows = [(draw.choice([None, *range(30)]), str(t), f"p{i:02d}") for t in range(120)
            for i in draw.sample(range(40), draw.randint(1, 6))]
    monkeypatch.setattr(rec, "PURCHASES_PER_GROUP", 20)
    got = {(r.customer_sk, r["rank"]): (r["product"], r.score) for r in recommend(
        spark.createDataFrame(rows, "customer_sk long, ticket string, item string"),
        spark.range(32).withColumnRenamed("id", "customer_sk"), per_customer=5, neighbours=4).collect()}
    holding = {p: {t for _, t, i in rows if i == p} for p in {r[2] for r in rows}}
    alike = {p: sorted((-len(a & b) / math.sqrt(len(a) * len(b)), q) for q, b in holding.items() if q != p and a & b)[:4]
             for p, a in holding.items()}
    popular = dict(sorted(((p, len(t)) for p, t in holding.items()), key=lambda x: (-x[1], x[0]))[:4])
    want = {}
    for c in range(32):
        own, score = {i for who, _, i in rows if who == c}, Counter(dict.fromkeys(popular, 0))
        for p in sorted(own):
            for less, q in alike[p]:
                score[q] -= less
        best = sorted((-round(x, 9), -popular.get(q, 0), q) for q, x in score.items() if q not in own)[:5]
        want |= {(c, k): (q, -x) for k, (x, _, q) in enumerate(best, 1)}
    assert {k: p for k, (p, _) in got.items()} == {k: p for k, (p, _) in want.items()}
    assert {k: x for k, (_, x) in got.items()} == pytest.approx({k: x for k, (_, x) in want.items()}, abs=1e-8)


def test_pairs_travel_as_one_row_an_item():
    pairs = pa.RecordBatch.from_pydict({"a": pa.array([0, 0, 1] * 500, pa.int32()), "size_a": [900, 900, 800] * 500,
                                        "b": pa.array([1, 2, 2] * 500, pa.int32()), "size_b": [800, 700, 700] * 500})
    assert [r for b in rec._tally(iter([pairs, pairs])) for r in b.to_pylist()] == [
        {"item": 0, "size": 900, "other": [1, 2], "other_size": [800, 700], "both": [1000, 1000]},
        {"item": 1, "size": 800, "other": [0, 2], "other_size": [900, 700], "both": [1000, 1000]},
        {"item": 2, "size": 700, "other": [0, 1], "other_size": [900, 800], "both": [1000, 1000]}]
