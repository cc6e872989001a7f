"""Plan shapes of generators, and the pipeline steps run on their own."""

import uuid

import pytest

from shelfwise.operators import catalog as cat
from shelfwise.operators.stats import table_statistics
from shelfwise.plans import jobs
from shelfwise.plans.warehouse import build_warehouse, resume_warehouse
from shelfwise.schema import DELIVERED, DELIVERED_FACTS
from shelfwise.sources.generate import generate_table
from shelfwise.sources.tables import read_delivered


@pytest.mark.parametrize("name", ["store_sales", "web_returns", "inventory", "item", "date_dim",
                                  "customer_demographics"])
def test_generators_have_no_shuffle_or_python(spark, name):
    plan = generate_table(spark, name, 0.002)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    assert "Python" not in plan and "ArrowEval" not in plan and "BatchEval" not in plan


def test_table_statistics_match_counts(spark, sf001, tmp_path):
    db = f"ts_{uuid.uuid4().hex[:8]}"
    names = ["store_sales", "item"]
    cat.publish_tables(spark, db, {n: f"{sf001}/{n}.parquet" for n in names}, DELIVERED,
                       location=str(tmp_path / "db"), make_current=False)
    got = {r[0]: (r[1], r[2]) for r in table_statistics(spark, db, names).collect()}
    for n in names:
        assert got[n][0] == read_delivered(spark, sf001, n).count()
        assert got[n][1] > 0


def test_partition_discovery_counts(spark, sf001):
    got = {r[0]: (r[1], r[2]) for r in jobs.run_catalog_discover_partitions(spark, sf001).collect()}
    for name in DELIVERED_FACTS:
        df = read_delivered(spark, sf001, name)
        key = jobs.PARTITION_KEYS[name]
        assert got[name] == (df.select(key).distinct().count(), df.count()), name


def test_build_then_resume_keeps_finished_tables(spark, tmp_path):
    root = str(tmp_path / "wh")
    tables = ["store", "item", "store_sales", "date_dim"]
    report = {r[0]: (r[1], r[2]) for r in build_warehouse(
        spark, root, 0.001, database_prefix=f"b{uuid.uuid4().hex[:6]}_", tables=tables).collect()}
    assert report["store_sales"][1] == "ss_sold_date_sk" and report["item"][1] is None
    assert report["store_sales"][0] == generate_table(spark, "store_sales", 0.001).count()
    import os
    dataset = os.path.join(root, "SourceFiles0p001GB_parquet")
    before = sorted(os.listdir(os.path.join(dataset, "store_sales")))
    resumed = {r[0]: r[1] for r in resume_warehouse(
        spark, root, 0.001, database_prefix=f"r{uuid.uuid4().hex[:6]}_").collect()}
    assert len(resumed) == 24
    assert all(resumed[t] == "kept" for t in tables)
    assert sum(a == "regenerated" for a in resumed.values()) == 20
    assert sorted(os.listdir(os.path.join(dataset, "store_sales"))) == before
    again = {r[0]: r[1] for r in resume_warehouse(
        spark, root, 0.001, database_prefix=f"r{uuid.uuid4().hex[:6]}_").collect()}
    assert all(a == "kept" for a in again.values())
    spark.catalog.setCurrentDatabase("default")


def test_table_filter_writes_only_listed_tables(spark, tmp_path):
    import os
    target = str(tmp_path / "filtered")
    got = dict(jobs.generate_and_write(spark, target, 0.002, ["store", "store_returns"]).collect())
    assert sorted(os.listdir(target)) == ["store", "store_returns"]
    assert got == {"store": generate_table(spark, "store", 0.002).count(),
                   "store_returns": generate_table(spark, "store_returns", 0.002).count()}
    bad = str(tmp_path / "bad")
    with pytest.raises(ValueError):
        jobs.generate_and_write(spark, bad, 0.002, ["store", "stores"])
    assert not os.path.exists(bad)


def test_command_line_lists_table_sizes(spark, capsys):
    from shelfwise.__main__ import main
    main(["tables", "--sf", "0.002"])
    out = capsys.readouterr().out
    assert "store_sales" in out and "1920800" in out


def test_bucketed_sales_and_returns_join_without_shuffle(spark, sf01, tmp_path):
    from shelfwise.operators.dedupe import distinct_rows
    from shelfwise.operators.writers import write_bucketed
    from shelfwise.plans.returns_reports import store_return_lag_buckets
    db = f"bk_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {db} LOCATION '{tmp_path / 'db'}'")
    write_bucketed(read_delivered(spark, sf01, "store_sales"), f"{db}.store_sales",
                   str(tmp_path / "ss"), ["ss_item_sk", "ss_ticket_number"], 8)
    write_bucketed(read_delivered(spark, sf01, "store_returns"), f"{db}.store_returns",
                   str(tmp_path / "sr"), ["sr_item_sk", "sr_ticket_number"], 8)
    import os
    assert len([f for f in os.listdir(tmp_path / "ss") if f.endswith(".parquet")]) == 8
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        ss = distinct_rows(spark.table(f"{db}.store_sales").where(
            "ss_sold_date_sk IS NOT NULL AND ss_store_sk IS NOT NULL"), "store_sales")
        sr = distinct_rows(spark.table(f"{db}.store_returns").where(
            "sr_returned_date_sk IS NOT NULL"), "store_returns")
        report = store_return_lag_buckets(ss, sr)
        plan = report._jdf.queryExecution().executedPlan().toString()
        below_join = plan.split("SortMergeJoin", 1)[1]
        assert "Exchange" not in below_join
        from shelfwise.plans.returns_reports import run_store_return_lag_buckets
        from tests.compare import same_multiset
        assert same_multiset(report, run_store_return_lag_buckets(spark, sf01))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)


def test_build_with_bucketed_facts(spark, tmp_path):
    from shelfwise.operators.dedupe import distinct_rows
    prefix = f"bb{uuid.uuid4().hex[:6]}_"
    report = {r[0]: r[1] for r in build_warehouse(
        spark, str(tmp_path / "wh"), 0.002, database_prefix=prefix,
        tables=["store_sales", "store_returns", "item"], bucket_facts=4).collect()}
    db = f"{prefix}0p002gb"
    assert report["store_sales"] == generate_table(spark, "store_sales", 0.002).count()
    info = {r[0]: r[1] for r in spark.sql(f"DESCRIBE TABLE EXTENDED `{db}`.store_returns").collect()}
    assert info.get("Num Buckets") == "4"
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        ss = distinct_rows(spark.table(f"`{db}`.store_sales"), "store_sales")
        sr = distinct_rows(spark.table(f"`{db}`.store_returns"), "store_returns")
        j = sr.join(ss, (sr.sr_item_sk == ss.ss_item_sk) & (sr.sr_ticket_number == ss.ss_ticket_number))
        plan = j._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "Exchange" not in plan
        assert j.count() == sr.count()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
        spark.catalog.setCurrentDatabase("default")
