"""Builds that keep existing tables, convert, partition or only make views, on a few small tables."""

import os
import uuid

from shelfwise.operators.catalog import publish_tables
from shelfwise.operators.writers import write_table
from shelfwise.plans import builds
from shelfwise.plans import warehouse as wh
from shelfwise.plans.jobs import written_tables
from shelfwise.schema import GENERATED
from shelfwise.sources.generate import generate_table
from tests.compare import same_multiset

TABLES = ["store", "item", "store_returns"]
SF = 0.001


def files_of(path):
    return {os.path.join(d, f): open(os.path.join(d, f), "rb").read() for d, _, names in os.walk(path) for f in names}


def test_missing_tables_are_built_and_others_kept(spark, tmp_path):
    root, prefix = str(tmp_path), f"b{uuid.uuid4().hex[:8]}_"
    dataset = wh.dataset_root(root, SF, "parquet")
    wh.build_tables(spark, dataset, ["item"], 0.002, "parquet", 7, None, False, False, False, False, False)
    before = files_of(f"{dataset}/item")

    def run():
        done = builds.build_missing_tables(spark, root, SF, database_prefix=prefix, tables=TABLES)
        return {r[0]: r[1] for r in done.collect()}

    assert run() == {"store": "created", "item": "kept", "store_returns": "created"}
    assert files_of(f"{dataset}/item") == before
    assert set(run().values()) == {"kept"}
    views = {r.view_name: r for r in builds.build_session_views(spark, f"{root}/v", SF, tables=TABLES).collect()}
    name = wh.database_name(prefix, SF)
    assert views["store_returns"].column_count == len(spark.table("store_returns").columns)
    assert same_multiset(spark.table("store_returns"), spark.table(f"`{name}`.store_returns"))
    for view in TABLES:
        spark.catalog.dropTempView(view)


def test_partitioned_build_converts_in_place(spark, tmp_path):
    root, prefix = str(tmp_path), f"p{uuid.uuid4().hex[:8]}_"
    layout = {r.table_name: r for r in builds.build_partitioned(spark, root, SF, prefix, TABLES).collect()}
    fact = layout["store_returns"]
    assert fact.partition_column == "sr_returned_date_sk" and fact.files_one_date == 1
    assert fact.file_count == fact.partition_count > 1 and layout["item"].partition_count is None
    got = {r.table_name: r for r in builds.convert_built_warehouse(spark, root, SF, prefix, TABLES,
                                                                   exclude=("store",)).collect()}
    assert {t: r.converted for t, r in got.items()} == {"store": False, "item": True, "store_returns": True}
    assert got["store"].manifest_rows is None
    for name, r in got.items():
        assert r.row_count == r.statistics_rows == layout[name].row_count and r.file_count == layout[name].file_count
        assert not r.converted or (r.manifest_files, r.manifest_rows) == (r.file_count, r.row_count)
    spark.catalog.setCurrentDatabase("default")


def test_layout_takes_dates_from_the_catalog(spark, tmp_path, monkeypatch):
    database, key = f"l{uuid.uuid4().hex[:8]}", "sr_returned_date_sk"
    names = ["store_returns", "web_returns"]
    rows = generate_table(spark, "store_returns", SF).limit(3).drop(key)
    dated = rows.crossJoin(spark.createDataFrame([(2452000,), (2451000,), (None,)], f"{key} int"))
    write_table(dated, f"{tmp_path}/store_returns", partition_by=key, cluster=True)
    write_table(generate_table(spark, "web_returns", SF).limit(0), f"{tmp_path}/web_returns",
                partition_by="wr_returned_date_sk", cluster=True)
    publish_tables(spark, database, {n: f"{tmp_path}/{n}" for n in names}, GENERATED,
                   partition_columns={n: GENERATED[n].partition_column for n in names},
                   location=f"{tmp_path}/database", make_current=False)
    run, asked = type(spark).sql, []
    monkeypatch.setattr(type(spark), "sql", lambda self, text, *a, **k: asked.append(text) or run(self, text, *a, **k))
    got = {r[0]: tuple(r)[1:] for r in builds.layout_report(spark, database, str(tmp_path), names).collect()}
    assert got == {"store_returns": (key, 9, 3, 3, 1), "web_returns": ("wr_returned_date_sk", 0, None, 0, 0)}
    assert len([a for a in asked if a.startswith("SHOW PARTITIONS")]) == 2


def test_written_tables_count_files_without_rows(spark, tmp_path):
    reason = generate_table(spark, "reason", 0.001)
    reason.coalesce(1).write.parquet(str(tmp_path / "reason"))
    reason.limit(0).write.mode("append").parquet(str(tmp_path / "reason"))
    assert tuple(written_tables(spark, str(tmp_path), ["reason"]).first()) == ("reason", reason.count(), 2)


def test_analysis_reads_every_file_once(spark, tmp_path, monkeypatch):
    from shelfwise.operators.stats import analyze_table, catalog_table_stats
    spark.range(7).write.option("path", str(tmp_path / "rows")).saveAsTable("analysed_once")
    run, scans = type(spark).sql, []
    monkeypatch.setattr(type(spark), "sql", lambda self, text, *a, **k: scans.append(text) or run(self, text, *a, **k))
    analyze_table(spark, "analysed_once")
    assert len([s for s in scans if "ANALYZE" in s and "NOSCAN" not in s]) == 1
    assert catalog_table_stats(spark, "analysed_once")[0] == 7
