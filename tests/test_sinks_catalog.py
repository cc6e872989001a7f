"""Round trips through every sink and layout, catalog publication, statistics and manifests."""

import datetime as dt
import decimal
import os
import uuid

import pytest

from shelfwise.functions.conversions import dates_to_string, decimals_to_double, drop_null_partition
from shelfwise.operators import catalog as cat
from shelfwise.operators.preview import preview
from shelfwise.operators.stats import analyze_tables, catalog_column_stats, profile
from shelfwise.operators.writers import files_per_partition, write_bucketed, write_table
from shelfwise.schema import DELIVERED, TableSpec
from shelfwise.sources.tables import read_delivered, read_layout
from tests.compare import assert_same_rows

SPEC = TableSpec("edge", "k bigint, txt string, amt decimal(7,2), d date, dk bigint", ("k",), "dk")

# Made-up edge rows for the round trips: spaces, quotes, delimiters, line
# breaks, accents, empty strings and NULLs.
EDGE_ROWS = [
    (1, " leading", decimal.Decimal("1.50"), dt.date(1999, 3, 1), 2451239),
    (2, "trailing ", decimal.Decimal("-0.01"), None, 2451239),
    (3, "", decimal.Decimal("99999.99"), dt.date(2000, 2, 29), None),
    (4, None, None, dt.date(1998, 1, 2), None),
    (5, 'quote " and, comma', decimal.Decimal("0.00"), dt.date(2003, 1, 2), 2452642),
    (6, "line\nbreak|pipe", decimal.Decimal("12.34"), dt.date(2001, 12, 31), 2452275),
    (7, "Zoë Muñoz ÅÄÖ", decimal.Decimal("7.00"), dt.date(1970, 1, 1), 2452275),
    (9, "\u2400", decimal.Decimal("1.00"), None, 2451239),
    (10, "\u2400\u2400", None, None, 2451239),
    (8, "\\N", decimal.Decimal("3.33"), dt.date(1999, 3, 1), 2451239),
]


@pytest.fixture()
def edge(spark):
    return spark.createDataFrame(EDGE_ROWS, SPEC.schema)


@pytest.fixture()
def target(tmp_path):
    return str(tmp_path / f"t-{uuid.uuid4().hex[:6]}")


@pytest.mark.parametrize("fmt", ["parquet", "csv", "json", "orc"])
@pytest.mark.parametrize("partitioned", [False, True])
def test_round_trip(spark, edge, target, fmt, partitioned):
    write_table(edge, target, fmt, partition_by="dk" if partitioned else None)
    back = read_layout(spark, target, SPEC, fmt)
    assert back.columns == SPEC.columns
    assert_same_rows([tuple(r) for r in back.collect()], EDGE_ROWS)


def test_partitioned_has_null_partition_and_clustered_one_file(spark, edge, target):
    write_table(edge, target, partition_by="dk", cluster=True)
    names = sorted(os.listdir(target))
    assert "dk=__HIVE_DEFAULT_PARTITION__" in names
    counts = {r[0]: (r[1], r[2]) for r in files_per_partition(spark, target, SPEC.schema, "dk").collect()}
    assert counts[None] == (2, 1) and counts[2451239] == (5, 1) and all(v[1] == 1 for v in counts.values())


def test_overwrite_replaces_and_ignore_keeps(spark, edge, target):
    write_table(edge, target, partition_by="dk")
    write_table(edge.where("k <= 2"), target)
    assert not any(n.startswith("dk=") for n in os.listdir(target))
    assert read_layout(spark, target, SPEC).count() == 2
    write_table(edge, target, overwrite=False)
    assert read_layout(spark, target, SPEC).count() == 2


def test_type_switches(spark, edge):
    d = decimals_to_double(edge)
    assert dict(d.dtypes)["amt"] == "double" and dict(d.dtypes)["dk"] == "bigint"
    s = dates_to_string(edge)
    assert dict(s.dtypes)["d"] == "string"
    assert s.where("k = 1").first().d == "1999-03-01" and s.where("k = 2").first().d is None
    assert drop_null_partition(edge, "dk").count() == 8
    assert drop_null_partition(edge.drop("dk"), "dk").count() == 10


def test_publish_reregister_and_preview(spark, sf001, tmp_path):
    db = f"t_{uuid.uuid4().hex[:8]}"
    base = str(tmp_path / "wh")
    ss = read_delivered(spark, sf001, "store_sales")
    write_table(ss, f"{base}/store_sales", partition_by="ss_sold_date_sk")
    write_table(read_delivered(spark, sf001, "item"), f"{base}/item")
    report = cat.publish_tables(spark, db, {"store_sales": f"{base}/store_sales", "item": f"{base}/item"},
                                DELIVERED, partition_columns={"store_sales": "ss_sold_date_sk"},
                                location=f"{base}/_db")
    got = {r[0]: (r[1], r[2]) for r in report.collect()}
    assert got == {"store_sales": (1372, True), "item": (48, False)}
    assert spark.catalog.currentDatabase() == db
    spark.sql(f"CREATE TABLE `{db}`.managed_copy USING parquet AS SELECT * FROM `{db}`.item")
    assert cat.reregister_table(spark, f"`{db}`.managed_copy") == "refused"
    assert cat.reregister_table(spark, f"`{db}`.store_sales") == "reregistered"
    assert spark.table(f"`{db}`.store_sales").count() == 1372
    plan = spark.table(f"`{db}`.store_sales").where("ss_sold_date_sk = 2451545")._jdf \
        .queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "ss_sold_date_sk" in plan
    first = preview(spark, f"`{db}`.item", 5, ["i_item_sk"]).collect()
    assert [r.i_item_sk for r in first] == [1, 2, 3, 4, 5]
    assert preview(spark, f"`{db}`.store_sales").count() == 100
    spark.catalog.setCurrentDatabase("default")


def test_temp_views_replace_without_error(spark, sf001):
    paths = {"item": f"{sf001}/item.parquet", "store": f"{sf001}/store.parquet"}
    for _ in range(2):
        got = dict(cat.register_temp_views(spark, paths, DELIVERED, prefix="tv_").collect())
    assert got == {"tv_item": 48, "tv_store": 12}


def test_statistics_and_exact_profile(spark, odd, tmp_path):
    db = f"s_{uuid.uuid4().hex[:8]}"
    cat.publish_tables(spark, db, {"shopper": f"{odd}/shopper.parquet"}, DELIVERED,
                       location=str(tmp_path / "db"), make_current=False)
    analyze_tables(spark, db, ["shopper"])
    stats = {r.column_name: r for r in catalog_column_stats(spark, f"`{db}`.shopper", "shopper").collect()}
    prof = {r.column_name: r for r in profile(spark.table(f"`{db}`.shopper"), "shopper").collect()}
    for col, p in prof.items():
        s = stats[col]
        assert s.null_count == p.null_count
        if p.distinct_count:
            assert abs(s.distinct_estimate - p.distinct_count) <= 0.1 * p.distinct_count
        if s.max_length is not None:
            assert s.max_length == p.max_length
    import duckdb
    d = duckdb.sql(f"""SELECT COUNT(*), COUNT(*) - COUNT(c_email_address), COUNT(DISTINCT c_email_address),
        MIN(c_email_address), MAX(c_email_address), MAX(length(c_email_address))
        FROM '{odd}/shopper.parquet'""").fetchall()[0]
    p = prof["c_email_address"]
    assert (p.row_count, p.null_count, p.distinct_count, p.min_value, p.max_value, p.max_length) == d


def test_republishing_refuses_a_database_with_managed_tables(spark, sf001, tmp_path):
    db = f"m_{uuid.uuid4().hex[:8]}"
    paths = {"item": f"{sf001}/item.parquet"}
    cat.publish_tables(spark, db, paths, DELIVERED, location=str(tmp_path / "db"), make_current=False)
    assert dict(cat.publish_tables(spark, db, paths, DELIVERED, location=str(tmp_path / "db"),
                                   make_current=False).select("table_name", "row_count").collect()) == {"item": 48}
    spark.sql(f"CREATE TABLE `{db}`.kept USING parquet AS SELECT 1 AS x")
    with pytest.raises(ValueError):
        cat.publish_tables(spark, db, paths, DELIVERED, location=str(tmp_path / "db"), make_current=False)
    assert spark.table(f"`{db}`.kept").count() == 1


@pytest.mark.parametrize("table", ["store_sales", "item", "customer_address"])
def test_profile_matches_sql_for_every_column(spark, odd, table):
    import duckdb
    df = read_delivered(spark, odd, table)
    got = {r.column_name: r for r in profile(df, table).collect()}
    path = f"{odd}/{table}.parquet"
    for f in df.schema.fields:
        c = f.name
        is_str = f.dataType.simpleString() == "string"
        length = f"MAX(length({c}))" if is_str else "NULL"
        rows, nulls, distinct, lo, hi, ln = duckdb.sql(
            f"SELECT COUNT(*), COUNT(*) - COUNT({c}), COUNT(DISTINCT {c}), "
            f"CAST(MIN({c}) AS VARCHAR), CAST(MAX({c}) AS VARCHAR), {length} FROM '{path}'").fetchall()[0]
        r = got[c]
        assert (r.row_count, r.null_count, r.distinct_count, r.max_length) == (rows, nulls, distinct, ln), c
        assert (r.min_value, r.max_value) == (lo, hi), c


def test_reregistering_keeps_format_options_and_buckets(spark, edge, target):
    db = f"r_{uuid.uuid4().hex[:8]}"
    cat.rebuild_database(spark, db, f"{target}/_db")
    write_table(edge, f"{target}/text", "csv")
    cat.register_external_table(spark, db, "text", f"{target}/text", SPEC, "csv")
    write_bucketed(edge, f"`{db}`.bucketed", f"{target}/bucketed", ["k"], 3)
    for name in ("text", "bucketed"):
        before = spark.sql(f"SHOW CREATE TABLE `{db}`.{name}").first()[0]
        assert cat.reregister_table(spark, f"`{db}`.{name}") == "reregistered"
        assert spark.sql(f"SHOW CREATE TABLE `{db}`.{name}").first()[0] == before
        assert spark.table(f"`{db}`.{name}").count() == len(EDGE_ROWS)
    assert "INTO 3 BUCKETS" in before
