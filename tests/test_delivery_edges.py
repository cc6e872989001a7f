"""Malformed deliveries, exact row counts, task counts and half-written markers.  All lines here are made up."""

from pyspark.sql import functions as F

from shelfwise.plans.warehouse import MARKER_DIR, marker_matches
from shelfwise.schema import DELIVERED
from shelfwise.session import JIT_METHOD_LIMIT
from shelfwise.sources.delimited import load_delimited, to_delimited
from shelfwise.sources.generate.dimensions import gen_customer
from shelfwise.sources.generate.scaling import dimension_rows
from shelfwise.sources.tables import read_delivered


def test_malformed_lines_reach_the_rejects(spark, sf001, tmp_path):
    spec = DELIVERED["store_returns"]
    lines = [r[0] for r in to_delimited(read_delivered(spark, sf001, "store_returns").limit(5)).collect()]
    money = spec.columns.index("sr_fee")
    precise = lines[0].split("|")
    precise[money] = "2.345"
    bad = ["1|2|", "", "|".join(precise), lines[1] + "9|9|"]
    (tmp_path / "in.txt").write_text("\n".join(lines + bad) + "\n")
    got = load_delimited(spark, str(tmp_path / "in.txt"), spec, str(tmp_path / "out"), str(tmp_path / "bad"))
    assert got.count() == 5
    assert sorted(r[0] for r in spark.read.text(str(tmp_path / "bad")).collect()) == sorted(bad)


def test_lines_are_parsed_by_compiled_methods(spark, sf001, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.codegen.hugeMethodLimit", "65535")  # Spark's default
    sales = read_delivered(session, sf001, "store_sales")
    to_delimited(sales).write.text(str(tmp_path / "in"))
    got = load_delimited(session, str(tmp_path / "in"), DELIVERED["store_sales"], str(tmp_path / "out"),
                         str(tmp_path / "bad"))
    assert got.count() == sales.count()
    assert session.conf.get("spark.sql.codegen.hugeMethodLimit") == JIT_METHOD_LIMIT


def test_rows_shrink_exactly_and_tasks_follow_rows(spark):
    assert dimension_rows("customer", 0.07) == 7000
    assert gen_customer(spark, 1000).rdd.getNumPartitions() >= 10


def test_half_written_marker_counts_for_nothing(spark, tmp_path):
    (tmp_path / MARKER_DIR).mkdir(parents=True)
    assert not marker_matches(spark, str(tmp_path), "store", 1, "parquet", 42, "flat")
