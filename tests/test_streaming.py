"""Streaming ingest survives a stop and restart without loss or double counting."""


from pyspark.sql import functions as F

from tests.compare import same_multiset

from shelfwise.operators.dedupe import distinct_rows
from shelfwise.schema import DELIVERED
from shelfwise.sources.tables import read_delivered
from shelfwise.streaming.matching import match_returns, matched_returns
from shelfwise.streaming.ingest import current_revenue, daily_revenue, daily_store_revenue, ingest_store_sales


def _landing(spark, root, path, files=5):
    read_delivered(spark, root, "store_sales").repartition(files).write.parquet(path)


def test_ingest_restart_equals_distinct_rows(spark, odd, tmp_path):
    src, sink, ck = (str(tmp_path / n) for n in ("src", "sink", "ck"))
    _landing(spark, odd, src)
    ingest_store_sales(spark, src, sink, ck, files_per_batch=1, max_batches=2)
    ingest_store_sales(spark, src, sink, ck, files_per_batch=1)
    ingest_store_sales(spark, src, sink, ck, files_per_batch=1)
    got = spark.read.schema(DELIVERED["store_sales"].schema).parquet(sink)
    expect = distinct_rows(read_delivered(spark, odd, "store_sales"), "store_sales").checkpoint()
    assert got.count() == expect.count()
    assert same_multiset(got, expect)


def test_daily_revenue_equals_batch_aggregate(spark, odd, tmp_path):
    src, res, ck = (str(tmp_path / n) for n in ("src", "res", "ck"))
    _landing(spark, odd, src)
    daily_store_revenue(spark, src, res, ck, files_per_batch=2, max_batches=1)
    daily_store_revenue(spark, src, res, ck, files_per_batch=2)
    got = current_revenue(spark, res)
    expect = daily_revenue(distinct_rows(read_delivered(spark, odd, "store_sales"), "store_sales"))
    assert same_multiset(got, expect)


def test_returns_match_sales_however_they_arrive(spark, odd, tmp_path):
    sales, back, res, ck = (str(tmp_path / n) for n in ("sales", "back", "res", "ck"))
    _landing(spark, odd, sales, 3)
    # Returns come in more files than sales, so the last arrive after all sales.
    read_delivered(spark, odd, "store_returns").repartition(5).write.parquet(back)
    match_returns(spark, sales, back, res, ck, files_per_batch=1, max_batches=2)
    pending = matched_returns(spark, res).where("not matched").count()
    match_returns(spark, sales, back, res, ck, files_per_batch=1)
    got = matched_returns(spark, res)
    sold = distinct_rows(read_delivered(spark, odd, "store_sales"), "store_sales").withColumn("matched", F.lit(True))
    expect = (distinct_rows(read_delivered(spark, odd, "store_returns"), "store_returns")
              .join(sold, (F.col("sr_item_sk") == F.col("ss_item_sk"))
                    & (F.col("sr_ticket_number") == F.col("ss_ticket_number")), "left")
              .withColumn("matched", F.coalesce("matched", F.lit(False))).select(got.columns))
    assert same_multiset(got, expect)
    assert pending > got.where("not matched").count()
