"""Files laid out for filters, and elasticities against a regression with one column for every product and month."""

import numpy as np
from pyspark.sql import functions as F

from shelfwise.operators.catalog import rebuild_database
from shelfwise.operators.layout import even_splits, files_read, write_for_filters
from shelfwise.plans.elasticity import price_elasticity
from shelfwise.session import scratch_database
from tests.compare import same_multiset


def test_filters_skip_files_and_rows_stay(spark, tmp_path):
    # A third of the rows share one value of a; some values are missing, and rows repeat.
    rows = spark.range(6000).select(
        F.when(F.col("id") % 3 == 0, 7).when(F.col("id") % 50 == 1, None).otherwise(F.col("id") * 37 % 500).alias("a"),
        (F.col("id") * 101 % 900).alias("b"), (F.col("id") % 40).cast("int").alias("c"), F.lit("x").alias("__note"))
    rows = rows.union(rows.limit(50))
    database = scratch_database("layout")
    rebuild_database(spark, database, str(tmp_path / "database"))
    write_for_filters(rows, f"`{database}`.t", str(tmp_path / "t"), ["a", "b", "c"], 27)
    table = spark.table(f"`{database}`.t")
    assert table.schema.simpleString() == rows.schema.simpleString() and same_multiset(table, rows)
    sizes = [r[1] for r in table.groupBy(F.col("_metadata.file_path")).count().collect()]
    assert len(sizes) == 27 and max(sizes) < 1.5 * min(sizes)
    got = {r.column_name: r for r in files_read(table, ["a", "b", "c"]).collect()}
    spans = table.groupBy(F.col("_metadata.file_path")).agg(F.min("b"), F.max("b")).collect()
    values = [r[0] for r in table.select("b").distinct().collect()]
    assert abs(got["b"].mean_files_read - np.mean([sum(lo <= v <= hi for _, lo, hi in spans) for v in values])) < 1e-9
    assert all(r.files == 27 and r.mean_files_read <= 13.5 for r in got.values()) and got["c"].distinct_values == 40


def test_splits_multiply_to_the_number_of_files():
    assert even_splits(64, 3) == [4, 4, 4]
    assert all(np.prod(even_splits(n, 3)) == n for n in (1, 7, 12, 60, 100))


def brute(rows):
    """Least squares with one dummy a product and month."""
    products, months = sorted({r[1] for r in rows}), sorted({r[2] for r in rows})
    x = np.array([[np.log(r[4])] + [r[1] == p for p in products] + [r[2] == m for m in months] for r in rows], float)
    y = np.log([float(r[3]) for r in rows])
    others, rank = np.linalg.matrix_rank(x[:, 1:]), np.linalg.matrix_rank(x)
    if rank == others:
        return len(rows), len(products), None, None
    fit = np.linalg.lstsq(x, y, rcond=None)[0]
    free = len(rows) - rank
    error = np.sqrt(((y - x @ fit) ** 2).sum() / free * np.linalg.pinv(x.T @ x)[0, 0]) if free else None
    return len(rows), len(products), fit[0], error


def test_elasticity_matches_plain_regression(spark):
    rng, rows = np.random.default_rng(4), []
    for category, products, share in (("wide", 30, 0.6), ("gaps", 6, 0.3), ("one", 1, 1.0)):
        for p in range(products):
            for month in range(24000, 24012):
                if rng.random() < share:
                    price = float(np.exp(rng.normal(2, 0.4)))
                    rows.append((category, f"p{p}", month, int(2000 * price ** -1.3 * rng.uniform(0.8, 1.2)) + 1, price))
    rows += [("flat", f"p{p}", 24000 + m, 5 + m * p, 3.0) for p in range(3) for m in range(4)]
    rows += [("exact", p, 24000 + m, u, v) for p, m, u, v in (("a", 0, 9, 2.0), ("a", 1, 5, 3.0), ("b", 0, 7, 2.0), ("b", 1, 7, 2.5))]
    df = spark.createDataFrame(rows, "category string, product string, month int, units long, price double")
    got = {r.i_category: tuple(r)[1:] for r in price_elasticity(df.repartition(3)).collect()}
    for category in {r[0] for r in rows}:
        for a, b in zip(got[category], brute([r for r in rows if r[0] == category]), strict=True):
            assert a == b or abs(a - b) < 1e-6, (category, got[category])
    assert price_elasticity(df.limit(0)).count() == 0
