"""Reports over both channels equal their reference SQL."""

import pytest

from shelfwise.plans import cross_channel as cc
from shelfwise.plans import inventory_reports as inv
from tests.compare import check_against_sql

CASES = [
    (cc.run_customer_cohort_retention, cc.CUSTOMER_COHORT_RETENTION_SQL),
    (cc.run_cumulative_channel_crossover, cc.CUMULATIVE_CHANNEL_CROSSOVER_SQL),
    (cc.run_build_sales_mart, cc.BUILD_SALES_MART_SQL),
    (inv.run_web_orders_above_stock, inv.WEB_ORDERS_ABOVE_STOCK_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_report_matches_sql(spark, request, which, fn, sql):
    root = request.getfixturevalue(which)
    check_against_sql(fn(spark, root), sql, root)
