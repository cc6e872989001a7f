"""Stored totals against sums of all remaining lines, however the lines arrive."""

from decimal import Decimal

from shelfwise.plans.mart_totals import GROUP, apply_batch, lines_sold_between

SALE = ("channel string, item_sk long, order_number long, date_key long, category string, state string, "
        "net_paid decimal(7,2), net_profit decimal(7,2)")
RETURN = "channel string, item_sk long, order_number long, return_amt decimal(7,2), net_loss decimal(7,2)"
DAY = 2450815  # 1998-01-01


def sale(item, order, day=0, category="Toys", state="CA", paid="10.00"):
    return "store", item, order, None if day is None else DAY + day, category, state, paid and Decimal(paid), Decimal("1.00")


def back(item, order):
    return "store", item, order, Decimal("4.00"), None


def test_totals_follow_every_kind_of_change(spark, tmp_path):
    base = str(tmp_path / "totals")

    def apply(batch, sales=(), returns=(), deleted=None):
        rows = apply_batch(spark, base, batch, spark.createDataFrame(list(sales), SALE),
                           spark.createDataFrame(list(returns), RETURN), deleted).collect()
        return {tuple(r[g] if g != "month" or r[g] is None else r[g].isoformat()[:7] for g in GROUP[1:]):
                (r["lines"], r["returned_lines"], float(r["net_paid"]), float(r["return_amt"]), float(r["net_loss"])) for r in rows}

    toys, undated = ("1998-01", "Toys", "CA"), (None, None, None)
    first = [sale(1, 1), sale(1, 1), sale(2, 1, paid=None), sale(3, 1, None, None, None)]
    # The return of item 9 arrives before its sale, and waits.
    assert apply(0, first, [back(1, 1), back(9, 9)]) == {toys: (2, 1, 10.0, 4.0, 0.0), undated: (1, 0, 10.0, 0.0, 0.0)}
    later = [sale(9, 9, 40, "Garden", None)]
    want = {toys: (2, 2, 10.0, 8.0, 0.0), undated: (1, 0, 10.0, 0.0, 0.0), ("1998-02", "Garden", None): (1, 1, 10.0, 4.0, 0.0)}
    assert apply(1, later, [back(2, 1)]) == want
    assert apply(1, later, [back(2, 1)]) == want  # the same batch again, as after a stop
    assert apply(2, later, [back(2, 1)]) == want  # and delivered once more
    gone = lines_sold_between(spark, base, DAY, DAY + 30)
    del want[toys]
    assert apply(3, deleted=gone) == want
    assert apply(4, deleted=gone) == want
    # A deleted line that is sold again comes without its old return.
    assert apply(5, [sale(1, 1)]) == want | {toys: (1, 0, 10.0, 0.0, 0.0)}
