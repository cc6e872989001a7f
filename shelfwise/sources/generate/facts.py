"""Fact generators: sales lines, their returns, and weekly inventory.

A sale line is one element of ``explode(sequence(1, lines))`` over a range of
ticket or order numbers; order-level attributes are draws keyed on the order
number and line-level ones on ``order * 16 + line``.  Items on an order are
``(start + line) mod business_keys``, so no item repeats within it; the
surrogate key is the version of that product in force on the sale date.
Prices are computed in integer cents and converted to ``decimal(7,2)`` at the
end, so every pricing identity holds exactly.  Returns rebuild the same lines
(same draws, no read of the sales output), keep about a tenth, and NULLs are
masked last, after returns are derived.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.dates import key_of
from shelfwise.functions.draws import below, between, chance, hash_of
from shelfwise.sources.generate.common import (
    FIRST_SALE_KEY, LAST_SALE_KEY, conform, in_force, mask_nulls, money, tax_percent)
from shelfwise.sources.generate.scaling import (
    FIXED, INVENTORY_WEEKS, LINES_PER_ORDER, default_partitions, dimension_rows, order_count)

J = F.col
RETURN_RATE = 0.10


def _season_weight(day: dt.date) -> int:
    """Relative daily sales volume: low January-July, higher August-October,
    highest November-December."""
    return 1 if day.month <= 7 else 2 if day.month <= 10 else 3


def _season_runs() -> list[tuple[int, int, int]]:
    """(first offset, last offset, weight) runs of consecutive sale days with one weight."""
    first = dt.date.fromordinal(dt.date(1970, 1, 1).toordinal() + FIRST_SALE_KEY - 2440588)
    runs: list[list[int]] = []
    for offset in range(LAST_SALE_KEY - FIRST_SALE_KEY + 1):
        w = _season_weight(first + dt.timedelta(days=offset))
        if runs and runs[-1][2] == w and runs[-1][1] == offset - 1:
            runs[-1][1] = offset
        else:
            runs.append([offset, offset, w])
    return [tuple(r) for r in runs]


_RUNS = _season_runs()
_SLOT_COUNT = sum((b - a + 1) * w for a, b, w in _RUNS)


def _slots() -> Column:
    """Day offsets from the first sale day, each repeated by its weight.

    Built from a few ``sequence`` runs, which the optimizer folds into one
    constant array; a draw indexes it, so days are picked in proportion to
    their weight.
    """
    parts = [F.flatten(F.array_repeat(F.sequence(F.lit(a), F.lit(b)), w)) for a, b, w in _RUNS]
    return F.concat(*parts)


def seasonal_date_key(seed: int, tag: str, row: Column) -> Column:
    """A sale date key drawn with the seasonal weights."""
    idx = (below(_SLOT_COUNT, seed, tag, row) + 1).cast("int")
    return (F.lit(FIRST_SALE_KEY) + F.element_at(_slots(), idx)).cast("int")


def _lines(spark: SparkSession, fact: str, sf: float, seed: int,
           partitions: int | None) -> DataFrame:
    """(order, line, lid) rows of a sales fact."""
    n_orders = order_count(fact, sf)
    lo, hi = LINES_PER_ORDER[fact]
    parts = partitions or default_partitions(n_orders * (lo + hi) // 2)
    orders = spark.range(1, n_orders + 1, 1, parts).withColumnRenamed("id", "order")
    n = between(lo, hi, seed, f"{fact}:lines", "order")
    return (orders.select("order", F.explode(F.sequence(F.lit(1), n)).alias("line"))
            .withColumn("lid", J("order") * 16 + J("line")))


def line_plan(spark: SparkSession, fact: str, sf: float, seed: int,
              partitions: int | None = None) -> DataFrame:
    """(order, line, lid) rows of a sales fact, exactly as its generator draws them."""
    return _lines(spark, fact, sf, seed, partitions)


def is_returned(seed: int, tag: str, lid: Column) -> Column:
    """Whether a sale line is returned (``tag`` is 'sr', 'cr' or 'wr')."""
    return chance(RETURN_RATE, seed, f"{tag}:returned", lid)


def _pricing(seed: int, tag: str, lid: Column, tax_pct: Column, ship: bool) -> list[Column]:
    """Integer-cent pricing columns of a line (suffix ``_c``)."""
    q = between(1, 100, seed, f"{tag}:qty", lid)
    wc = between(100, 10_000, seed, f"{tag}:wholesale", lid).cast("long")
    lp = wc + F.floor(wc * between(0, 100, seed, f"{tag}:markup", lid) / 100).cast("long")
    sp = lp - F.floor(lp * between(0, 60, seed, f"{tag}:discount", lid) / 100).cast("long")
    ext_sp = sp * q
    coupon = F.when(chance(0.1, seed, f"{tag}:coupon", lid),
                    F.floor(ext_sp * between(1, 40, seed, f"{tag}:couponpct", lid) / 100)
                    .cast("long")).otherwise(F.lit(0).cast("long"))
    net_paid = ext_sp - coupon
    tax = F.floor(net_paid * tax_pct / 100).cast("long")
    cols = [q.alias("quantity"), wc.alias("wholesale_c"), lp.alias("list_c"), sp.alias("sales_c"),
            (wc * q).alias("ext_wholesale_c"), (lp * q).alias("ext_list_c"),
            ext_sp.alias("ext_sales_c"), coupon.alias("coupon_c"), net_paid.alias("net_paid_c"),
            tax.alias("tax_c")]
    if ship:
        cols.append(F.floor(lp * q * between(0, 50, seed, f"{tag}:ship", lid) / 100)
                    .cast("long").alias("ship_c"))
    return cols


def _money_columns(p: str, ship: bool) -> list[Column]:
    """Decimal sale amounts from the cent columns, named with prefix ``p``."""
    c = J
    out = [
        money(c("wholesale_c")).alias(f"{p}_wholesale_cost"),
        money(c("list_c")).alias(f"{p}_list_price"),
        money(c("sales_c")).alias(f"{p}_sales_price"),
        money(c("ext_list_c") - c("ext_sales_c")).alias(f"{p}_ext_discount_amt"),
        money(c("ext_sales_c")).alias(f"{p}_ext_sales_price"),
        money(c("ext_wholesale_c")).alias(f"{p}_ext_wholesale_cost"),
        money(c("ext_list_c")).alias(f"{p}_ext_list_price"),
        money(c("tax_c")).alias(f"{p}_ext_tax"),
        money(c("coupon_c")).alias(f"{p}_coupon_amt"),
    ]
    if ship:
        out.append(money(c("ship_c")).alias(f"{p}_ext_ship_cost"))
    out += [money(c("net_paid_c")).alias(f"{p}_net_paid"),
            money(c("net_paid_c") + c("tax_c")).alias(f"{p}_net_paid_inc_tax")]
    if ship:
        out += [money(c("net_paid_c") + c("ship_c")).alias(f"{p}_net_paid_inc_ship"),
                money(c("net_paid_c") + c("ship_c") + c("tax_c"))
                .alias(f"{p}_net_paid_inc_ship_tax")]
    out.append(money(c("net_paid_c") - c("ext_wholesale_c")).alias(f"{p}_net_profit"))
    return out


def _item(sf: float, seed: int, tag: str, order: Column, line: Column, date_key: Column) -> Column:
    """Item version in force: distinct business keys within an order."""
    nb = dimension_rows("item", sf) // 2
    start = below(nb, seed, f"{tag}:itemstart", order)
    return in_force((start + line - 1) % nb, date_key)


# ---------------------------------------------------------------------------
# Store channel
# ---------------------------------------------------------------------------

def _store_lines(spark: SparkSession, sf: float, seed: int, partitions: int | None) -> DataFrame:
    t, ln, lid = "order", J("line"), "lid"
    sold = seasonal_date_key(seed, "ss:date", t)
    store = in_force(below(dimension_rows("store", sf) // 2, seed, "ss:store", t), J("sold"))
    base = _lines(spark, "store_sales", sf, seed, partitions).select(
        "order", "line", "lid", sold.alias("sold"))
    base = base.select(
        "*", store.alias("store"),
        (F.lit(28_800) + below(50_400, seed, "ss:time", t)).alias("time"),
        _item(sf, seed, "ss", t, ln, J("sold")).alias("item"),
        (below(dimension_rows("customer", sf), seed, "ss:cust", t) + 1).alias("customer"),
        (below(FIXED["customer_demographics"], seed, "ss:cdemo", t) + 1).alias("cdemo"),
        (below(FIXED["household_demographics"], seed, "ss:hdemo", t) + 1).alias("hdemo"),
        (below(dimension_rows("customer_address", sf), seed, "ss:addr", t) + 1).alias("addr"),
        (below(dimension_rows("promotion", sf), seed, "ss:promo", t) + 1).alias("promo"))
    return base.select("*", *_pricing(seed, "ss", lid, tax_percent(seed, "store", J("store"), 11),
                                      ship=False))


def gen_store_sales(spark: SparkSession, sf: float = 1, seed: int = 42,
                    partitions: int | None = None) -> DataFrame:
    """Store ticket lines; (ss_item_sk, ss_ticket_number) is unique and never NULL."""
    df = _store_lines(spark, sf, seed, partitions).select(
        J("sold").alias("ss_sold_date_sk"), J("time").alias("ss_sold_time_sk"),
        J("item").alias("ss_item_sk"), J("customer").alias("ss_customer_sk"),
        J("cdemo").alias("ss_cdemo_sk"), J("hdemo").alias("ss_hdemo_sk"),
        J("addr").alias("ss_addr_sk"), J("store").alias("ss_store_sk"),
        J("promo").alias("ss_promo_sk"), J("order").alias("ss_ticket_number"),
        J("quantity").alias("ss_quantity"), *_money_columns("ss", ship=False), "lid")
    df = mask_nulls(df, "store_sales", ["ss_item_sk", "ss_ticket_number", "lid"], "lid", seed)
    return conform(df, "store_sales")


def _refund_split(seed: int, tag: str, lid: Column, amount: Column) -> list[Column]:
    cash = F.floor(amount * between(0, 100, seed, f"{tag}:cash", lid) / 100).cast("long")
    reversed_ = F.floor((amount - cash) * between(0, 100, seed, f"{tag}:rev", lid) / 100).cast("long")
    return [cash.alias("cash_c"), reversed_.alias("reversed_c"),
            (amount - cash - reversed_).alias("credit_c")]


def _return_common(df: DataFrame, seed: int, tag: str, tax_pct: Column) -> DataFrame:
    """Return quantity, amounts, fee and refund split of returned lines (cents)."""
    lid = "lid"
    rq = (F.lit(1) + F.pmod(hash_of(seed, f"{tag}:rqty", lid), J("quantity").cast("long"))).cast("int")
    df = df.select("*", rq.alias("rqty"))
    amt = J("sales_c") * J("rqty")
    df = df.select("*", amt.alias("ramt_c"),
                   F.floor(amt * tax_pct / 100).cast("long").alias("rtax_c"),
                   between(50, 10_000, seed, f"{tag}:fee", lid).cast("long").alias("fee_c"),
                   F.floor(J("list_c") * J("rqty") * between(0, 10, seed, f"{tag}:rship", lid) / 100)
                   .cast("long").alias("rship_c"))
    return df.select("*", *_refund_split(seed, tag, lid, J("ramt_c")))


def _return_lag(seed: int, tag: str, lid: Column) -> Column:
    """Days from sale (or shipment) to return: mostly within four months, some after a year."""
    return F.when(chance(0.02, seed, f"{tag}:late", lid), between(366, 900, seed, f"{tag}:lagl", lid)) \
        .otherwise(between(1, 120, seed, f"{tag}:lag", lid))


def gen_store_returns(spark: SparkSession, sf: float = 1, seed: int = 42,
                      partitions: int | None = None) -> DataFrame:
    """About a tenth of store lines returned, each at most once, dated after the sale."""
    lid = "lid"
    lines = _store_lines(spark, sf, seed, partitions).where(
        is_returned(seed, "sr", lid))
    df = _return_common(lines, seed, "sr", tax_percent(seed, "store", J("store"), 11))
    other = chance(0.1, seed, "sr:other", lid)
    n_cust = dimension_rows("customer", sf)
    df = df.select(
        (J("sold") + _return_lag(seed, "sr", lid)).alias("sr_returned_date_sk"),
        (F.lit(28_800) + below(50_400, seed, "sr:time", lid)).alias("sr_return_time_sk"),
        J("item").alias("sr_item_sk"),
        F.when(other, below(n_cust, seed, "sr:cust", lid) + 1).otherwise(J("customer"))
        .alias("sr_customer_sk"),
        J("cdemo").alias("sr_cdemo_sk"), J("hdemo").alias("sr_hdemo_sk"),
        J("addr").alias("sr_addr_sk"), J("store").alias("sr_store_sk"),
        (below(dimension_rows("reason", sf), seed, "sr:reason", lid) + 1).alias("sr_reason_sk"),
        J("order").alias("sr_ticket_number"), J("rqty").alias("sr_return_quantity"),
        money(J("ramt_c")).alias("sr_return_amt"), money(J("rtax_c")).alias("sr_return_tax"),
        money(J("ramt_c") + J("rtax_c")).alias("sr_return_amt_inc_tax"),
        money(J("fee_c")).alias("sr_fee"), money(J("rship_c")).alias("sr_return_ship_cost"),
        money(J("cash_c")).alias("sr_refunded_cash"),
        money(J("reversed_c")).alias("sr_reversed_charge"),
        money(J("credit_c")).alias("sr_store_credit"),
        money(J("fee_c") + J("rship_c") + J("rtax_c")).alias("sr_net_loss"), "lid")
    df = mask_nulls(df, "store_returns", ["sr_item_sk", "sr_ticket_number", "lid"], "lid", seed)
    return conform(df, "store_returns")


# ---------------------------------------------------------------------------
# Catalog channel
# ---------------------------------------------------------------------------

def _customer_block(sf: float, seed: int, tag: str, o: Column) -> list[Column]:
    """Bill-to and ship-to customer keys of an order; 85% ship to the buyer."""
    n_cust = dimension_rows("customer", sf)
    n_addr = dimension_rows("customer_address", sf)
    same = ~chance(0.15, seed, f"{tag}:shipother", o)

    def draw(kind, n, who):
        return below(n, seed, f"{tag}:{who}{kind}", o) + 1

    cols = []
    for who in ("bill", "ship"):
        for kind, n in (("customer", n_cust), ("cdemo", FIXED["customer_demographics"]),
                        ("hdemo", FIXED["household_demographics"]), ("addr", n_addr)):
            v = draw(kind, n, "bill") if who == "bill" else \
                F.when(same, draw(kind, n, "bill")).otherwise(draw(kind, n, "ship"))
            cols.append(v.alias(f"{who}_{kind}"))
    return cols


def _catalog_lines(spark: SparkSession, sf: float, seed: int, partitions: int | None) -> DataFrame:
    o, ln, lid = "order", J("line"), "lid"
    base = _lines(spark, "catalog_sales", sf, seed, partitions).select(
        "order", "line", "lid", seasonal_date_key(seed, "cs:date", o).alias("sold"))
    base = base.select(
        "*", below(86_400, seed, "cs:time", o).alias("time"),
        (J("sold") + between(2, 90, seed, "cs:shipdays", o)).alias("ship_date"),
        *_customer_block(sf, seed, "cs", o),
        in_force(below(dimension_rows("call_center", sf) // 2, seed, "cs:cc", o), J("sold"))
        .alias("call_center"),
        (below(dimension_rows("catalog_page", sf), seed, "cs:page", lid) + 1).alias("page"),
        (below(FIXED["ship_mode"], seed, "cs:mode", o) + 1).alias("ship_mode"),
        (below(dimension_rows("warehouse", sf), seed, "cs:wh", lid) + 1).alias("warehouse"),
        _item(sf, seed, "cs", o, ln, J("sold")).alias("item"),
        (below(dimension_rows("promotion", sf), seed, "cs:promo", lid) + 1).alias("promo"))
    return base.select("*", *_pricing(seed, "cs", lid,
                                      tax_percent(seed, "call_center", J("call_center"), 12),
                                      ship=True))


def gen_catalog_sales(spark: SparkSession, sf: float = 1, seed: int = 42,
                      partitions: int | None = None) -> DataFrame:
    """Catalog order lines with bill-to and ship-to customers and shipping costs."""
    df = _catalog_lines(spark, sf, seed, partitions).select(
        J("sold").alias("cs_sold_date_sk"), J("time").alias("cs_sold_time_sk"),
        J("ship_date").alias("cs_ship_date_sk"),
        J("bill_customer").alias("cs_bill_customer_sk"), J("bill_cdemo").alias("cs_bill_cdemo_sk"),
        J("bill_hdemo").alias("cs_bill_hdemo_sk"), J("bill_addr").alias("cs_bill_addr_sk"),
        J("ship_customer").alias("cs_ship_customer_sk"), J("ship_cdemo").alias("cs_ship_cdemo_sk"),
        J("ship_hdemo").alias("cs_ship_hdemo_sk"), J("ship_addr").alias("cs_ship_addr_sk"),
        J("call_center").alias("cs_call_center_sk"), J("page").alias("cs_catalog_page_sk"),
        J("ship_mode").alias("cs_ship_mode_sk"), J("warehouse").alias("cs_warehouse_sk"),
        J("item").alias("cs_item_sk"), J("promo").alias("cs_promo_sk"),
        J("order").alias("cs_order_number"), J("quantity").alias("cs_quantity"),
        *_money_columns("cs", ship=True), "lid")
    df = mask_nulls(df, "catalog_sales", ["cs_item_sk", "cs_order_number", "lid"], "lid", seed)
    return conform(df, "catalog_sales")


def gen_catalog_returns(spark: SparkSession, sf: float = 1, seed: int = 42,
                        partitions: int | None = None) -> DataFrame:
    """About a tenth of catalog lines returned, with refunded and returning customers."""
    lid = "lid"
    lines = _catalog_lines(spark, sf, seed, partitions).where(
        is_returned(seed, "cr", lid))
    df = _return_common(lines, seed, "cr", tax_percent(seed, "call_center", J("call_center"), 12))
    df = df.select(
        (J("ship_date") + _return_lag(seed, "cr", lid)).alias("cr_returned_date_sk"),
        below(86_400, seed, "cr:time", lid).alias("cr_returned_time_sk"),
        J("item").alias("cr_item_sk"),
        J("bill_customer").alias("cr_refunded_customer_sk"),
        J("bill_cdemo").alias("cr_refunded_cdemo_sk"), J("bill_hdemo").alias("cr_refunded_hdemo_sk"),
        J("bill_addr").alias("cr_refunded_addr_sk"),
        J("ship_customer").alias("cr_returning_customer_sk"),
        J("ship_cdemo").alias("cr_returning_cdemo_sk"),
        J("ship_hdemo").alias("cr_returning_hdemo_sk"),
        J("ship_addr").alias("cr_returning_addr_sk"),
        J("call_center").alias("cr_call_center_sk"), J("page").alias("cr_catalog_page_sk"),
        J("ship_mode").alias("cr_ship_mode_sk"), J("warehouse").alias("cr_warehouse_sk"),
        (below(dimension_rows("reason", sf), seed, "cr:reason", lid) + 1).alias("cr_reason_sk"),
        J("order").alias("cr_order_number"), J("rqty").alias("cr_return_quantity"),
        money(J("ramt_c")).alias("cr_return_amount"), money(J("rtax_c")).alias("cr_return_tax"),
        money(J("ramt_c") + J("rtax_c")).alias("cr_return_amt_inc_tax"),
        money(J("fee_c")).alias("cr_fee"), money(J("rship_c")).alias("cr_return_ship_cost"),
        money(J("cash_c")).alias("cr_refunded_cash"),
        money(J("reversed_c")).alias("cr_reversed_charge"),
        money(J("credit_c")).alias("cr_store_credit"),
        money(J("fee_c") + J("rship_c") + J("rtax_c")).alias("cr_net_loss"), "lid")
    df = mask_nulls(df, "catalog_returns", ["cr_item_sk", "cr_order_number", "lid"], "lid", seed)
    return conform(df, "catalog_returns")


# ---------------------------------------------------------------------------
# Web channel
# ---------------------------------------------------------------------------

def _web_lines(spark: SparkSession, sf: float, seed: int, partitions: int | None) -> DataFrame:
    o, ln, lid = "order", J("line"), "lid"
    base = _lines(spark, "web_sales", sf, seed, partitions).select(
        "order", "line", "lid", seasonal_date_key(seed, "ws:date", o).alias("sold"))
    base = base.select(
        "*", below(86_400, seed, "ws:time", o).alias("time"),
        (J("sold") + between(1, 120, seed, "ws:shipdays", o)).alias("ship_date"),
        *_customer_block(sf, seed, "ws", o),
        in_force(below(dimension_rows("web_page", sf) // 2, seed, "ws:page", lid), J("sold"))
        .alias("page"),
        in_force(below(dimension_rows("web_site", sf) // 2, seed, "ws:site", o), J("sold"))
        .alias("site"),
        (below(FIXED["ship_mode"], seed, "ws:mode", o) + 1).alias("ship_mode"),
        (below(dimension_rows("warehouse", sf), seed, "ws:wh", lid) + 1).alias("warehouse"),
        _item(sf, seed, "ws", o, ln, J("sold")).alias("item"),
        (below(dimension_rows("promotion", sf), seed, "ws:promo", lid) + 1).alias("promo"))
    return base.select("*", *_pricing(seed, "ws", lid, tax_percent(seed, "web_site", J("site"), 12),
                                      ship=True))


def gen_web_sales(spark: SparkSession, sf: float = 1, seed: int = 42,
                  partitions: int | None = None) -> DataFrame:
    """Web order lines with site, page, warehouse, ship mode and shipping costs."""
    df = _web_lines(spark, sf, seed, partitions).select(
        J("sold").alias("ws_sold_date_sk"), J("time").alias("ws_sold_time_sk"),
        J("ship_date").alias("ws_ship_date_sk"), J("item").alias("ws_item_sk"),
        J("bill_customer").alias("ws_bill_customer_sk"), J("bill_cdemo").alias("ws_bill_cdemo_sk"),
        J("bill_hdemo").alias("ws_bill_hdemo_sk"), J("bill_addr").alias("ws_bill_addr_sk"),
        J("ship_customer").alias("ws_ship_customer_sk"), J("ship_cdemo").alias("ws_ship_cdemo_sk"),
        J("ship_hdemo").alias("ws_ship_hdemo_sk"), J("ship_addr").alias("ws_ship_addr_sk"),
        J("page").alias("ws_web_page_sk"), J("site").alias("ws_web_site_sk"),
        J("ship_mode").alias("ws_ship_mode_sk"), J("warehouse").alias("ws_warehouse_sk"),
        J("promo").alias("ws_promo_sk"), J("order").alias("ws_order_number"),
        J("quantity").alias("ws_quantity"), *_money_columns("ws", ship=True), "lid")
    df = mask_nulls(df, "web_sales", ["ws_item_sk", "ws_order_number", "lid"], "lid", seed)
    return conform(df, "web_sales")


def gen_web_returns(spark: SparkSession, sf: float = 1, seed: int = 42,
                    partitions: int | None = None) -> DataFrame:
    """About a tenth of web lines returned, tied to their sales, with a refund split."""
    lid = "lid"
    lines = _web_lines(spark, sf, seed, partitions).where(
        is_returned(seed, "wr", lid))
    df = _return_common(lines, seed, "wr", tax_percent(seed, "web_site", J("site"), 12))
    df = df.select(
        (J("ship_date") + _return_lag(seed, "wr", lid)).alias("wr_returned_date_sk"),
        below(86_400, seed, "wr:time", lid).alias("wr_returned_time_sk"),
        J("item").alias("wr_item_sk"),
        J("bill_customer").alias("wr_refunded_customer_sk"),
        J("bill_cdemo").alias("wr_refunded_cdemo_sk"), J("bill_hdemo").alias("wr_refunded_hdemo_sk"),
        J("bill_addr").alias("wr_refunded_addr_sk"),
        J("ship_customer").alias("wr_returning_customer_sk"),
        J("ship_cdemo").alias("wr_returning_cdemo_sk"),
        J("ship_hdemo").alias("wr_returning_hdemo_sk"),
        J("ship_addr").alias("wr_returning_addr_sk"),
        J("page").alias("wr_web_page_sk"),
        (below(dimension_rows("reason", sf), seed, "wr:reason", lid) + 1).alias("wr_reason_sk"),
        J("order").alias("wr_order_number"), J("rqty").alias("wr_return_quantity"),
        money(J("ramt_c")).alias("wr_return_amt"), money(J("rtax_c")).alias("wr_return_tax"),
        money(J("ramt_c") + J("rtax_c")).alias("wr_return_amt_inc_tax"),
        money(J("fee_c")).alias("wr_fee"), money(J("rship_c")).alias("wr_return_ship_cost"),
        money(J("cash_c")).alias("wr_refunded_cash"),
        money(J("reversed_c")).alias("wr_reversed_charge"),
        money(J("credit_c")).alias("wr_account_credit"),
        money(J("fee_c") + J("rship_c") + J("rtax_c")).alias("wr_net_loss"), "lid")
    df = mask_nulls(df, "web_returns", ["wr_item_sk", "wr_order_number", "lid"], "lid", seed)
    return conform(df, "web_returns")


# ---------------------------------------------------------------------------
# Inventory
# ---------------------------------------------------------------------------

FIRST_INVENTORY_KEY = key_of("1998-01-01")


def gen_inventory(spark: SparkSession, sf: float = 1, seed: int = 42,
                  partitions: int | None = None) -> DataFrame:
    """Weekly stock for every odd item key (half the item rows) in every warehouse.

    One ``range`` is decoded by division into week, item and warehouse, so
    every combination appears exactly once.
    """
    half = dimension_rows("item", sf) // 2
    n_wh = dimension_rows("warehouse", sf)
    rows = INVENTORY_WEEKS * half * n_wh
    parts = partitions or default_partitions(rows, rows_per_task=8_000_000)
    r = J("id")
    per_week = half * n_wh
    week = (r / per_week).cast("long")
    rem = r % per_week
    df = spark.range(0, rows, 1, parts).select(
        (F.lit(FIRST_INVENTORY_KEY) + week * 7).alias("inv_date_sk"),
        ((rem / n_wh).cast("long") * 2 + 1).alias("inv_item_sk"),
        (rem % n_wh + 1).alias("inv_warehouse_sk"),
        F.when(chance(0.04, seed, "inv:null", r), F.lit(None))
        .otherwise(between(0, 1000, seed, "inv:qty", r)).alias("inv_quantity_on_hand"))
    return conform(df, "inventory")
