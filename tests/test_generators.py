"""Generator laws: shape, keys, references, pricing identities, returns and determinism."""

import datetime as dt

import pytest
from pyspark.sql import functions as F


from shelfwise.functions.dates import key_of
from shelfwise.schema import GENERATED
from shelfwise.sources.generate import generate, generate_table
from shelfwise.sources.generate.common import money
from shelfwise.sources.generate.scaling import dimension_rows, scale_label
from tests.compare import same_multiset

SF = 0.002


@pytest.fixture(scope="module")
def tables(spark):
    return {n: df.cache() for n, df in generate(spark, SF).items()}


def test_shapes_and_unique_keys(tables):
    for name, df in tables.items():
        assert df.schema.simpleString() == GENERATED[name].schema.simpleString(), name
        key = list(GENERATED[name].key)
        assert df.where(" OR ".join(f"{k} IS NULL" for k in key)).count() == 0, name
        assert df.count() == df.select(*key).distinct().count(), name


def test_dimension_sizes(tables):
    for name in ("store", "item", "customer", "customer_address", "warehouse", "reason",
                 "ship_mode", "date_dim", "time_dim", "customer_demographics"):
        assert tables[name].count() == dimension_rows(name, SF), name
    assert dimension_rows("item", 1) == 18000 and dimension_rows("customer", 0.001) == 100
    assert dimension_rows("store", 5) % 6 == 0 and dimension_rows("item", 0.0001) == 36
    assert dimension_rows("customer", 4000) == round(12_000_000 * 2)
    assert scale_label(1) == "001GB" and scale_label(3000) == "003TB"


REFS = [("store_sales", "ss_item_sk", "item", "i_item_sk"),
        ("store_sales", "ss_customer_sk", "customer", "c_customer_sk"),
        ("store_sales", "ss_store_sk", "store", "s_store_sk"),
        ("store_sales", "ss_addr_sk", "customer_address", "ca_address_sk"),
        ("store_sales", "ss_cdemo_sk", "customer_demographics", "cd_demo_sk"),
        ("store_sales", "ss_promo_sk", "promotion", "p_promo_sk"),
        ("store_sales", "ss_sold_date_sk", "date_dim", "d_date_sk"),
        ("store_sales", "ss_sold_time_sk", "time_dim", "t_time_sk"),
        ("catalog_sales", "cs_call_center_sk", "call_center", "cc_call_center_sk"),
        ("catalog_sales", "cs_catalog_page_sk", "catalog_page", "cp_catalog_page_sk"),
        ("catalog_sales", "cs_ship_mode_sk", "ship_mode", "sm_ship_mode_sk"),
        ("web_sales", "ws_web_page_sk", "web_page", "wp_web_page_sk"),
        ("web_sales", "ws_web_site_sk", "web_site", "web_site_sk"),
        ("web_sales", "ws_warehouse_sk", "warehouse", "w_warehouse_sk"),
        ("store_returns", "sr_reason_sk", "reason", "r_reason_sk"),
        ("inventory", "inv_item_sk", "item", "i_item_sk"),
        ("customer", "c_current_addr_sk", "customer_address", "ca_address_sk"),
        ("household_demographics", "hd_income_band_sk", "income_band", "ib_income_band_sk")]


@pytest.mark.parametrize("child,col,parent,key", REFS)
def test_foreign_keys_resolve(tables, child, col, parent, key):
    c = tables[child].select(F.col(col).alias("v")).where("v IS NOT NULL")
    p = tables[parent].select(F.col(key).alias("v"))
    assert c.join(p, "v", "left_anti").count() == 0


def test_versions_in_force_on_sale_date(tables):
    ss, it = tables["store_sales"], tables["item"]
    j = ss.join(it, ss.ss_item_sk == it.i_item_sk).where("ss_sold_date_sk IS NOT NULL")
    d = F.date_from_unix_date((F.col("ss_sold_date_sk") - 2440588).cast("int"))
    bad = j.where((d < F.col("i_rec_start_date"))
                  | (F.col("i_rec_end_date").isNotNull() & (d > F.col("i_rec_end_date"))))
    assert bad.count() == 0
    for name, p in (("item", "i"), ("store", "s")):
        df = tables[name]
        idc = f"{p}_item_id" if p == "i" else "s_store_id"
        rows = df.select(idc, f"{p}_rec_start_date", f"{p}_rec_end_date").collect()
        by = {}
        for r in rows:
            by.setdefault(r[0], []).append((r[1], r[2]))
        for vs in by.values():
            vs.sort()
            assert 1 <= len(vs) <= 3 and vs[-1][1] is None
            for (s0, e0), (s1, _) in zip(vs, vs[1:]):
                assert e0 is not None and e0 + dt.timedelta(days=1) == s1


def test_pricing_identities(tables):
    for p, ship in (("ss", False), ("cs", True), ("ws", True)):
        df = tables[{"ss": "store_sales", "cs": "catalog_sales", "ws": "web_sales"}[p]]

        def c(n, p=p):
            return F.col(f"{p}_{n}")

        checks = [c("ext_list_price") == c("list_price") * c("quantity"),
                  c("ext_sales_price") == c("sales_price") * c("quantity"),
                  c("ext_wholesale_cost") == c("wholesale_cost") * c("quantity"),
                  c("ext_discount_amt") == c("ext_list_price") - c("ext_sales_price"),
                  c("net_paid") == c("ext_sales_price") - c("coupon_amt"),
                  c("net_paid_inc_tax") == c("net_paid") + c("ext_tax"),
                  c("net_profit") == c("net_paid") - c("ext_wholesale_cost"),
                  c("sales_price") <= c("list_price"), c("quantity").between(1, 100)]
        if ship:
            checks += [c("net_paid_inc_ship") == c("net_paid") + c("ext_ship_cost"),
                       c("net_paid_inc_ship_tax") == c("net_paid_inc_ship") + c("ext_tax")]
        for chk in checks:
            assert df.where(~chk).count() == 0, (p, str(chk))
        assert df.where(c("sold_date_sk").isNull()).count() > 0


def test_sales_dates_and_season(tables):
    ss = tables["store_sales"].where("ss_sold_date_sk IS NOT NULL")
    lo, hi = ss.agg(F.min("ss_sold_date_sk"), F.max("ss_sold_date_sk")).first()
    assert key_of("1998-01-02") <= lo and hi <= key_of("2003-01-02")
    m = F.month(F.date_from_unix_date((F.col("ss_sold_date_sk") - 2440588).cast("int")))
    tickets = ss.select("ss_ticket_number", m.alias("m")).distinct()
    per_day = {r[0]: r[1] for r in tickets.groupBy(
        F.when(F.col("m") <= 7, "low").when(F.col("m") <= 10, "mid").otherwise("high")).count().collect()}
    assert per_day["low"] / 212 < per_day["mid"] / 92 < per_day["high"] / 61


@pytest.mark.parametrize("ret,sale,num,item,qty,rqty,amt,price,split", [
    ("store_returns", "store_sales", "ticket_number", "item_sk", "ss_quantity", "sr_return_quantity",
     "sr_return_amt", "ss_sales_price", ("sr_refunded_cash", "sr_reversed_charge", "sr_store_credit")),
    ("catalog_returns", "catalog_sales", "order_number", "item_sk", "cs_quantity",
     "cr_return_quantity", "cr_return_amount", "cs_sales_price",
     ("cr_refunded_cash", "cr_reversed_charge", "cr_store_credit")),
    ("web_returns", "web_sales", "order_number", "item_sk", "ws_quantity", "wr_return_quantity",
     "wr_return_amt", "ws_sales_price", ("wr_refunded_cash", "wr_reversed_charge", "wr_account_credit"))])
def test_returns_match_their_sales(tables, ret, sale, num, item, qty, rqty, amt, price, split):
    r, s = tables[ret], tables[sale]
    rp, sp = ret.split("_")[0][0] + "r", {"store_sales": "ss", "catalog_sales": "cs", "web_sales": "ws"}[sale]
    j = r.join(s, (F.col(f"{rp}_{num}") == F.col(f"{sp}_{num}")) & (F.col(f"{rp}_{item}") == F.col(f"{sp}_{item}")))
    assert j.count() == r.count()
    ratio = r.count() / s.count()
    assert 0.07 < ratio < 0.13
    rdate = [c for c in r.columns if c.endswith("returned_date_sk")][0]
    assert j.where(F.col(rdate) < F.col(f"{sp}_sold_date_sk")).count() == 0
    assert j.where((F.col(rqty) < 1) | (F.col(rqty) > F.col(qty))).count() == 0
    assert j.where(F.col(amt) != F.col(price) * F.col(rqty)).count() == 0
    assert r.where(F.col(split[0]) + F.col(split[1]) + F.col(split[2]) != F.col(amt)).count() == 0


def test_fixed_dimensions(tables):
    dd = tables["date_dim"]
    row = dd.where(F.col("d_date") == dt.date(1998, 1, 1)).first()
    assert row.d_date_sk == 2450815 and row.d_year == 1998 and row.d_quarter_name == "1998Q1"
    sunday = dd.where(F.col("d_date") == dt.date(2000, 1, 2)).first()
    assert sunday.d_dow == 0 and sunday.d_day_name == "Sunday" and sunday.d_weekend == "Y"
    assert dd.agg(F.min("d_date"), F.max("d_date")).first() == (dt.date(1900, 1, 2), dt.date(2100, 1, 1))
    cd = tables["customer_demographics"]
    combos = cd.drop("cd_demo_sk").distinct().count()
    assert combos == 1_920_800
    hd = tables["household_demographics"]
    assert hd.drop("hd_demo_sk").distinct().count() == 7200
    ib = tables["income_band"].orderBy("ib_income_band_sk").collect()
    assert ib[0].ib_lower_bound == 0 and ib[-1].ib_upper_bound == 200_000
    assert all(a.ib_upper_bound + 1 == b.ib_lower_bound for a, b in zip(ib, ib[1:]))
    t = tables["time_dim"].where("t_time_sk = 45296").first()
    assert (t.t_hour, t.t_minute, t.t_second, t.t_am_pm) == (12, 34, 56, "PM")


def test_inventory_combinations(tables):
    inv = tables["inventory"]
    assert inv.select("inv_date_sk").distinct().count() == 261
    assert inv.select("inv_item_sk").distinct().count() == dimension_rows("item", SF) // 2
    first = inv.agg(F.min("inv_date_sk")).first()[0]
    assert key_of("1998-01-01") <= first <= key_of("1998-01-07")


def test_same_rows_for_any_task_count(spark):
    one = generate_table(spark, "store_sales", SF, 42, 1)
    seven = generate_table(spark, "store_sales", SF, 42, 7)
    assert same_multiset(one, seven)
    other = generate_table(spark, "store_sales", SF, 43, 7)
    assert not same_multiset(one, other)
    r1 = generate_table(spark, "web_returns", SF, 42, 3)
    r2 = generate_table(spark, "web_returns", SF, 42, 11)
    assert same_multiset(r1, r2)


def test_unknown_table_fails(spark):
    with pytest.raises(ValueError):
        generate(spark, SF, ["store_sales", "Store_Sales"])


def test_scaled_counts_equal_generated_rows(spark, tables):
    from shelfwise.sources.generate import scaled_row_counts
    got = dict(scaled_row_counts(spark, SF).collect())
    assert len(got) == 24
    for name, df in tables.items():
        assert got[name] == df.count(), name


def test_ticket_lines_share_ticket_attributes(tables):
    ss = tables["store_sales"]
    shared = ["ss_sold_date_sk", "ss_sold_time_sk", "ss_customer_sk", "ss_cdemo_sk", "ss_hdemo_sk",
              "ss_addr_sk", "ss_store_sk", "ss_promo_sk"]
    per = ss.groupBy("ss_ticket_number").agg(*[F.count_distinct(c).alias(c) for c in shared])
    assert per.where(" OR ".join(f"{c} > 1" for c in shared)).count() == 0
    lines = ss.groupBy("ss_ticket_number").count()
    assert lines.agg(F.min("count"), F.max("count")).first() == (8, 16) or \
        lines.where("count < 8 OR count > 16").count() == 0


def test_addresses_describe_one_place(tables):
    from shelfwise.sources.generate.vocab import PLACES
    places = {(c, co, st): (z, off) for c, co, st, z, off in PLACES}
    rows = tables["customer_address"].where(
        "ca_city IS NOT NULL AND ca_county IS NOT NULL AND ca_state IS NOT NULL "
        "AND ca_zip IS NOT NULL AND ca_gmt_offset IS NOT NULL").select(
        "ca_city", "ca_county", "ca_state", "ca_zip", "ca_gmt_offset", "ca_suite_number").collect()
    assert rows
    for r in rows:
        z, off = places[(r.ca_city, r.ca_county, r.ca_state)]
        assert len(r.ca_zip) == 5 and r.ca_zip.startswith(z) and r.ca_zip.isdigit()
        assert float(r.ca_gmt_offset) == off
        assert r.ca_suite_number is None or r.ca_suite_number.startswith("Suite ")


def test_catalog_pages_are_numbered_without_gaps(tables):
    page = tables["catalog_page"]
    books = page.groupBy("cp_catalog_number").agg(
        F.min("cp_catalog_page_number").alias("first"), F.max("cp_catalog_page_number").alias("last"),
        F.count_distinct("cp_catalog_page_number").alias("pages"), F.count(F.lit(1)).alias("rows"),
        F.count_distinct("cp_start_date_sk", "cp_end_date_sk", "cp_type").alias("kinds"))
    assert books.where("first != 1 OR last != pages OR rows != pages OR kinds > 1 OR cp_catalog_number < 1").count() == 0
    assert page.where("cp_start_date_sk > cp_end_date_sk OR length(cp_catalog_page_id) != 16").count() == 0


def test_promotions_have_valid_ranges_and_flags(tables):
    promo = tables["promotion"]
    flags = [c for c in promo.columns if c.startswith("p_channel_") and c != "p_channel_details"]
    assert len(flags) == 8
    wrong = " OR ".join(f"{c} NOT IN ('Y', 'N')" for c in [*flags, "p_discount_active"])
    assert promo.where(f"{wrong} OR p_start_date_sk > p_end_date_sk OR p_cost < 0 OR p_response_target <= 0").count() == 0
    assert promo.join(tables["item"], F.col("p_item_sk") == F.col("i_item_sk"), "left_anti") \
        .where("p_item_sk IS NOT NULL").count() == 0


def test_ship_modes_and_reasons_are_complete_and_distinct(tables):
    modes, reasons = tables["ship_mode"].collect(), tables["reason"].collect()
    assert len({(m.sm_type, m.sm_code, m.sm_carrier) for m in modes}) == len(modes) == 20
    assert len({r.r_reason_desc for r in reasons}) == len(reasons)
    assert all(v not in (None, "") for row in [*modes, *reasons] for v in row)


def test_web_sites_keep_company_names_and_places(tables):
    site = tables["web_site"]
    names = site.where("web_company_name IS NOT NULL").groupBy("web_company_id").agg(
        F.count_distinct("web_company_name").alias("names"))
    assert names.where("names > 1 OR web_company_id < 1").count() == 0
    assert site.where("NOT web_state RLIKE '^[A-Z]{2}$' OR NOT web_zip RLIKE '^[0-9]{5}$' "
                      "OR web_country != 'United States' OR web_close_date_sk < web_open_date_sk "
                      "OR web_tax_percentage NOT BETWEEN 0 AND 0.12 "
                      "OR web_gmt_offset NOT BETWEEN -10 AND -5").count() == 0


def test_amounts_are_exact_and_made_without_decimal_division(spark, capsys):
    cents = [-9_999_999, -101, -1, 0, 1, 5, 99, 100, 12_345, 9_999_999, None]
    amounts = spark.createDataFrame([(c,) for c in cents], "c long").select("c", money(F.col("c")).alias("amount"))
    assert amounts.schema["amount"].dataType.simpleString() == "decimal(7,2)"
    assert all(r.amount is None if r.c is None else r.amount * 100 == r.c for r in amounts.collect())
    amounts.explain(True)
    assert " / " not in capsys.readouterr().out
