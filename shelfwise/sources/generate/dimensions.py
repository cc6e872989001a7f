"""Dimension generators.

Every generator takes (spark, sf, seed, partitions) and returns the table in
its declared generated layout.  History-keeping dimensions (store,
call_center, web_site, web_page, item) hold one to three versions per
business key with adjacent validity ranges (see ``common.versioned``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.dates import date_to_key
from shelfwise.functions.draws import between, chance, hash_of, nullify, pick
from shelfwise.sources.generate import vocab
from shelfwise.sources.generate.common import (
    address, conform, date_key_between, id_range, mask_nulls, money, person, syllable_name,
    tax_percent, text_id, versioned, words)
from shelfwise.sources.generate.scaling import FIXED, default_partitions, dimension_rows

J = F.col


def _hex(seed: int, tag: str, row) -> F.Column:
    return F.lower(F.hex(hash_of(seed, tag, row)))


# ---------------------------------------------------------------------------
# Fixed-size dimensions
# ---------------------------------------------------------------------------

def gen_date_dim(spark: SparkSession, sf: float = 1, seed: int = 42,
                 partitions: int = 1) -> DataFrame:
    """One row per day from 1900-01-02 to 2100-01-01, keyed by Julian day number."""
    n = FIXED["date_dim"]
    d = F.date_add(F.lit(dt.date(1900, 1, 2)), J("id").cast("int"))
    base = id_range(spark, n, partitions).select(d.alias("d"))
    d = J("d")
    y, m, q = F.year(d), F.month(d), F.quarter(d)
    dom = F.dayofmonth(d)
    holiday = ((m == 1) & (dom == 1)) | ((m == 7) & (dom == 4)) | ((m == 12) & (dom == 25))
    prev = F.date_sub(d, 1)
    following = (((F.month(prev) == 1) & (F.dayofmonth(prev) == 1))
                 | ((F.month(prev) == 7) & (F.dayofmonth(prev) == 4))
                 | ((F.month(prev) == 12) & (F.dayofmonth(prev) == 25)))

    def yn(c):
        return F.when(c, "Y").otherwise("N")

    week_seq = (F.datediff(d, F.lit(dt.date(1899, 12, 31))) / 7).cast("int") + 1
    out = base.select(
        date_to_key(d).alias("d_date_sk"),
        text_id("D", date_to_key(d)).alias("d_date_id"),
        d.alias("d_date"),
        ((y - 1900) * 12 + m - 1).alias("d_month_seq"),
        week_seq.alias("d_week_seq"),
        ((y - 1900) * 4 + q - 1).alias("d_quarter_seq"),
        y.alias("d_year"),
        (F.dayofweek(d) - 1).alias("d_dow"),
        m.alias("d_moy"), dom.alias("d_dom"), q.alias("d_qoy"),
        y.alias("d_fy_year"),
        ((y - 1900) * 4 + q - 1).alias("d_fy_quarter_seq"),
        week_seq.alias("d_fy_week_seq"),
        F.date_format(d, "EEEE").alias("d_day_name"),
        F.concat(y.cast("string"), F.lit("Q"), q.cast("string")).alias("d_quarter_name"),
        yn(holiday).alias("d_holiday"),
        yn(F.dayofweek(d).isin(1, 7)).alias("d_weekend"),
        yn(following).alias("d_following_holiday"),
        date_to_key(F.trunc(d, "month")).alias("d_first_dom"),
        date_to_key(F.last_day(d)).alias("d_last_dom"),
        date_to_key(F.add_months(d, -12)).alias("d_same_day_ly"),
        date_to_key(F.add_months(d, -3)).alias("d_same_day_lq"),
        *[F.lit("N").alias(c) for c in ("d_current_day", "d_current_week", "d_current_month",
                                         "d_current_quarter", "d_current_year")])
    return conform(out, "date_dim")


def gen_time_dim(spark: SparkSession, sf: float = 1, seed: int = 42,
                 partitions: int = 1) -> DataFrame:
    """One row per second of the day."""
    t = J("id")
    h = (t / 3600).cast("int")
    out = id_range(spark, FIXED["time_dim"], partitions).select(
        t.alias("t_time_sk"), text_id("T", t).alias("t_time_id"), t.alias("t_time"),
        h.alias("t_hour"), ((t / 60).cast("int") % 60).alias("t_minute"),
        (t % 60).alias("t_second"),
        F.when(h < 12, "AM").otherwise("PM").alias("t_am_pm"),
        F.when(h < 8, "third").when(h < 16, "first").otherwise("second").alias("t_shift"),
        F.when(h < 6, "night").when(h < 12, "morning").when(h < 18, "afternoon")
        .otherwise("evening").alias("t_sub_shift"),
        F.when(h.between(6, 8), "breakfast").when(h.between(11, 13), "lunch")
        .when(h.between(17, 19), "dinner").alias("t_meal_time"))
    return conform(out, "time_dim")


def _decode(i, radices: list[int]) -> list:
    """Mixed-radix digits of ``i``, least significant first."""
    out, div = [], 1
    for r in radices:
        out.append(((i / div).cast("long") % r).cast("int"))
        div *= r
    return out


def gen_customer_demographics(spark: SparkSession, sf: float = 1, seed: int = 42,
                              partitions: int = 4) -> DataFrame:
    """Every combination of eight demographic attributes, once each."""
    i = J("id")
    g, ms, ed, pe, cr, dc, de, dcol = _decode(i, [2, 5, 7, 20, 4, 7, 7, 7])

    def lst(values, idx):
        return F.element_at(F.lit(values), idx + 1)

    out = id_range(spark, FIXED["customer_demographics"], partitions).select(
        (i + 1).alias("cd_demo_sk"), lst(vocab.GENDERS, g).alias("cd_gender"),
        lst(vocab.MARITAL, ms).alias("cd_marital_status"),
        lst(vocab.EDUCATION, ed).alias("cd_education_status"),
        ((pe + 1) * 500).alias("cd_purchase_estimate"),
        lst(vocab.CREDIT, cr).alias("cd_credit_rating"),
        dc.alias("cd_dep_count"), de.alias("cd_dep_employed_count"),
        dcol.alias("cd_dep_college_count"))
    return conform(out, "customer_demographics")


def gen_household_demographics(spark: SparkSession, sf: float = 1, seed: int = 42,
                               partitions: int = 1) -> DataFrame:
    """Every combination of income band, buying potential, dependants and vehicles."""
    i = J("id")
    band, bp, dep, veh = _decode(i, [20, 6, 10, 6])
    out = id_range(spark, FIXED["household_demographics"], partitions).select(
        (i + 1).alias("hd_demo_sk"), (band + 1).alias("hd_income_band_sk"),
        F.element_at(F.lit(vocab.BUY_POTENTIAL), bp + 1).alias("hd_buy_potential"),
        dep.alias("hd_dep_count"), (veh - 1).alias("hd_vehicle_count"))
    return conform(out, "household_demographics")


def gen_income_band(spark: SparkSession, sf: float = 1, seed: int = 42,
                    partitions: int = 1) -> DataFrame:
    """Twenty adjacent income bands of 10,000."""
    k = J("id") + 1
    out = id_range(spark, FIXED["income_band"], partitions).select(
        k.alias("ib_income_band_sk"),
        F.when(k == 1, 0).otherwise((k - 1) * 10000 + 1).alias("ib_lower_bound"),
        (k * 10000).alias("ib_upper_bound"))
    return conform(out, "income_band")


def gen_ship_mode(spark: SparkSession, sf: float = 1, seed: int = 42,
                  partitions: int = 1) -> DataFrame:
    """Twenty shipping modes, each with its own carrier."""
    i = J("id")
    out = id_range(spark, FIXED["ship_mode"], partitions).select(
        (i + 1).alias("sm_ship_mode_sk"), text_id("M", i + 1).alias("sm_ship_mode_id"),
        F.element_at(F.lit(vocab.SHIP_TYPES), (i % len(vocab.SHIP_TYPES) + 1).cast("int"))
        .alias("sm_type"),
        F.element_at(F.lit(vocab.SHIP_CODES), ((i / 4).cast("int") % len(vocab.SHIP_CODES) + 1))
        .alias("sm_code"),
        F.element_at(F.lit(vocab.CARRIERS), (i + 1).cast("int")).alias("sm_carrier"),
        _hex(seed, "ship_mode:contract", i).alias("sm_contract"))
    return conform(out, "ship_mode")


# ---------------------------------------------------------------------------
# Growing, unversioned dimensions
# ---------------------------------------------------------------------------

def gen_reason(spark: SparkSession, sf: float = 1, seed: int = 42,
               partitions: int = 1) -> DataFrame:
    """Return reasons with distinct descriptions."""
    n = dimension_rows("reason", sf)
    i = J("id")
    size = len(vocab.REASONS)
    base = F.element_at(F.lit(vocab.REASONS), (i % size + 1).cast("int"))
    desc = F.when(i < size, base).otherwise(
        F.concat(base, F.lit(" ("), ((i / size).cast("int") + 1).cast("string"), F.lit(")")))
    out = id_range(spark, n, partitions).select(
        (i + 1).alias("r_reason_sk"), text_id("R", i + 1).alias("r_reason_id"),
        desc.alias("r_reason_desc"))
    return conform(out, "reason")


def gen_warehouse(spark: SparkSession, sf: float = 1, seed: int = 42,
                  partitions: int = 1) -> DataFrame:
    """Warehouses with floor area and a consistent address."""
    n = dimension_rows("warehouse", sf)
    sk, SK = "sk", J("sk")
    sq = nullify(between(50_000, 1_000_000, seed, "warehouse:sqft", sk), 0.05, seed,
                 "warehouse:sqft", sk)
    out = id_range(spark, n, partitions).select((J("id") + 1).alias("sk")).select(
        SK.alias("w_warehouse_sk"), text_id("W", SK).alias("w_warehouse_id"),
        F.concat_ws(" ", pick(vocab.WORDS, seed, "warehouse:name1", sk),
                    pick(vocab.STREET_NAMES, seed, "warehouse:name2", sk),
                    F.lit("depot")).alias("w_warehouse_name"),
        sq.alias("w_warehouse_sq_ft"), *address("w_", seed, "warehouse:addr", sk))
    return conform(out, "warehouse")


def gen_customer_address(spark: SparkSession, sf: float = 1, seed: int = 42,
                         partitions: int | None = None) -> DataFrame:
    """Customer addresses; a few percent of non-key values are NULL."""
    n = dimension_rows("customer_address", sf)
    sk, SK = "sk", J("sk")
    out = id_range(spark, n, partitions or default_partitions(n)).select((J("id") + 1).alias("sk")).select(
        SK.alias("ca_address_sk"), text_id("A", SK).alias("ca_address_id"),
        *address("ca_", seed, "ca:addr", sk),
        pick(vocab.LOCATION_TYPES, seed, "ca:loc", sk).alias("ca_location_type"))
    out = mask_nulls(out, "customer_address", ["ca_address_sk", "ca_address_id", "ca_suite_number"],
                     "ca_address_sk", seed)
    return conform(out, "customer_address")


def gen_customer(spark: SparkSession, sf: float = 1, seed: int = 42,
                 partitions: int | None = None) -> DataFrame:
    """Customers with names, birth date, e-mail and keys to address and demographics."""
    n = dimension_rows("customer", sf)
    n_addr = dimension_rows("customer_address", sf)
    sk, SK = "sk", J("sk")
    first = pick(vocab.FIRST_NAMES, seed, "c:first", sk)
    last = pick(vocab.LAST_NAMES, seed, "c:last", sk)
    birth = F.date_add(F.lit(dt.date(1924, 1, 1)),
                       between(0, (dt.date(1992, 12, 31) - dt.date(1924, 1, 1)).days, seed,
                               "c:birth", sk))
    email = F.concat(first, F.lit("."), last, F.lit("@"),
                     pick(vocab.EMAIL_DOMAINS, seed, "c:domain", sk))
    login = F.when(chance(0.1, seed, "c:login", sk),
                   F.concat(F.lower(first), between(1, 9999, seed, "c:loginn", sk).cast("string")))
    out = id_range(spark, n, partitions or default_partitions(n)).select((J("id") + 1).alias("sk")).select(
        SK.alias("c_customer_sk"), text_id("C", SK).alias("c_customer_id"),
        between(1, FIXED["customer_demographics"], seed, "c:cdemo", sk).alias("c_current_cdemo_sk"),
        between(1, FIXED["household_demographics"], seed, "c:hdemo", sk).alias("c_current_hdemo_sk"),
        between(1, n_addr, seed, "c:addr", sk).alias("c_current_addr_sk"),
        date_key_between("1998-01-01", "2003-01-02", seed, "c:shipto", sk)
        .alias("c_first_shipto_date_sk"),
        date_key_between("1998-01-01", "2003-01-02", seed, "c:sales", sk)
        .alias("c_first_sales_date_sk"),
        pick(vocab.SALUTATIONS, seed, "c:salut", sk).alias("c_salutation"),
        first.alias("c_first_name"), last.alias("c_last_name"),
        pick(["Y", "N"], seed, "c:pref", sk).alias("c_preferred_cust_flag"),
        F.dayofmonth(birth).alias("c_birth_day"), F.month(birth).alias("c_birth_month"),
        F.year(birth).alias("c_birth_year"),
        pick(vocab.COUNTRIES, seed, "c:country", sk).alias("c_birth_country"),
        login.alias("c_login"), email.alias("c_email_address"),
        date_key_between("2000-01-01", "2003-01-02", seed, "c:review", sk)
        .alias("c_last_review_date_sk"))
    keep = ["c_customer_sk", "c_customer_id", "c_login", "c_birth_day", "c_birth_month",
            "c_birth_year"]
    out = mask_nulls(out, "customer", keep, "c_customer_sk", seed)
    # The birth date is masked as a whole, so the three parts always form a real date.
    nb = chance(0.02, seed, "null:customer.birth", J("c_customer_sk"))
    out = out.select(*[F.when(nb, F.lit(None)).otherwise(J(c)).alias(c)
                       if c in ("c_birth_day", "c_birth_month", "c_birth_year") else J(c)
                       for c in out.columns])
    return conform(out, "customer")


def gen_catalog_page(spark: SparkSession, sf: float = 1, seed: int = 42,
                     partitions: int = 1, pages_per_catalog: int = 108) -> DataFrame:
    """Pages of dated catalogs: each key is a catalog number and a page number."""
    n = dimension_rows("catalog_page", sf)
    i = J("id")
    catalog = (i / pages_per_catalog).cast("int") + 1
    start = date_key_between("1997-12-01", "2002-12-31", seed, "cp:start", catalog)
    out = id_range(spark, n, partitions).select(
        (i + 1).alias("cp_catalog_page_sk"), text_id("G", i + 1).alias("cp_catalog_page_id"),
        start.alias("cp_start_date_sk"),
        (start + between(30, 180, seed, "cp:len", catalog)).alias("cp_end_date_sk"),
        F.lit("DEPARTMENT").alias("cp_department"), catalog.alias("cp_catalog_number"),
        ((i % pages_per_catalog) + 1).alias("cp_catalog_page_number"),
        words(seed, "cp:desc", i, 5, 12).alias("cp_description"),
        pick(vocab.CATALOG_TYPES, seed, "cp:type", catalog).alias("cp_type"))
    return conform(out, "catalog_page")


def gen_promotion(spark: SparkSession, sf: float = 1, seed: int = 42,
                  partitions: int = 1) -> DataFrame:
    """Promotions of one item over a date range, with channel flags."""
    n = dimension_rows("promotion", sf)
    n_item = dimension_rows("item", sf)
    sk, SK = "sk", J("sk")
    start = date_key_between("1998-01-01", "2002-12-01", seed, "p:start", sk)

    def yn(tag):
        return pick(["Y", "N"], seed, "p:" + tag, sk)

    out = id_range(spark, n, partitions).select((J("id") + 1).alias("sk")).select(
        SK.alias("p_promo_sk"), text_id("P", SK).alias("p_promo_id"),
        start.alias("p_start_date_sk"),
        (start + between(0, 60, seed, "p:len", sk)).alias("p_end_date_sk"),
        between(1, n_item, seed, "p:item", sk).alias("p_item_sk"),
        money(between(0, 10_000_000, seed, "p:cost", sk).cast("long"), 15).alias("p_cost"),
        F.lit(1).alias("p_response_target"),
        syllable_name(SK).alias("p_promo_name"),
        *[yn(c).alias(f"p_channel_{c}") for c in
          ("dmail", "email", "catalog", "tv", "radio", "press", "event", "demo")],
        words(seed, "p:details", sk, 4, 10).alias("p_channel_details"),
        pick(vocab.PROMO_PURPOSES, seed, "p:purpose", sk).alias("p_purpose"),
        yn("discount").alias("p_discount_active"))
    keep = ["p_promo_sk", "p_promo_id", "p_start_date_sk", "p_end_date_sk", "p_cost",
            "p_response_target"]
    out = mask_nulls(out, "promotion", keep, "p_promo_sk", seed, 0.01)
    return conform(out, "promotion")


# ---------------------------------------------------------------------------
# History-keeping dimensions
# ---------------------------------------------------------------------------

def gen_store(spark: SparkSession, sf: float = 1, seed: int = 42,
              partitions: int = 1) -> DataFrame:
    """Stores in versions, with market, company, address and tax rate."""
    n = dimension_rows("store", sf)
    v = versioned(id_range(spark, n, partitions))
    sk, bk = "sk", "bkey"
    SK, BK = J("sk"), J("bkey")
    company = between(1, len(vocab.COMPANIES), seed, "s:company", bk)
    closed = F.when(chance(0.1, seed, "s:closed", sk),
                    date_to_key(J("rec_start")) + between(30, 1000, seed, "s:closedn", sk))
    out = v.select(
        SK.alias("s_store_sk"), text_id("S", BK + 1).alias("s_store_id"),
        J("rec_start").alias("s_rec_start_date"), J("rec_end").alias("s_rec_end_date"),
        closed.alias("s_closed_date_sk"), syllable_name(BK + 1).alias("s_store_name"),
        between(200, 300, seed, "s:emp", sk).alias("s_number_employees"),
        between(5_000_000, 10_000_000, seed, "s:floor", sk).alias("s_floor_space"),
        pick(vocab.STORE_HOURS, seed, "s:hours", sk).alias("s_hours"),
        person(seed, "s:manager", sk).alias("s_manager"),
        between(1, 10, seed, "s:market", bk).alias("s_market_id"),
        F.lit("Unknown").alias("s_geography_class"),
        words(seed, "s:mdesc", sk, 6, 14).alias("s_market_desc"),
        person(seed, "s:mmanager", sk).alias("s_market_manager"),
        F.lit(1).alias("s_division_id"), F.lit("Unknown").alias("s_division_name"),
        company.alias("s_company_id"),
        F.element_at(F.lit(vocab.COMPANIES), company).alias("s_company_name"),
        *address("s_", seed, "s:addr", bk, suite_pct=0.0),
        (tax_percent(seed, "store", sk, 11).cast("decimal(5,2)") / 100).cast("decimal(5,2)")
        .alias("s_tax_percentage"))
    return conform(out, "store")


def gen_call_center(spark: SparkSession, sf: float = 1, seed: int = 42,
                    partitions: int = 1) -> DataFrame:
    """Call centers in versions, with staffing, market and address."""
    n = dimension_rows("call_center", sf)
    v = versioned(id_range(spark, n, partitions))
    sk, bk = "sk", "bkey"
    SK, BK = J("sk"), J("bkey")
    company = between(1, len(vocab.COMPANIES), seed, "cc:company", bk)
    opened = date_key_between("1995-01-01", "1997-12-31", seed, "cc:open", bk)
    out = v.select(
        SK.alias("cc_call_center_sk"), text_id("K", BK + 1).alias("cc_call_center_id"),
        J("rec_start").alias("cc_rec_start_date"), J("rec_end").alias("cc_rec_end_date"),
        F.when(chance(0.1, seed, "cc:closed", sk),
               opened + between(100, 3000, seed, "cc:closedn", sk)).alias("cc_closed_date_sk"),
        opened.alias("cc_open_date_sk"),
        F.concat_ws(" ", F.lit("Center"), syllable_name(BK + 1)).alias("cc_name"),
        pick(vocab.CC_CLASSES, seed, "cc:class", sk).alias("cc_class"),
        between(10, 700, seed, "cc:emp", sk).alias("cc_employees"),
        between(1_000, 60_000, seed, "cc:sqft", sk).alias("cc_sq_ft"),
        pick(vocab.CC_HOURS, seed, "cc:hours", sk).alias("cc_hours"),
        person(seed, "cc:manager", sk).alias("cc_manager"),
        between(1, 6, seed, "cc:mkt", bk).alias("cc_mkt_id"),
        words(seed, "cc:mclass", sk, 2, 5).alias("cc_mkt_class"),
        words(seed, "cc:mdesc", sk, 6, 14).alias("cc_mkt_desc"),
        person(seed, "cc:mmanager", sk).alias("cc_market_manager"),
        between(1, 6, seed, "cc:div", bk).alias("cc_division"),
        syllable_name(between(1, 6, seed, "cc:div", bk)).alias("cc_division_name"),
        company.alias("cc_company"),
        F.element_at(F.lit(vocab.COMPANIES), company).alias("cc_company_name"),
        *address("cc_", seed, "cc:addr", bk, suite_pct=0.0),
        (tax_percent(seed, "call_center", sk, 12).cast("decimal(5,2)") / 100)
        .cast("decimal(5,2)").alias("cc_tax_percentage"))
    return conform(out, "call_center")


def gen_web_site(spark: SparkSession, sf: float = 1, seed: int = 42,
                 partitions: int = 1) -> DataFrame:
    """Web sites in versions, with company, market and address."""
    n = dimension_rows("web_site", sf)
    v = versioned(id_range(spark, n, partitions))
    sk, bk = "sk", "bkey"
    SK, BK = J("sk"), J("bkey")
    company = between(1, len(vocab.COMPANIES), seed, "web:company", bk)
    opened = date_key_between("1996-01-01", "1997-12-31", seed, "web:open", bk)
    out = v.select(
        SK.alias("web_site_sk"), text_id("B", BK + 1).alias("web_site_id"),
        J("rec_start").alias("web_rec_start_date"), J("rec_end").alias("web_rec_end_date"),
        F.concat(F.lit("site_"), BK.cast("string")).alias("web_name"),
        opened.alias("web_open_date_sk"),
        F.when(chance(0.1, seed, "web:close", sk),
               opened + between(100, 3000, seed, "web:closen", sk)).alias("web_close_date_sk"),
        F.lit("Unknown").alias("web_class"),
        person(seed, "web:manager", sk).alias("web_manager"),
        between(1, 6, seed, "web:mkt", bk).alias("web_mkt_id"),
        words(seed, "web:mclass", sk, 2, 5).alias("web_mkt_class"),
        words(seed, "web:mdesc", sk, 6, 14).alias("web_mkt_desc"),
        person(seed, "web:mmanager", sk).alias("web_market_manager"),
        company.alias("web_company_id"),
        F.element_at(F.lit(vocab.COMPANIES), company).alias("web_company_name"),
        *address("web_", seed, "web:addr", bk, suite_pct=0.0),
        (tax_percent(seed, "web_site", sk, 12).cast("decimal(5,2)") / 100)
        .cast("decimal(5,2)").alias("web_tax_percentage"))
    return conform(out, "web_site")


def gen_web_page(spark: SparkSession, sf: float = 1, seed: int = 42,
                 partitions: int = 1) -> DataFrame:
    """Web pages in versions, with type, link, image and advert counts."""
    n = dimension_rows("web_page", sf)
    n_cust = dimension_rows("customer", sf)
    v = versioned(id_range(spark, n, partitions))
    sk, bk = "sk", "bkey"
    SK, BK = J("sk"), J("bkey")
    created = date_key_between("1997-09-01", "2000-09-01", seed, "wp:created", sk)
    autogen = chance(0.3, seed, "wp:autogen", sk)
    out = v.select(
        SK.alias("wp_web_page_sk"), text_id("E", BK + 1).alias("wp_web_page_id"),
        J("rec_start").alias("wp_rec_start_date"), J("rec_end").alias("wp_rec_end_date"),
        created.alias("wp_creation_date_sk"),
        (created + between(0, 100, seed, "wp:access", sk)).alias("wp_access_date_sk"),
        F.when(autogen, "Y").otherwise("N").alias("wp_autogen_flag"),
        F.when(autogen, between(1, n_cust, seed, "wp:cust", sk)).alias("wp_customer_sk"),
        F.concat(F.lit("http://www."), pick(vocab.WORDS, seed, "wp:url", sk), F.lit(".example"))
        .alias("wp_url"),
        pick(vocab.WEB_PAGE_TYPES, seed, "wp:type", sk).alias("wp_type"),
        between(100, 8000, seed, "wp:chars", sk).alias("wp_char_count"),
        between(2, 25, seed, "wp:links", sk).alias("wp_link_count"),
        between(1, 7, seed, "wp:images", sk).alias("wp_image_count"),
        between(0, 4, seed, "wp:ads", sk).alias("wp_max_ad_count"))
    return conform(out, "web_page")


def gen_item(spark: SparkSession, sf: float = 1, seed: int = 42,
             partitions: int = 2) -> DataFrame:
    """Products in versions within a category, class and brand hierarchy.

    The brand id encodes category, class and brand number, so it determines
    all three; the manufacturer name is spelled from its id.  Later versions
    change price and sometimes brand (within the class) or color.
    """
    n = dimension_rows("item", sf)
    v = versioned(id_range(spark, n, partitions))
    sk, bk = "sk", "bkey"
    SK, BK = J("sk"), J("bkey")
    cat = between(1, len(vocab.CATEGORIES), seed, "i:cat", bk)
    cls = between(1, 8, seed, "i:class", bk)
    changes = (J("version") > 1) & chance(0.3, seed, "i:rebrand", sk)
    brand_num = F.when(changes, between(1, 10, seed, "i:brandv", sk)) \
        .otherwise(between(1, 10, seed, "i:brand", bk))
    brand_id = cat * 1_000_000 + cls * 1_000 + brand_num
    class_names = [c for name in vocab.CATEGORIES for c in vocab.CLASSES[name]]
    class_name = F.element_at(F.lit(class_names), (cat - 1) * 8 + cls)
    cat_name = F.element_at(F.lit(vocab.CATEGORIES), cat)
    manufact = between(1, 1000, seed, "i:manufact", bk)
    price = between(99, 9_999, seed, "i:price", sk)
    color = F.when(changes, pick(vocab.COLORS, seed, "i:colorv", sk)) \
        .otherwise(pick(vocab.COLORS, seed, "i:color", bk))
    out = v.select(
        SK.alias("i_item_sk"), text_id("I", BK + 1).alias("i_item_id"),
        J("rec_start").alias("i_rec_start_date"), J("rec_end").alias("i_rec_end_date"),
        words(seed, "i:desc", bk, 5, 20).alias("i_item_desc"),
        money(price.cast("long")).alias("i_current_price"),
        money((price * between(30, 90, seed, "i:cost", sk) / 100).cast("long") + 1)
        .alias("i_wholesale_cost"),
        brand_id.alias("i_brand_id"),
        F.concat(class_name, F.lit("brand #"), brand_num.cast("string")).alias("i_brand"),
        cls.alias("i_class_id"), class_name.alias("i_class"),
        cat.alias("i_category_id"), cat_name.alias("i_category"),
        manufact.alias("i_manufact_id"), syllable_name(manufact).alias("i_manufact"),
        pick(vocab.SIZES, seed, "i:size", bk).alias("i_size"),
        _hex(seed, "i:formulation", bk).alias("i_formulation"),
        color.alias("i_color"),
        pick(vocab.UNITS, seed, "i:units", bk).alias("i_units"),
        pick(vocab.CONTAINERS, seed, "i:container", bk).alias("i_container"),
        between(1, 100, seed, "i:manager", bk).alias("i_manager_id"),
        syllable_name(BK + 1).alias("i_product_name"))
    keep = ["i_item_sk", "i_item_id", "i_rec_start_date", "i_rec_end_date", "i_current_price",
            "i_wholesale_cost", "i_brand_id", "i_brand", "i_class_id", "i_class",
            "i_category_id", "i_category", "i_manufact_id", "i_manufact"]
    out = mask_nulls(out, "item", keep, "i_item_sk", seed, 0.01)
    return conform(out, "item")
