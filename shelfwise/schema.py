"""Declared schemas of the warehouse tables.

Two families are declared here:

* ``DELIVERED`` - the layout in which the warehouse's tables are delivered
  and published: surrogate keys are ``bigint``; money is ``decimal(7,2)``.
* ``GENERATED`` - the layout the generators produce, which follows the
  classic decision-support schema: keys ``int``, ticket and order numbers
  ``bigint``.

Every read passes a declared schema, so inference never changes a type, and
every table knows its key and (for facts) its date partition column.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    DataType, DateType, DecimalType, IntegerType, LongType, StringType, StructField, StructType)

M = "decimal(7,2)"
R = "decimal(5,2)"


@dataclass(frozen=True)
class TableSpec:
    name: str
    ddl: str
    key: tuple[str, ...]
    partition_column: str | None = None

    @property
    def schema(self) -> StructType:
        fields = []
        for part in self.ddl.split(", "):
            name, kind = part.split(" ", 1)
            fields.append(StructField(name, _type_of(kind), True))
        return StructType(fields)

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]


def _type_of(kind: str) -> DataType:
    simple = {"string": StringType(), "int": IntegerType(), "bigint": LongType(),
              "date": DateType()}
    if kind in simple:
        return simple[kind]
    precision, scale = kind.removeprefix("decimal(").rstrip(")").split(",")
    return DecimalType(int(precision), int(scale))


def _ddl(cols: str, default: str = "bigint") -> str:
    """Build DDL from ``name[:type]`` tokens; untyped names get ``default``."""
    kinds = {"s": "string", "i": "int", "l": "bigint", "d": "date", "m": M, "r": R,
             "p": "decimal(15,2)"}
    out = []
    for token in cols.split():
        name, _, kind = token.partition(":")
        out.append(f"{name} {kinds[kind] if kind else default}")
    return ", ".join(out)


_SS_MONEY = ("ss_wholesale_cost:m ss_list_price:m ss_sales_price:m ss_ext_discount_amt:m "
             "ss_ext_sales_price:m ss_ext_wholesale_cost:m ss_ext_list_price:m ss_ext_tax:m "
             "ss_coupon_amt:m ss_net_paid:m ss_net_paid_inc_tax:m ss_net_profit:m")


def _ws_cols(p: str) -> str:
    return (f"{p}_wholesale_cost:m {p}_list_price:m {p}_sales_price:m {p}_ext_discount_amt:m "
            f"{p}_ext_sales_price:m {p}_ext_wholesale_cost:m {p}_ext_list_price:m {p}_ext_tax:m "
            f"{p}_coupon_amt:m {p}_ext_ship_cost:m {p}_net_paid:m {p}_net_paid_inc_tax:m "
            f"{p}_net_paid_inc_ship:m {p}_net_paid_inc_ship_tax:m {p}_net_profit:m")


_COLS = {
    "store_sales": (
        "ss_sold_date_sk ss_sold_time_sk ss_item_sk ss_customer_sk ss_cdemo_sk ss_hdemo_sk "
        "ss_addr_sk ss_store_sk ss_promo_sk ss_ticket_number:l ss_quantity:i " + _SS_MONEY),
    "store_returns": (
        "sr_returned_date_sk sr_return_time_sk sr_item_sk sr_customer_sk sr_cdemo_sk "
        "sr_hdemo_sk sr_addr_sk sr_store_sk sr_reason_sk sr_ticket_number:l "
        "sr_return_quantity:i sr_return_amt:m sr_return_tax:m sr_return_amt_inc_tax:m sr_fee:m "
        "sr_return_ship_cost:m sr_refunded_cash:m sr_reversed_charge:m sr_store_credit:m "
        "sr_net_loss:m"),
    "catalog_sales": (
        "cs_sold_date_sk cs_sold_time_sk cs_ship_date_sk cs_bill_customer_sk cs_bill_cdemo_sk "
        "cs_bill_hdemo_sk cs_bill_addr_sk cs_ship_customer_sk cs_ship_cdemo_sk cs_ship_hdemo_sk "
        "cs_ship_addr_sk cs_call_center_sk cs_catalog_page_sk cs_ship_mode_sk cs_warehouse_sk "
        "cs_item_sk cs_promo_sk cs_order_number:l cs_quantity:i " + _ws_cols("cs")),
    "catalog_returns": (
        "cr_returned_date_sk cr_returned_time_sk cr_item_sk cr_refunded_customer_sk "
        "cr_refunded_cdemo_sk cr_refunded_hdemo_sk cr_refunded_addr_sk cr_returning_customer_sk "
        "cr_returning_cdemo_sk cr_returning_hdemo_sk cr_returning_addr_sk cr_call_center_sk "
        "cr_catalog_page_sk cr_ship_mode_sk cr_warehouse_sk cr_reason_sk cr_order_number:l "
        "cr_return_quantity:i cr_return_amount:m cr_return_tax:m cr_return_amt_inc_tax:m cr_fee:m "
        "cr_return_ship_cost:m cr_refunded_cash:m cr_reversed_charge:m cr_store_credit:m "
        "cr_net_loss:m"),
    "web_sales": (
        "ws_sold_date_sk ws_sold_time_sk ws_ship_date_sk ws_item_sk ws_bill_customer_sk "
        "ws_bill_cdemo_sk ws_bill_hdemo_sk ws_bill_addr_sk ws_ship_customer_sk ws_ship_cdemo_sk "
        "ws_ship_hdemo_sk ws_ship_addr_sk ws_web_page_sk ws_web_site_sk ws_ship_mode_sk "
        "ws_warehouse_sk ws_promo_sk ws_order_number:l ws_quantity:i " + _ws_cols("ws")),
    "web_returns": (
        "wr_returned_date_sk wr_returned_time_sk wr_item_sk wr_refunded_customer_sk "
        "wr_refunded_cdemo_sk wr_refunded_hdemo_sk wr_refunded_addr_sk wr_returning_customer_sk "
        "wr_returning_cdemo_sk wr_returning_hdemo_sk wr_returning_addr_sk wr_web_page_sk "
        "wr_reason_sk wr_order_number:l wr_return_quantity:i wr_return_amt:m wr_return_tax:m "
        "wr_return_amt_inc_tax:m wr_fee:m wr_return_ship_cost:m wr_refunded_cash:m "
        "wr_reversed_charge:m wr_account_credit:m wr_net_loss:m"),
    "inventory": "inv_date_sk inv_item_sk inv_warehouse_sk inv_quantity_on_hand:i",
    "item": (
        "i_item_sk i_item_id:s i_rec_start_date:d i_rec_end_date:d i_item_desc:s "
        "i_current_price:m i_wholesale_cost:m i_brand_id:i i_brand:s i_class_id:i i_class:s "
        "i_category_id:i i_category:s i_manufact_id:i i_manufact:s i_size:s i_formulation:s "
        "i_color:s i_units:s i_container:s i_manager_id:i i_product_name:s"),
    "customer": (
        "c_customer_sk c_customer_id:s c_current_cdemo_sk c_current_hdemo_sk c_current_addr_sk "
        "c_first_shipto_date_sk c_first_sales_date_sk c_salutation:s c_first_name:s "
        "c_last_name:s c_preferred_cust_flag:s c_birth_day:i c_birth_month:i c_birth_year:i "
        "c_birth_country:s c_login:s c_email_address:s c_last_review_date_sk"),
    "customer_address": (
        "ca_address_sk ca_address_id:s ca_street_number:s ca_street_name:s ca_street_type:s "
        "ca_suite_number:s ca_city:s ca_county:s ca_state:s ca_zip:s ca_country:s "
        "ca_gmt_offset:r ca_location_type:s"),
    "store": (
        "s_store_sk s_store_id:s s_rec_start_date:d s_rec_end_date:d s_closed_date_sk "
        "s_store_name:s s_number_employees:i s_floor_space:i s_hours:s s_manager:s "
        "s_market_id:i s_geography_class:s s_market_desc:s s_market_manager:s s_division_id:i "
        "s_division_name:s s_company_id:i s_company_name:s s_street_number:s s_street_name:s "
        "s_street_type:s s_suite_number:s s_city:s s_county:s s_state:s s_zip:s s_country:s "
        "s_gmt_offset:r s_tax_percentage:r"),
    "warehouse": (
        "w_warehouse_sk w_warehouse_id:s w_warehouse_name:s w_warehouse_sq_ft:i "
        "w_street_number:s w_street_name:s w_street_type:s w_suite_number:s w_city:s "
        "w_county:s w_state:s w_zip:s w_country:s w_gmt_offset:r"),
    "call_center": (
        "cc_call_center_sk cc_call_center_id:s cc_rec_start_date:d cc_rec_end_date:d "
        "cc_closed_date_sk cc_open_date_sk cc_name:s cc_class:s cc_employees:i cc_sq_ft:i "
        "cc_hours:s cc_manager:s cc_mkt_id:i cc_mkt_class:s cc_mkt_desc:s cc_market_manager:s "
        "cc_division:i cc_division_name:s cc_company:i cc_company_name:s cc_street_number:s "
        "cc_street_name:s cc_street_type:s cc_suite_number:s cc_city:s cc_county:s "
        "cc_state:s cc_zip:s cc_country:s cc_gmt_offset:r cc_tax_percentage:r"),
    "catalog_page": (
        "cp_catalog_page_sk cp_catalog_page_id:s cp_start_date_sk cp_end_date_sk "
        "cp_department:s cp_catalog_number:i cp_catalog_page_number:i cp_description:s "
        "cp_type:s"),
    "customer_demographics": (
        "cd_demo_sk cd_gender:s cd_marital_status:s cd_education_status:s "
        "cd_purchase_estimate:i cd_credit_rating:s cd_dep_count:i cd_dep_employed_count:i "
        "cd_dep_college_count:i"),
    "date_dim": (
        "d_date_sk d_date_id:s d_date:d d_month_seq:i d_week_seq:i d_quarter_seq:i d_year:i "
        "d_dow:i d_moy:i d_dom:i d_qoy:i d_fy_year:i d_fy_quarter_seq:i d_fy_week_seq:i "
        "d_day_name:s d_quarter_name:s d_holiday:s d_weekend:s d_following_holiday:s "
        "d_first_dom:i d_last_dom:i d_same_day_ly:i d_same_day_lq:i d_current_day:s "
        "d_current_week:s d_current_month:s d_current_quarter:s d_current_year:s"),
    "household_demographics": (
        "hd_demo_sk hd_income_band_sk:i hd_buy_potential:s hd_dep_count:i hd_vehicle_count:i"),
    "income_band": "ib_income_band_sk ib_lower_bound:i ib_upper_bound:i",
    "promotion": (
        "p_promo_sk p_promo_id:s p_start_date_sk p_end_date_sk p_item_sk p_cost:p "
        "p_response_target:i p_promo_name:s p_channel_dmail:s p_channel_email:s "
        "p_channel_catalog:s p_channel_tv:s p_channel_radio:s p_channel_press:s "
        "p_channel_event:s p_channel_demo:s p_channel_details:s p_purpose:s "
        "p_discount_active:s"),
    "reason": "r_reason_sk r_reason_id:s r_reason_desc:s",
    "ship_mode": "sm_ship_mode_sk sm_ship_mode_id:s sm_type:s sm_code:s sm_carrier:s sm_contract:s",
    "time_dim": (
        "t_time_sk t_time_id:s t_time:i t_hour:i t_minute:i t_second:i t_am_pm:s t_shift:s "
        "t_sub_shift:s t_meal_time:s"),
    "web_page": (
        "wp_web_page_sk wp_web_page_id:s wp_rec_start_date:d wp_rec_end_date:d "
        "wp_creation_date_sk wp_access_date_sk wp_autogen_flag:s wp_customer_sk wp_url:s "
        "wp_type:s wp_char_count:i wp_link_count:i wp_image_count:i wp_max_ad_count:i"),
    "web_site": (
        "web_site_sk web_site_id:s web_rec_start_date:d web_rec_end_date:d web_name:s "
        "web_open_date_sk web_close_date_sk web_class:s web_manager:s web_mkt_id:i "
        "web_mkt_class:s web_mkt_desc:s web_market_manager:s web_company_id:i "
        "web_company_name:s web_street_number:s web_street_name:s web_street_type:s "
        "web_suite_number:s web_city:s web_county:s web_state:s web_zip:s web_country:s "
        "web_gmt_offset:r web_tax_percentage:r"),
}

# Primary keys and the date key each fact is partitioned by.
_KEYS = {
    "store_sales": (("ss_item_sk", "ss_ticket_number"), "ss_sold_date_sk"),
    "store_returns": (("sr_item_sk", "sr_ticket_number"), "sr_returned_date_sk"),
    "catalog_sales": (("cs_item_sk", "cs_order_number"), "cs_sold_date_sk"),
    "catalog_returns": (("cr_item_sk", "cr_order_number"), "cr_returned_date_sk"),
    "web_sales": (("ws_item_sk", "ws_order_number"), "ws_sold_date_sk"),
    "web_returns": (("wr_item_sk", "wr_order_number"), "wr_returned_date_sk"),
    "inventory": (("inv_date_sk", "inv_item_sk", "inv_warehouse_sk"), "inv_date_sk"),
    "item": (("i_item_sk",), None),
    "customer": (("c_customer_sk",), None),
    "customer_address": (("ca_address_sk",), None),
    "store": (("s_store_sk",), None),
    "warehouse": (("w_warehouse_sk",), None),
    "call_center": (("cc_call_center_sk",), None),
    "catalog_page": (("cp_catalog_page_sk",), None),
    "customer_demographics": (("cd_demo_sk",), None),
    "date_dim": (("d_date_sk",), None),
    "household_demographics": (("hd_demo_sk",), None),
    "income_band": (("ib_income_band_sk",), None),
    "promotion": (("p_promo_sk",), None),
    "reason": (("r_reason_sk",), None),
    "ship_mode": (("sm_ship_mode_sk",), None),
    "time_dim": (("t_time_sk",), None),
    "web_page": (("wp_web_page_sk",), None),
    "web_site": (("web_site_sk",), None),
}

FACT_TABLES = ("store_sales", "store_returns", "catalog_sales", "catalog_returns",
               "web_sales", "web_returns", "inventory")
DIMENSION_TABLES = ("call_center", "catalog_page", "customer", "customer_address",
                    "customer_demographics", "date_dim", "household_demographics",
                    "income_band", "item", "promotion", "reason", "ship_mode", "store",
                    "time_dim", "warehouse", "web_page", "web_site")
ALL_TABLES = FACT_TABLES + DIMENSION_TABLES

# The delivered warehouse: the customer dimension is delivered as ``shopper``.
DELIVERED_TABLES = ("store_sales", "store_returns", "web_sales", "web_returns", "inventory",
                    "item", "shopper", "customer_address", "store", "warehouse")
DELIVERED_FACTS = ("store_sales", "store_returns", "web_sales", "web_returns", "inventory")

GENERATED: dict[str, TableSpec] = {
    name: TableSpec(name, _ddl(_COLS[name], default="int"), *_KEYS[name])
    for name in ALL_TABLES
}

DELIVERED: dict[str, TableSpec] = {}
for _name in DELIVERED_TABLES:
    _src = "customer" if _name == "shopper" else _name
    DELIVERED[_name] = TableSpec(_name, _ddl(_COLS[_src], default="bigint"), *_KEYS[_src])


def delivered(name: str) -> TableSpec:
    return DELIVERED[name]


def generated(name: str) -> TableSpec:
    return GENERATED[name]
