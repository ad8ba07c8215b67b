"""Declared schemas of the five source tables, for loading landed CSV files.

Declaring types avoids an inference pass over every file and keeps keys 64-bit, money
exact and codes with leading zeros as text. Columns bind by header name.
"""

from __future__ import annotations

from pyspark.sql import types as T

from shelfwise.sources.tables import CALENDAR, INVENTORY, PRODUCT, SALES, STORE

# Column names and types of each source table, in file order.
SOURCE_DDL = {
    SALES: (
        "trans_dt date, prod_key bigint, store_key bigint, sales_qty bigint, "
        "sales_amt decimal(18,2), sales_cost decimal(18,2), load_ts timestamp"
    ),
    INVENTORY: (
        "cal_dt date, prod_key bigint, store_key bigint, inventory_on_hand_qty bigint, "
        "inventory_on_order_qty bigint, out_of_stock_flg int, waste_qty bigint, "
        "promotion_flg boolean, next_delivery_dt date"
    ),
    CALENDAR: (
        "cal_dt date, day_of_wk_num int, day_of_wk_desc string, yr_num int, wk_num int, "
        "yr_wk_num int, mnth_num int, mnth_desc string, qtr_num int, cal_yr_num int, "
        "day_of_mnth_num int"
    ),
    PRODUCT: (
        "prod_key bigint, prod_name string, brand_name string, dept_desc string, "
        "subcategory_desc string, pack_size_desc string, upc_cd string, "
        "list_price decimal(18,2), launch_dt date, discontinued_flg boolean"
    ),
    STORE: (
        "store_key bigint, store_num string, store_desc string, store_type_cd string, "
        "street_addr string, city_name string, prov_state_cd string, zip_cd string, "
        "country_cd string, open_dt date, close_dt date, sq_ft int"
    ),
}


def source_schema(table: str) -> T.StructType:
    """The declared schema of one source table (parsed by Spark; needs a session)."""
    return T.StructType.fromDDL(SOURCE_DDL[table])


def source_schemas() -> dict[str, T.StructType]:
    """Declared schemas of all five source tables."""
    return {table: source_schema(table) for table in SOURCE_DDL}
