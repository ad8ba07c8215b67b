-- Distinct values per column, NULL counted once.
-- Written independently of the DataFrame code as a cross-check, in DuckDB SQL.
SELECT 'pos_sales' AS table_name, 'trans_dt' AS column_name, COUNT(*) AS n_distinct FROM (SELECT DISTINCT trans_dt FROM pos_sales) d
UNION ALL
SELECT 'pos_sales' AS table_name, 'prod_key' AS column_name, COUNT(*) AS n_distinct FROM (SELECT DISTINCT prod_key FROM pos_sales) d
UNION ALL
SELECT 'pos_sales' AS table_name, 'store_key' AS column_name, COUNT(*) AS n_distinct FROM (SELECT DISTINCT store_key FROM pos_sales) d
UNION ALL
SELECT 'pos_sales' AS table_name, 'sales_qty' AS column_name, COUNT(*) AS n_distinct FROM (SELECT DISTINCT sales_qty FROM pos_sales) d
UNION ALL
SELECT 'pos_sales' AS table_name, 'sales_amt' AS column_name, COUNT(*) AS n_distinct FROM (SELECT DISTINCT sales_amt FROM pos_sales) d
UNION ALL
SELECT 'pos_sales' AS table_name, 'sales_cost' AS column_name, COUNT(*) AS n_distinct FROM (SELECT DISTINCT sales_cost FROM pos_sales) d
UNION ALL
SELECT 'pos_sales' AS table_name, 'load_ts' AS column_name, COUNT(*) AS n_distinct FROM (SELECT DISTINCT load_ts FROM pos_sales) d
UNION ALL
SELECT 'inventory_snapshot' AS table_name, 'cal_dt' AS column_name, COUNT(*) AS n_distinct FROM (SELECT DISTINCT cal_dt FROM inventory_snapshot) d
UNION ALL
SELECT 'inventory_snapshot' AS table_name, 'prod_key' AS column_name, COUNT(*) AS n_distinct FROM (SELECT DISTINCT prod_key FROM inventory_snapshot) d
UNION ALL
SELECT 'inventory_snapshot' AS table_name, 'store_key' AS column_name, COUNT(*) AS n_distinct FROM (SELECT DISTINCT store_key FROM inventory_snapshot) d
UNION ALL
SELECT 'inventory_snapshot' AS table_name, 'inventory_on_hand_qty' AS column_name, COUNT(*) AS n_distinct FROM (SELECT DISTINCT inventory_on_hand_qty FROM inventory_snapshot) d
UNION ALL
SELECT 'inventory_snapshot' AS table_name, 'inventory_on_order_qty' AS column_name, COUNT(*) AS n_distinct FROM (SELECT DISTINCT inventory_on_order_qty FROM inventory_snapshot) d
UNION ALL
SELECT 'inventory_snapshot' AS table_name, 'out_of_stock_flg' AS column_name, COUNT(*) AS n_distinct FROM (SELECT DISTINCT out_of_stock_flg FROM inventory_snapshot) d
UNION ALL
SELECT 'inventory_snapshot' AS table_name, 'waste_qty' AS column_name, COUNT(*) AS n_distinct FROM (SELECT DISTINCT waste_qty FROM inventory_snapshot) d
UNION ALL
SELECT 'inventory_snapshot' AS table_name, 'promotion_flg' AS column_name, COUNT(*) AS n_distinct FROM (SELECT DISTINCT promotion_flg FROM inventory_snapshot) d
UNION ALL
SELECT 'inventory_snapshot' AS table_name, 'next_delivery_dt' AS column_name, COUNT(*) AS n_distinct FROM (SELECT DISTINCT next_delivery_dt FROM inventory_snapshot) d
UNION ALL
SELECT 'biz_calendar' AS table_name, 'cal_dt' AS column_name, COUNT(*) AS n_distinct FROM (SELECT DISTINCT cal_dt FROM biz_calendar) d
UNION ALL
SELECT 'biz_calendar' AS table_name, 'day_of_wk_num' AS column_name, COUNT(*) AS n_distinct FROM (SELECT DISTINCT day_of_wk_num FROM biz_calendar) d
UNION ALL
SELECT 'biz_calendar' AS table_name, 'day_of_wk_desc' AS column_name, COUNT(*) AS n_distinct FROM (SELECT DISTINCT day_of_wk_desc FROM biz_calendar) d
UNION ALL
SELECT 'biz_calendar' AS table_name, 'yr_num' AS column_name, COUNT(*) AS n_distinct FROM (SELECT DISTINCT yr_num FROM biz_calendar) d
UNION ALL
SELECT 'biz_calendar' AS table_name, 'wk_num' AS column_name, COUNT(*) AS n_distinct FROM (SELECT DISTINCT wk_num FROM biz_calendar) d
UNION ALL
SELECT 'biz_calendar' AS table_name, 'yr_wk_num' AS column_name, COUNT(*) AS n_distinct FROM (SELECT DISTINCT yr_wk_num FROM biz_calendar) d
UNION ALL
SELECT 'biz_calendar' AS table_name, 'mnth_num' AS column_name, COUNT(*) AS n_distinct FROM (SELECT DISTINCT mnth_num FROM biz_calendar) d
UNION ALL
SELECT 'biz_calendar' AS table_name, 'mnth_desc' AS column_name, COUNT(*) AS n_distinct FROM (SELECT DISTINCT mnth_desc FROM biz_calendar) d
UNION ALL
SELECT 'biz_calendar' AS table_name, 'qtr_num' AS column_name, COUNT(*) AS n_distinct FROM (SELECT DISTINCT qtr_num FROM biz_calendar) d
UNION ALL
SELECT 'biz_calendar' AS table_name, 'cal_yr_num' AS column_name, COUNT(*) AS n_distinct FROM (SELECT DISTINCT cal_yr_num FROM biz_calendar) d
UNION ALL
SELECT 'biz_calendar' AS table_name, 'day_of_mnth_num' AS column_name, COUNT(*) AS n_distinct FROM (SELECT DISTINCT day_of_mnth_num FROM biz_calendar) d
UNION ALL
SELECT 'product_master' AS table_name, 'prod_key' AS column_name, COUNT(*) AS n_distinct FROM (SELECT DISTINCT prod_key FROM product_master) d
UNION ALL
SELECT 'product_master' AS table_name, 'prod_name' AS column_name, COUNT(*) AS n_distinct FROM (SELECT DISTINCT prod_name FROM product_master) d
UNION ALL
SELECT 'product_master' AS table_name, 'brand_name' AS column_name, COUNT(*) AS n_distinct FROM (SELECT DISTINCT brand_name FROM product_master) d
UNION ALL
SELECT 'product_master' AS table_name, 'dept_desc' AS column_name, COUNT(*) AS n_distinct FROM (SELECT DISTINCT dept_desc FROM product_master) d
UNION ALL
SELECT 'product_master' AS table_name, 'subcategory_desc' AS column_name, COUNT(*) AS n_distinct FROM (SELECT DISTINCT subcategory_desc FROM product_master) d
UNION ALL
SELECT 'product_master' AS table_name, 'pack_size_desc' AS column_name, COUNT(*) AS n_distinct FROM (SELECT DISTINCT pack_size_desc FROM product_master) d
UNION ALL
SELECT 'product_master' AS table_name, 'upc_cd' AS column_name, COUNT(*) AS n_distinct FROM (SELECT DISTINCT upc_cd FROM product_master) d
UNION ALL
SELECT 'product_master' AS table_name, 'list_price' AS column_name, COUNT(*) AS n_distinct FROM (SELECT DISTINCT list_price FROM product_master) d
UNION ALL
SELECT 'product_master' AS table_name, 'launch_dt' AS column_name, COUNT(*) AS n_distinct FROM (SELECT DISTINCT launch_dt FROM product_master) d
UNION ALL
SELECT 'product_master' AS table_name, 'discontinued_flg' AS column_name, COUNT(*) AS n_distinct FROM (SELECT DISTINCT discontinued_flg FROM product_master) d
UNION ALL
SELECT 'store_master' AS table_name, 'store_key' AS column_name, COUNT(*) AS n_distinct FROM (SELECT DISTINCT store_key FROM store_master) d
UNION ALL
SELECT 'store_master' AS table_name, 'store_num' AS column_name, COUNT(*) AS n_distinct FROM (SELECT DISTINCT store_num FROM store_master) d
UNION ALL
SELECT 'store_master' AS table_name, 'store_desc' AS column_name, COUNT(*) AS n_distinct FROM (SELECT DISTINCT store_desc FROM store_master) d
UNION ALL
SELECT 'store_master' AS table_name, 'store_type_cd' AS column_name, COUNT(*) AS n_distinct FROM (SELECT DISTINCT store_type_cd FROM store_master) d
UNION ALL
SELECT 'store_master' AS table_name, 'street_addr' AS column_name, COUNT(*) AS n_distinct FROM (SELECT DISTINCT street_addr FROM store_master) d
UNION ALL
SELECT 'store_master' AS table_name, 'city_name' AS column_name, COUNT(*) AS n_distinct FROM (SELECT DISTINCT city_name FROM store_master) d
UNION ALL
SELECT 'store_master' AS table_name, 'prov_state_cd' AS column_name, COUNT(*) AS n_distinct FROM (SELECT DISTINCT prov_state_cd FROM store_master) d
UNION ALL
SELECT 'store_master' AS table_name, 'zip_cd' AS column_name, COUNT(*) AS n_distinct FROM (SELECT DISTINCT zip_cd FROM store_master) d
UNION ALL
SELECT 'store_master' AS table_name, 'country_cd' AS column_name, COUNT(*) AS n_distinct FROM (SELECT DISTINCT country_cd FROM store_master) d
UNION ALL
SELECT 'store_master' AS table_name, 'open_dt' AS column_name, COUNT(*) AS n_distinct FROM (SELECT DISTINCT open_dt FROM store_master) d
UNION ALL
SELECT 'store_master' AS table_name, 'close_dt' AS column_name, COUNT(*) AS n_distinct FROM (SELECT DISTINCT close_dt FROM store_master) d
UNION ALL
SELECT 'store_master' AS table_name, 'sq_ft' AS column_name, COUNT(*) AS n_distinct FROM (SELECT DISTINCT sq_ft FROM store_master) d
