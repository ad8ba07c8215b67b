-- Missing values per column of the five source tables.
-- Written independently of the DataFrame code as a cross-check, in DuckDB SQL.
SELECT 'pos_sales' AS table_name, 'trans_dt' AS column_name, COUNT(*) FILTER (WHERE trans_dt IS NULL) AS n_missing, COUNT(*) AS n_rows FROM pos_sales
UNION ALL
SELECT 'pos_sales' AS table_name, 'prod_key' AS column_name, COUNT(*) FILTER (WHERE prod_key IS NULL) AS n_missing, COUNT(*) AS n_rows FROM pos_sales
UNION ALL
SELECT 'pos_sales' AS table_name, 'store_key' AS column_name, COUNT(*) FILTER (WHERE store_key IS NULL) AS n_missing, COUNT(*) AS n_rows FROM pos_sales
UNION ALL
SELECT 'pos_sales' AS table_name, 'sales_qty' AS column_name, COUNT(*) FILTER (WHERE sales_qty IS NULL) AS n_missing, COUNT(*) AS n_rows FROM pos_sales
UNION ALL
SELECT 'pos_sales' AS table_name, 'sales_amt' AS column_name, COUNT(*) FILTER (WHERE sales_amt IS NULL) AS n_missing, COUNT(*) AS n_rows FROM pos_sales
UNION ALL
SELECT 'pos_sales' AS table_name, 'sales_cost' AS column_name, COUNT(*) FILTER (WHERE sales_cost IS NULL) AS n_missing, COUNT(*) AS n_rows FROM pos_sales
UNION ALL
SELECT 'pos_sales' AS table_name, 'load_ts' AS column_name, COUNT(*) FILTER (WHERE load_ts IS NULL) AS n_missing, COUNT(*) AS n_rows FROM pos_sales
UNION ALL
SELECT 'inventory_snapshot' AS table_name, 'cal_dt' AS column_name, COUNT(*) FILTER (WHERE cal_dt IS NULL) AS n_missing, COUNT(*) AS n_rows FROM inventory_snapshot
UNION ALL
SELECT 'inventory_snapshot' AS table_name, 'prod_key' AS column_name, COUNT(*) FILTER (WHERE prod_key IS NULL) AS n_missing, COUNT(*) AS n_rows FROM inventory_snapshot
UNION ALL
SELECT 'inventory_snapshot' AS table_name, 'store_key' AS column_name, COUNT(*) FILTER (WHERE store_key IS NULL) AS n_missing, COUNT(*) AS n_rows FROM inventory_snapshot
UNION ALL
SELECT 'inventory_snapshot' AS table_name, 'inventory_on_hand_qty' AS column_name, COUNT(*) FILTER (WHERE inventory_on_hand_qty IS NULL) AS n_missing, COUNT(*) AS n_rows FROM inventory_snapshot
UNION ALL
SELECT 'inventory_snapshot' AS table_name, 'inventory_on_order_qty' AS column_name, COUNT(*) FILTER (WHERE inventory_on_order_qty IS NULL) AS n_missing, COUNT(*) AS n_rows FROM inventory_snapshot
UNION ALL
SELECT 'inventory_snapshot' AS table_name, 'out_of_stock_flg' AS column_name, COUNT(*) FILTER (WHERE out_of_stock_flg IS NULL) AS n_missing, COUNT(*) AS n_rows FROM inventory_snapshot
UNION ALL
SELECT 'inventory_snapshot' AS table_name, 'waste_qty' AS column_name, COUNT(*) FILTER (WHERE waste_qty IS NULL) AS n_missing, COUNT(*) AS n_rows FROM inventory_snapshot
UNION ALL
SELECT 'inventory_snapshot' AS table_name, 'promotion_flg' AS column_name, COUNT(*) FILTER (WHERE promotion_flg IS NULL) AS n_missing, COUNT(*) AS n_rows FROM inventory_snapshot
UNION ALL
SELECT 'inventory_snapshot' AS table_name, 'next_delivery_dt' AS column_name, COUNT(*) FILTER (WHERE next_delivery_dt IS NULL) AS n_missing, COUNT(*) AS n_rows FROM inventory_snapshot
UNION ALL
SELECT 'biz_calendar' AS table_name, 'cal_dt' AS column_name, COUNT(*) FILTER (WHERE cal_dt IS NULL) AS n_missing, COUNT(*) AS n_rows FROM biz_calendar
UNION ALL
SELECT 'biz_calendar' AS table_name, 'day_of_wk_num' AS column_name, COUNT(*) FILTER (WHERE day_of_wk_num IS NULL) AS n_missing, COUNT(*) AS n_rows FROM biz_calendar
UNION ALL
SELECT 'biz_calendar' AS table_name, 'day_of_wk_desc' AS column_name, COUNT(*) FILTER (WHERE (day_of_wk_desc IS NULL OR lower(trim(day_of_wk_desc)) = 'nan')) AS n_missing, COUNT(*) AS n_rows FROM biz_calendar
UNION ALL
SELECT 'biz_calendar' AS table_name, 'yr_num' AS column_name, COUNT(*) FILTER (WHERE yr_num IS NULL) AS n_missing, COUNT(*) AS n_rows FROM biz_calendar
UNION ALL
SELECT 'biz_calendar' AS table_name, 'wk_num' AS column_name, COUNT(*) FILTER (WHERE wk_num IS NULL) AS n_missing, COUNT(*) AS n_rows FROM biz_calendar
UNION ALL
SELECT 'biz_calendar' AS table_name, 'yr_wk_num' AS column_name, COUNT(*) FILTER (WHERE yr_wk_num IS NULL) AS n_missing, COUNT(*) AS n_rows FROM biz_calendar
UNION ALL
SELECT 'biz_calendar' AS table_name, 'mnth_num' AS column_name, COUNT(*) FILTER (WHERE mnth_num IS NULL) AS n_missing, COUNT(*) AS n_rows FROM biz_calendar
UNION ALL
SELECT 'biz_calendar' AS table_name, 'mnth_desc' AS column_name, COUNT(*) FILTER (WHERE (mnth_desc IS NULL OR lower(trim(mnth_desc)) = 'nan')) AS n_missing, COUNT(*) AS n_rows FROM biz_calendar
UNION ALL
SELECT 'biz_calendar' AS table_name, 'qtr_num' AS column_name, COUNT(*) FILTER (WHERE qtr_num IS NULL) AS n_missing, COUNT(*) AS n_rows FROM biz_calendar
UNION ALL
SELECT 'biz_calendar' AS table_name, 'cal_yr_num' AS column_name, COUNT(*) FILTER (WHERE cal_yr_num IS NULL) AS n_missing, COUNT(*) AS n_rows FROM biz_calendar
UNION ALL
SELECT 'biz_calendar' AS table_name, 'day_of_mnth_num' AS column_name, COUNT(*) FILTER (WHERE day_of_mnth_num IS NULL) AS n_missing, COUNT(*) AS n_rows FROM biz_calendar
UNION ALL
SELECT 'product_master' AS table_name, 'prod_key' AS column_name, COUNT(*) FILTER (WHERE prod_key IS NULL) AS n_missing, COUNT(*) AS n_rows FROM product_master
UNION ALL
SELECT 'product_master' AS table_name, 'prod_name' AS column_name, COUNT(*) FILTER (WHERE (prod_name IS NULL OR lower(trim(prod_name)) = 'nan')) AS n_missing, COUNT(*) AS n_rows FROM product_master
UNION ALL
SELECT 'product_master' AS table_name, 'brand_name' AS column_name, COUNT(*) FILTER (WHERE (brand_name IS NULL OR lower(trim(brand_name)) = 'nan')) AS n_missing, COUNT(*) AS n_rows FROM product_master
UNION ALL
SELECT 'product_master' AS table_name, 'dept_desc' AS column_name, COUNT(*) FILTER (WHERE (dept_desc IS NULL OR lower(trim(dept_desc)) = 'nan')) AS n_missing, COUNT(*) AS n_rows FROM product_master
UNION ALL
SELECT 'product_master' AS table_name, 'subcategory_desc' AS column_name, COUNT(*) FILTER (WHERE (subcategory_desc IS NULL OR lower(trim(subcategory_desc)) = 'nan')) AS n_missing, COUNT(*) AS n_rows FROM product_master
UNION ALL
SELECT 'product_master' AS table_name, 'pack_size_desc' AS column_name, COUNT(*) FILTER (WHERE (pack_size_desc IS NULL OR lower(trim(pack_size_desc)) = 'nan')) AS n_missing, COUNT(*) AS n_rows FROM product_master
UNION ALL
SELECT 'product_master' AS table_name, 'upc_cd' AS column_name, COUNT(*) FILTER (WHERE (upc_cd IS NULL OR lower(trim(upc_cd)) = 'nan')) AS n_missing, COUNT(*) AS n_rows FROM product_master
UNION ALL
SELECT 'product_master' AS table_name, 'list_price' AS column_name, COUNT(*) FILTER (WHERE list_price IS NULL) AS n_missing, COUNT(*) AS n_rows FROM product_master
UNION ALL
SELECT 'product_master' AS table_name, 'launch_dt' AS column_name, COUNT(*) FILTER (WHERE launch_dt IS NULL) AS n_missing, COUNT(*) AS n_rows FROM product_master
UNION ALL
SELECT 'product_master' AS table_name, 'discontinued_flg' AS column_name, COUNT(*) FILTER (WHERE discontinued_flg IS NULL) AS n_missing, COUNT(*) AS n_rows FROM product_master
UNION ALL
SELECT 'store_master' AS table_name, 'store_key' AS column_name, COUNT(*) FILTER (WHERE store_key IS NULL) AS n_missing, COUNT(*) AS n_rows FROM store_master
UNION ALL
SELECT 'store_master' AS table_name, 'store_num' AS column_name, COUNT(*) FILTER (WHERE (store_num IS NULL OR lower(trim(store_num)) = 'nan')) AS n_missing, COUNT(*) AS n_rows FROM store_master
UNION ALL
SELECT 'store_master' AS table_name, 'store_desc' AS column_name, COUNT(*) FILTER (WHERE (store_desc IS NULL OR lower(trim(store_desc)) = 'nan')) AS n_missing, COUNT(*) AS n_rows FROM store_master
UNION ALL
SELECT 'store_master' AS table_name, 'store_type_cd' AS column_name, COUNT(*) FILTER (WHERE (store_type_cd IS NULL OR lower(trim(store_type_cd)) = 'nan')) AS n_missing, COUNT(*) AS n_rows FROM store_master
UNION ALL
SELECT 'store_master' AS table_name, 'street_addr' AS column_name, COUNT(*) FILTER (WHERE (street_addr IS NULL OR lower(trim(street_addr)) = 'nan')) AS n_missing, COUNT(*) AS n_rows FROM store_master
UNION ALL
SELECT 'store_master' AS table_name, 'city_name' AS column_name, COUNT(*) FILTER (WHERE (city_name IS NULL OR lower(trim(city_name)) = 'nan')) AS n_missing, COUNT(*) AS n_rows FROM store_master
UNION ALL
SELECT 'store_master' AS table_name, 'prov_state_cd' AS column_name, COUNT(*) FILTER (WHERE (prov_state_cd IS NULL OR lower(trim(prov_state_cd)) = 'nan')) AS n_missing, COUNT(*) AS n_rows FROM store_master
UNION ALL
SELECT 'store_master' AS table_name, 'zip_cd' AS column_name, COUNT(*) FILTER (WHERE (zip_cd IS NULL OR lower(trim(zip_cd)) = 'nan')) AS n_missing, COUNT(*) AS n_rows FROM store_master
UNION ALL
SELECT 'store_master' AS table_name, 'country_cd' AS column_name, COUNT(*) FILTER (WHERE (country_cd IS NULL OR lower(trim(country_cd)) = 'nan')) AS n_missing, COUNT(*) AS n_rows FROM store_master
UNION ALL
SELECT 'store_master' AS table_name, 'open_dt' AS column_name, COUNT(*) FILTER (WHERE open_dt IS NULL) AS n_missing, COUNT(*) AS n_rows FROM store_master
UNION ALL
SELECT 'store_master' AS table_name, 'close_dt' AS column_name, COUNT(*) FILTER (WHERE close_dt IS NULL) AS n_missing, COUNT(*) AS n_rows FROM store_master
UNION ALL
SELECT 'store_master' AS table_name, 'sq_ft' AS column_name, COUNT(*) FILTER (WHERE sq_ft IS NULL) AS n_missing, COUNT(*) AS n_rows FROM store_master
