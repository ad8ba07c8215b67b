-- Missing values per column of the sales-to-inventory full outer join.
-- Written independently of the DataFrame code as a cross-check, in DuckDB SQL.
WITH daily_sales AS (
    SELECT trans_dt, prod_key, store_key,
           SUM(sales_qty) AS sales_qty, SUM(sales_amt) AS sales_amt, SUM(sales_cost) AS sales_cost
    FROM pos_sales
    GROUP BY trans_dt, prod_key, store_key
), foj AS (
    SELECT s.trans_dt, s.prod_key, s.store_key,
           i.cal_dt, i.prod_key AS inventory_prod_key, i.store_key AS inventory_store_key,
           CAST(s.sales_qty AS BIGINT) AS sales_qty, CAST(s.sales_amt AS DOUBLE) AS sales_amt,
           CAST(s.sales_cost AS DOUBLE) AS sales_cost,
           i.inventory_on_hand_qty, i.inventory_on_order_qty, i.out_of_stock_flg, i.waste_qty,
           CASE WHEN i.cal_dt IS NOT NULL OR i.prod_key IS NOT NULL OR i.store_key IS NOT NULL THEN 1 END AS from_inventory
    FROM daily_sales s
    FULL OUTER JOIN inventory_snapshot i
      ON s.trans_dt = i.cal_dt AND s.prod_key = i.prod_key AND s.store_key = i.store_key
)
SELECT 'trans_dt' AS column_name, COUNT(*) FILTER (WHERE trans_dt IS NULL) AS n_missing FROM foj
UNION ALL
SELECT 'prod_key' AS column_name, COUNT(*) FILTER (WHERE prod_key IS NULL) AS n_missing FROM foj
UNION ALL
SELECT 'store_key' AS column_name, COUNT(*) FILTER (WHERE store_key IS NULL) AS n_missing FROM foj
UNION ALL
SELECT 'cal_dt' AS column_name, COUNT(*) FILTER (WHERE cal_dt IS NULL) AS n_missing FROM foj
UNION ALL
SELECT 'inventory_prod_key' AS column_name, COUNT(*) FILTER (WHERE inventory_prod_key IS NULL) AS n_missing FROM foj
UNION ALL
SELECT 'inventory_store_key' AS column_name, COUNT(*) FILTER (WHERE inventory_store_key IS NULL) AS n_missing FROM foj
UNION ALL
SELECT 'sales_qty' AS column_name, COUNT(*) FILTER (WHERE sales_qty IS NULL) AS n_missing FROM foj
UNION ALL
SELECT 'sales_amt' AS column_name, COUNT(*) FILTER (WHERE (sales_amt IS NULL OR isnan(sales_amt))) AS n_missing FROM foj
UNION ALL
SELECT 'sales_cost' AS column_name, COUNT(*) FILTER (WHERE (sales_cost IS NULL OR isnan(sales_cost))) AS n_missing FROM foj
UNION ALL
SELECT 'inventory_on_hand_qty' AS column_name, COUNT(*) FILTER (WHERE inventory_on_hand_qty IS NULL) AS n_missing FROM foj
UNION ALL
SELECT 'inventory_on_order_qty' AS column_name, COUNT(*) FILTER (WHERE inventory_on_order_qty IS NULL) AS n_missing FROM foj
UNION ALL
SELECT 'out_of_stock_flg' AS column_name, COUNT(*) FILTER (WHERE out_of_stock_flg IS NULL) AS n_missing FROM foj
UNION ALL
SELECT 'waste_qty' AS column_name, COUNT(*) FILTER (WHERE waste_qty IS NULL) AS n_missing FROM foj
