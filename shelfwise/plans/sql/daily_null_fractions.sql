-- Missing shares of the daily position before and after the zero fill.
-- Written independently of the DataFrame code as a cross-check, in DuckDB SQL.
WITH daily_sales AS (
    SELECT trans_dt, prod_key, store_key,
           SUM(sales_qty) AS sales_qty, SUM(sales_amt) AS sales_amt, SUM(sales_cost) AS sales_cost
    FROM pos_sales
    GROUP BY trans_dt, prod_key, store_key
),
joined AS (
    SELECT i.cal_dt, i.prod_key, i.store_key,
           s.sales_qty, s.sales_amt, s.sales_cost,
           i.inventory_on_hand_qty, i.inventory_on_order_qty, i.out_of_stock_flg, i.waste_qty,
           c.day_of_wk_num, c.yr_wk_num
    FROM inventory_snapshot i
    LEFT JOIN daily_sales s
      ON s.trans_dt = i.cal_dt AND s.prod_key = i.prod_key AND s.store_key = i.store_key
    LEFT JOIN biz_calendar c ON c.cal_dt = i.cal_dt
),
daily AS (
    SELECT cal_dt, prod_key, store_key,
           COALESCE(sales_qty, 0) AS sales_qty,
           COALESCE(sales_amt, 0) AS sales_amt,
           COALESCE(sales_cost, 0) AS sales_cost,
           inventory_on_hand_qty, inventory_on_order_qty, out_of_stock_flg, waste_qty,
           day_of_wk_num, yr_wk_num
    FROM joined
), flagged AS (
    SELECT d.*,
           CASE WHEN inventory_on_hand_qty IS NULL THEN NULL
                WHEN inventory_on_hand_qty < sales_qty THEN 1 ELSE 0 END AS low
    FROM daily d
)
SELECT 'before_fill' AS stage, 'cal_dt' AS column_name,
       CAST(COUNT(*) FILTER (WHERE cal_dt IS NULL) AS DOUBLE) / NULLIF(CAST(COUNT(*) AS DOUBLE), 0) AS null_fraction FROM joined
UNION ALL
SELECT 'before_fill' AS stage, 'prod_key' AS column_name,
       CAST(COUNT(*) FILTER (WHERE prod_key IS NULL) AS DOUBLE) / NULLIF(CAST(COUNT(*) AS DOUBLE), 0) AS null_fraction FROM joined
UNION ALL
SELECT 'before_fill' AS stage, 'store_key' AS column_name,
       CAST(COUNT(*) FILTER (WHERE store_key IS NULL) AS DOUBLE) / NULLIF(CAST(COUNT(*) AS DOUBLE), 0) AS null_fraction FROM joined
UNION ALL
SELECT 'before_fill' AS stage, 'sales_qty' AS column_name,
       CAST(COUNT(*) FILTER (WHERE sales_qty IS NULL) AS DOUBLE) / NULLIF(CAST(COUNT(*) AS DOUBLE), 0) AS null_fraction FROM joined
UNION ALL
SELECT 'before_fill' AS stage, 'sales_amt' AS column_name,
       CAST(COUNT(*) FILTER (WHERE sales_amt IS NULL) AS DOUBLE) / NULLIF(CAST(COUNT(*) AS DOUBLE), 0) AS null_fraction FROM joined
UNION ALL
SELECT 'before_fill' AS stage, 'sales_cost' AS column_name,
       CAST(COUNT(*) FILTER (WHERE sales_cost IS NULL) AS DOUBLE) / NULLIF(CAST(COUNT(*) AS DOUBLE), 0) AS null_fraction FROM joined
UNION ALL
SELECT 'before_fill' AS stage, 'inventory_on_hand_qty' AS column_name,
       CAST(COUNT(*) FILTER (WHERE inventory_on_hand_qty IS NULL) AS DOUBLE) / NULLIF(CAST(COUNT(*) AS DOUBLE), 0) AS null_fraction FROM joined
UNION ALL
SELECT 'before_fill' AS stage, 'inventory_on_order_qty' AS column_name,
       CAST(COUNT(*) FILTER (WHERE inventory_on_order_qty IS NULL) AS DOUBLE) / NULLIF(CAST(COUNT(*) AS DOUBLE), 0) AS null_fraction FROM joined
UNION ALL
SELECT 'before_fill' AS stage, 'out_of_stock_flg' AS column_name,
       CAST(COUNT(*) FILTER (WHERE out_of_stock_flg IS NULL) AS DOUBLE) / NULLIF(CAST(COUNT(*) AS DOUBLE), 0) AS null_fraction FROM joined
UNION ALL
SELECT 'before_fill' AS stage, 'waste_qty' AS column_name,
       CAST(COUNT(*) FILTER (WHERE waste_qty IS NULL) AS DOUBLE) / NULLIF(CAST(COUNT(*) AS DOUBLE), 0) AS null_fraction FROM joined
UNION ALL
SELECT 'before_fill' AS stage, 'day_of_wk_num' AS column_name,
       CAST(COUNT(*) FILTER (WHERE day_of_wk_num IS NULL) AS DOUBLE) / NULLIF(CAST(COUNT(*) AS DOUBLE), 0) AS null_fraction FROM joined
UNION ALL
SELECT 'before_fill' AS stage, 'yr_wk_num' AS column_name,
       CAST(COUNT(*) FILTER (WHERE yr_wk_num IS NULL) AS DOUBLE) / NULLIF(CAST(COUNT(*) AS DOUBLE), 0) AS null_fraction FROM joined
UNION ALL
SELECT 'after_fill' AS stage, 'cal_dt' AS column_name,
       CAST(COUNT(*) FILTER (WHERE (cal_dt) IS NULL) AS DOUBLE) / NULLIF(CAST(COUNT(*) AS DOUBLE), 0) AS null_fraction FROM flagged
UNION ALL
SELECT 'after_fill' AS stage, 'prod_key' AS column_name,
       CAST(COUNT(*) FILTER (WHERE (prod_key) IS NULL) AS DOUBLE) / NULLIF(CAST(COUNT(*) AS DOUBLE), 0) AS null_fraction FROM flagged
UNION ALL
SELECT 'after_fill' AS stage, 'store_key' AS column_name,
       CAST(COUNT(*) FILTER (WHERE (store_key) IS NULL) AS DOUBLE) / NULLIF(CAST(COUNT(*) AS DOUBLE), 0) AS null_fraction FROM flagged
UNION ALL
SELECT 'after_fill' AS stage, 'sales_qty' AS column_name,
       CAST(COUNT(*) FILTER (WHERE (sales_qty) IS NULL) AS DOUBLE) / NULLIF(CAST(COUNT(*) AS DOUBLE), 0) AS null_fraction FROM flagged
UNION ALL
SELECT 'after_fill' AS stage, 'sales_amt' AS column_name,
       CAST(COUNT(*) FILTER (WHERE (sales_amt) IS NULL) AS DOUBLE) / NULLIF(CAST(COUNT(*) AS DOUBLE), 0) AS null_fraction FROM flagged
UNION ALL
SELECT 'after_fill' AS stage, 'sales_cost' AS column_name,
       CAST(COUNT(*) FILTER (WHERE (sales_cost) IS NULL) AS DOUBLE) / NULLIF(CAST(COUNT(*) AS DOUBLE), 0) AS null_fraction FROM flagged
UNION ALL
SELECT 'after_fill' AS stage, 'inventory_on_hand_qty' AS column_name,
       CAST(COUNT(*) FILTER (WHERE (inventory_on_hand_qty) IS NULL) AS DOUBLE) / NULLIF(CAST(COUNT(*) AS DOUBLE), 0) AS null_fraction FROM flagged
UNION ALL
SELECT 'after_fill' AS stage, 'inventory_on_order_qty' AS column_name,
       CAST(COUNT(*) FILTER (WHERE (inventory_on_order_qty) IS NULL) AS DOUBLE) / NULLIF(CAST(COUNT(*) AS DOUBLE), 0) AS null_fraction FROM flagged
UNION ALL
SELECT 'after_fill' AS stage, 'out_of_stock_flg' AS column_name,
       CAST(COUNT(*) FILTER (WHERE (out_of_stock_flg) IS NULL) AS DOUBLE) / NULLIF(CAST(COUNT(*) AS DOUBLE), 0) AS null_fraction FROM flagged
UNION ALL
SELECT 'after_fill' AS stage, 'waste_qty' AS column_name,
       CAST(COUNT(*) FILTER (WHERE (waste_qty) IS NULL) AS DOUBLE) / NULLIF(CAST(COUNT(*) AS DOUBLE), 0) AS null_fraction FROM flagged
UNION ALL
SELECT 'after_fill' AS stage, 'day_of_wk_num' AS column_name,
       CAST(COUNT(*) FILTER (WHERE (day_of_wk_num) IS NULL) AS DOUBLE) / NULLIF(CAST(COUNT(*) AS DOUBLE), 0) AS null_fraction FROM flagged
UNION ALL
SELECT 'after_fill' AS stage, 'yr_wk_num' AS column_name,
       CAST(COUNT(*) FILTER (WHERE (yr_wk_num) IS NULL) AS DOUBLE) / NULLIF(CAST(COUNT(*) AS DOUBLE), 0) AS null_fraction FROM flagged
UNION ALL
SELECT 'after_fill' AS stage, 'eow_stock_level' AS column_name,
       CAST(COUNT(*) FILTER (WHERE (CASE WHEN day_of_wk_num = 6 THEN inventory_on_hand_qty END) IS NULL) AS DOUBLE) / NULLIF(CAST(COUNT(*) AS DOUBLE), 0) AS null_fraction FROM flagged
UNION ALL
SELECT 'after_fill' AS stage, 'eow_stock_on_order' AS column_name,
       CAST(COUNT(*) FILTER (WHERE (CASE WHEN day_of_wk_num = 6 THEN inventory_on_order_qty END) IS NULL) AS DOUBLE) / NULLIF(CAST(COUNT(*) AS DOUBLE), 0) AS null_fraction FROM flagged
UNION ALL
SELECT 'after_fill' AS stage, 'low_stock_flg' AS column_name,
       CAST(COUNT(*) FILTER (WHERE (low) IS NULL) AS DOUBLE) / NULLIF(CAST(COUNT(*) AS DOUBLE), 0) AS null_fraction FROM flagged
UNION ALL
SELECT 'after_fill' AS stage, 'low_stock_impact' AS column_name,
       CAST(COUNT(*) FILTER (WHERE (low + out_of_stock_flg) IS NULL) AS DOUBLE) / NULLIF(CAST(COUNT(*) AS DOUBLE), 0) AS null_fraction FROM flagged
UNION ALL
SELECT 'after_fill' AS stage, 'potential_low_stock_impact' AS column_name,
       CAST(COUNT(*) FILTER (WHERE (CASE WHEN low = 1 THEN sales_qty - inventory_on_hand_qty ELSE 0 END) IS NULL) AS DOUBLE) / NULLIF(CAST(COUNT(*) AS DOUBLE), 0) AS null_fraction FROM flagged
UNION ALL
SELECT 'after_fill' AS stage, 'no_stock_impact' AS column_name,
       CAST(COUNT(*) FILTER (WHERE (CASE WHEN out_of_stock_flg = 1 THEN sales_amt ELSE 0 END) IS NULL) AS DOUBLE) / NULLIF(CAST(COUNT(*) AS DOUBLE), 0) AS null_fraction FROM flagged
