-- One row per stock count with sales sums and derived stock columns.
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
SELECT cal_dt, prod_key, store_key,
       CAST(sales_qty AS BIGINT) AS sales_qty, CAST(sales_amt AS DOUBLE) AS sales_amt,
       CAST(sales_cost AS DOUBLE) AS sales_cost,
       inventory_on_hand_qty, inventory_on_order_qty, out_of_stock_flg, waste_qty, day_of_wk_num, yr_wk_num,
       CASE WHEN day_of_wk_num = 6 THEN inventory_on_hand_qty END AS eow_stock_level,
       CASE WHEN day_of_wk_num = 6 THEN inventory_on_order_qty END AS eow_stock_on_order,
       CAST(low AS INT) AS low_stock_flg,
       CAST(low + out_of_stock_flg AS INT) AS low_stock_impact,
       CAST(CASE WHEN low = 1 THEN sales_qty - inventory_on_hand_qty ELSE 0 END AS BIGINT) AS potential_low_stock_impact,
       CAST(CASE WHEN out_of_stock_flg = 1 THEN sales_amt ELSE 0 END AS DOUBLE) AS no_stock_impact
FROM flagged
