-- Date, product and store keys with more than one daily position row.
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
)
SELECT cal_dt, prod_key, store_key, COUNT(*) AS unique_entries
FROM joined
GROUP BY cal_dt, prod_key, store_key
HAVING COUNT(*) > 1
