-- Sales, cost and out-of-stock days per state code and calendar month.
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
),
states AS (
    SELECT DISTINCT store_key, prov_state_cd FROM store_master
)
SELECT 'US-' || s.prov_state_cd AS state_code, c.cal_yr_num, c.mnth_num,
       CAST(SUM(d.sales_amt) AS DOUBLE) AS total_sales_amt,
       CAST(SUM(d.sales_cost) AS DOUBLE) AS total_sales_cost,
       CAST(SUM(d.out_of_stock_flg) AS BIGINT) AS no_stock_days,
       COUNT(*) AS n_counts
FROM daily d
LEFT JOIN biz_calendar c ON c.cal_dt = d.cal_dt
LEFT JOIN states s ON s.store_key = d.store_key
GROUP BY 'US-' || s.prov_state_cd, c.cal_yr_num, c.mnth_num
