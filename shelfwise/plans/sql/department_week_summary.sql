-- Each level summed from the daily position by itself.
WITH lines AS (
    SELECT trans_dt, prod_key, store_key, SUM(sales_qty) AS qty, SUM(sales_amt) AS amt, SUM(sales_cost) AS cost
    FROM pos_sales GROUP BY ALL
), names AS (
    SELECT prod_key, MIN({'d': dept_desc, 's': subcategory_desc}) AS n FROM product_master GROUP BY ALL
), fact AS (
    SELECT c.yr_wk_num, i.prod_key, i.store_key, n.n.d AS dept, n.n.s AS sub, SUM(COALESCE(l.amt, 0)) AS amt,
           SUM(COALESCE(l.cost, 0)) AS cost, SUM(i.out_of_stock_flg) AS oos
    FROM inventory_snapshot i
    LEFT JOIN lines l ON l.trans_dt = i.cal_dt AND l.prod_key = i.prod_key AND l.store_key = i.store_key
    LEFT JOIN biz_calendar c ON c.cal_dt = i.cal_dt
    LEFT JOIN names n ON n.prod_key = i.prod_key
    GROUP BY ALL
), levels AS (
    SELECT 'subcategory' AS level, dept AS dept_desc, sub AS subcategory_desc, * FROM fact
    UNION ALL SELECT 'department', dept, NULL, * FROM fact
    UNION ALL SELECT 'total', NULL, NULL, * FROM fact
)
SELECT yr_wk_num, level, dept_desc, subcategory_desc, CAST(SUM(amt) AS DOUBLE) AS total_sales_amt,
       CAST(SUM(amt) - SUM(cost) AS DOUBLE) AS total_profit, CAST(SUM(oos) AS BIGINT) AS no_stock_instances,
       COUNT(DISTINCT prod_key) FILTER (WHERE oos > 0) AS n_products_out
FROM levels
GROUP BY yr_wk_num, level, dept_desc, subcategory_desc
