-- Daily sales groups with no stock count of the same date, product and store.
-- Written independently of the DataFrame code as a cross-check, in DuckDB SQL.
WITH daily_sales AS (
    SELECT trans_dt, prod_key, store_key,
           SUM(sales_qty) AS sales_qty, SUM(sales_amt) AS sales_amt, SUM(sales_cost) AS sales_cost
    FROM pos_sales
    GROUP BY trans_dt, prod_key, store_key
)
SELECT s.trans_dt, s.prod_key, s.store_key, CAST(s.sales_qty AS BIGINT) AS sales_qty,
       CAST(s.sales_amt AS DOUBLE) AS sales_amt, CAST(s.sales_cost AS DOUBLE) AS sales_cost
FROM daily_sales s
WHERE NOT EXISTS (SELECT 1 FROM inventory_snapshot i
                  WHERE i.cal_dt = s.trans_dt AND i.prod_key = s.prod_key AND i.store_key = s.store_key)
