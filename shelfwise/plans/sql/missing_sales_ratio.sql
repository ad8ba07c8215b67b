-- Full-outer-join rows without sales quantity per stock-count row.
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
SELECT CAST(COUNT(*) FILTER (WHERE sales_qty IS NULL) AS DOUBLE)
       / NULLIF(CAST((SELECT COUNT(*) FROM inventory_snapshot) AS DOUBLE), 0) AS ratio
FROM foj
