WITH sold AS (
    SELECT trans_dt, prod_key, store_key, sum(sales_qty) AS units
    FROM pos_sales
    GROUP BY ALL
)
SELECT i.store_key,
       count(DISTINCT i.cal_dt) AS counted_days,
       sum(CASE WHEN i.out_of_stock_flg = 1 THEN coalesce(s.units, 0) ELSE 0 END)::BIGINT AS units_sold_while_out
FROM inventory_snapshot i
LEFT JOIN sold s ON s.trans_dt = i.cal_dt AND s.prod_key = i.prod_key AND s.store_key = i.store_key
GROUP BY i.store_key
