-- What out-of-stock days sold less than the mean day in stock of the same product and store.
WITH days AS (
    SELECT i.cal_dt, i.prod_key, i.store_key, BOOL_OR(i.out_of_stock_flg = 1) AS is_out
    FROM inventory_snapshot i WHERE i.out_of_stock_flg IS NOT NULL GROUP BY ALL
), lines AS (
    SELECT trans_dt, prod_key, store_key, SUM(sales_qty) AS qty FROM pos_sales GROUP BY ALL
), sold AS (
    SELECT d.*, COALESCE(l.qty, 0) AS qty,
           AVG(CASE WHEN NOT d.is_out THEN COALESCE(l.qty, 0) END) OVER (PARTITION BY d.prod_key, d.store_key) AS usual
    FROM days d
    LEFT JOIN lines l ON l.trans_dt = d.cal_dt AND l.prod_key = d.prod_key AND l.store_key = d.store_key
), weekly AS (
    SELECT c.yr_wk_num, s.prod_key, s.store_key, COUNT(*) AS n_days, MAX(usual) AS usual_qty,
           SUM(CASE WHEN usual > qty THEN usual - qty WHEN usual IS NOT NULL THEN 0 END) AS lost_qty
    FROM sold s LEFT JOIN biz_calendar c ON c.cal_dt = s.cal_dt
    WHERE s.is_out GROUP BY ALL
)
SELECT w.*, w.lost_qty * (SELECT CAST(MAX(p.list_price) AS DOUBLE) FROM product_master p WHERE p.prod_key = w.prod_key) AS lost_amt
FROM weekly w
