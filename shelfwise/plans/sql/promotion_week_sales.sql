-- Sales on the days of promoted and other counts, per week, product and store.
WITH lines AS (
    SELECT trans_dt, prod_key, store_key, SUM(sales_qty) AS qty, SUM(sales_amt) AS amt FROM pos_sales GROUP BY ALL
)
SELECT c.yr_wk_num, i.prod_key, i.store_key, i.promotion_flg, COUNT(*) AS n_counts,
       CAST(SUM(COALESCE(l.qty, 0)) AS BIGINT) AS total_sales_qty, CAST(SUM(COALESCE(l.amt, 0)) AS DOUBLE) AS total_sales_amt
FROM inventory_snapshot i
LEFT JOIN lines l ON l.trans_dt = i.cal_dt AND l.prod_key = i.prod_key AND l.store_key = i.store_key
LEFT JOIN biz_calendar c ON c.cal_dt = i.cal_dt
GROUP BY ALL
