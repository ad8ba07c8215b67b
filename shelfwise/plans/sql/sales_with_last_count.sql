-- Daily sales without a count that day; each date of a count is compared with every sale.
WITH sold AS (
    SELECT trans_dt, prod_key, store_key, sum(sales_qty)::BIGINT AS sales_qty, sum(sales_amt)::DOUBLE AS sales_amt
    FROM pos_sales GROUP BY ALL
), counted AS (
    SELECT cal_dt, prod_key, store_key, avg(inventory_on_hand_qty) AS on_hand_qty
    FROM inventory_snapshot GROUP BY ALL
), uncounted AS (
    SELECT * FROM sold s WHERE NOT EXISTS (
        SELECT 1 FROM counted c WHERE c.cal_dt = s.trans_dt AND c.prod_key = s.prod_key AND c.store_key = s.store_key)
), latest AS (
    SELECT s.trans_dt, s.prod_key, s.store_key, max(c.cal_dt) AS last_count_dt
    FROM uncounted s JOIN counted c ON c.prod_key = s.prod_key AND c.store_key = s.store_key AND c.cal_dt < s.trans_dt
    GROUP BY ALL
)
SELECT s.trans_dt, s.prod_key, s.store_key, s.sales_qty, s.sales_amt,
       l.last_count_dt, (s.trans_dt - l.last_count_dt)::INT AS age_days, c.on_hand_qty
FROM uncounted s
LEFT JOIN latest l USING (trans_dt, prod_key, store_key)
LEFT JOIN counted c ON c.cal_dt = l.last_count_dt AND c.prod_key = s.prod_key AND c.store_key = s.store_key
