-- Successive counts, each joined to the sales and waste between them by date.
WITH days AS (
    SELECT cal_dt, prod_key, store_key, avg(inventory_on_hand_qty) AS stock, avg(waste_qty) AS waste
    FROM inventory_snapshot WHERE prod_key IS NOT NULL AND store_key IS NOT NULL GROUP BY ALL
), pairs AS (
    SELECT prod_key, store_key, cal_dt AS to_dt, stock,
           lag(cal_dt) OVER w AS from_dt, lag(stock) OVER w AS stock_before
    FROM days WHERE stock IS NOT NULL WINDOW w AS (PARTITION BY prod_key, store_key ORDER BY cal_dt)
), changes AS (
    SELECT prod_key, store_key, from_dt, to_dt, stock - stock_before AS stock_change,
           (SELECT coalesce(sum(sales_qty), 0)::BIGINT FROM pos_sales s
            WHERE s.prod_key = p.prod_key AND s.store_key = p.store_key AND s.trans_dt > p.from_dt AND s.trans_dt <= p.to_dt) AS sales_qty,
           (SELECT sum(waste) FROM days d
            WHERE d.prod_key = p.prod_key AND d.store_key = p.store_key AND d.cal_dt > p.from_dt AND d.cal_dt <= p.to_dt) AS waste_qty
    FROM pairs p WHERE from_dt IS NOT NULL
)
SELECT *, stock_change + sales_qty + waste_qty AS unexplained_qty FROM changes
