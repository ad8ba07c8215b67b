-- Latest stock per product and store, and how many weeks it lasts at the rate of the last 13.
WITH latest AS (
    SELECT *, MAX(cal_dt) OVER (PARTITION BY prod_key, store_key) AS last_dt, MAX(cal_dt) OVER () AS list_dt
    FROM inventory_snapshot
), stock AS (
    SELECT prod_key, store_key, last_dt, list_dt, AVG(inventory_on_hand_qty) AS on_hand,
           AVG(inventory_on_order_qty) AS on_order, MIN(next_delivery_dt) AS delivery
    FROM latest WHERE cal_dt = last_dt
    GROUP BY ALL
), cover AS (
    SELECT s.*, COALESCE((SELECT SUM(sales_qty) FROM pos_sales p
                          WHERE p.prod_key = s.prod_key AND p.store_key = s.store_key
                            AND p.trans_dt BETWEEN s.list_dt - 90 AND s.list_dt), 0) AS sold
    FROM stock s
)
SELECT prod_key, store_key, last_dt AS last_count_dt, on_hand AS on_hand_qty, on_order AS on_order_qty,
       delivery AS next_delivery_dt, CAST(sold AS BIGINT) AS recent_sales_qty,
       CASE WHEN sold > 0 THEN on_hand / (sold / 13.0::DOUBLE) END AS weeks_of_supply
FROM cover
