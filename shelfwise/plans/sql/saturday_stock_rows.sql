-- Stock counts taken on weekday 6 with their week.
-- Written independently of the DataFrame code as a cross-check, in DuckDB SQL.
SELECT i.cal_dt, i.prod_key, i.store_key, i.inventory_on_hand_qty, i.inventory_on_order_qty, c.yr_wk_num
FROM inventory_snapshot i
JOIN biz_calendar c ON c.cal_dt = i.cal_dt
WHERE c.day_of_wk_num = 6
