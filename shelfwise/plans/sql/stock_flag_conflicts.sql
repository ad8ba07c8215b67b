-- Stock counts whose out-of-stock flag disagrees with the on-hand count.
-- Written independently of the DataFrame code as a cross-check, in DuckDB SQL.
SELECT cal_dt, prod_key, store_key, inventory_on_hand_qty, out_of_stock_flg,
       CASE WHEN out_of_stock_flg = 1 AND inventory_on_hand_qty > 0 THEN 'flagged_out_with_stock'
            ELSE 'out_without_flag' END AS conflict
FROM inventory_snapshot
WHERE (out_of_stock_flg = 1 AND inventory_on_hand_qty > 0)
   OR (out_of_stock_flg = 0 AND inventory_on_hand_qty <= 0)
