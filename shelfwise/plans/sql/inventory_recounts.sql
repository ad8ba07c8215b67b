-- Day, product and store keys counted more than once with different on-hand values.
-- Written independently of the DataFrame code as a cross-check, in DuckDB SQL.
SELECT cal_dt, prod_key, store_key, COUNT(*) AS n_rows,
       COUNT(DISTINCT inventory_on_hand_qty) AS n_on_hand_values,
       MIN(inventory_on_hand_qty) AS min_on_hand, MAX(inventory_on_hand_qty) AS max_on_hand
FROM inventory_snapshot
GROUP BY cal_dt, prod_key, store_key
HAVING COUNT(DISTINCT inventory_on_hand_qty) > 1
