-- Earliest and latest date of stock counts and sales lines.
-- Written independently of the DataFrame code as a cross-check, in DuckDB SQL.
SELECT 'inventory_snapshot' AS table_name, MIN(cal_dt) AS min_dt, MAX(cal_dt) AS max_dt FROM inventory_snapshot
UNION ALL
SELECT 'pos_sales' AS table_name, MIN(trans_dt) AS min_dt, MAX(trans_dt) AS max_dt FROM pos_sales
