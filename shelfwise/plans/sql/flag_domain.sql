-- Distinct out-of-stock flag values, whether allowed, and their rows.
-- Written independently of the DataFrame code as a cross-check, in DuckDB SQL.
SELECT out_of_stock_flg AS value,
       CASE WHEN out_of_stock_flg IS NULL THEN NULL ELSE out_of_stock_flg IN (0, 1) END AS is_allowed,
       COUNT(*) AS n_rows
FROM inventory_snapshot
GROUP BY out_of_stock_flg
