-- Stock-count dates with no calendar row.
-- Written independently of the DataFrame code as a cross-check, in DuckDB SQL.
SELECT cal_dt, COUNT(*) AS n_rows
FROM inventory_snapshot i
WHERE NOT EXISTS (SELECT 1 FROM biz_calendar c WHERE c.cal_dt = i.cal_dt)
GROUP BY cal_dt
