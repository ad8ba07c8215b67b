-- Row count of every table.
-- Written independently of the DataFrame code as a cross-check, in DuckDB SQL.
SELECT 'pos_sales' AS table_name, COUNT(*) AS n_rows FROM pos_sales
UNION ALL
SELECT 'inventory_snapshot' AS table_name, COUNT(*) AS n_rows FROM inventory_snapshot
UNION ALL
SELECT 'biz_calendar' AS table_name, COUNT(*) AS n_rows FROM biz_calendar
UNION ALL
SELECT 'product_master' AS table_name, COUNT(*) AS n_rows FROM product_master
UNION ALL
SELECT 'store_master' AS table_name, COUNT(*) AS n_rows FROM store_master
UNION ALL
SELECT 'landing_files' AS table_name, COUNT(*) AS n_rows FROM landing_files
