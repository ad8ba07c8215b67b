-- Published dimension tables keep every row and column of their sources.
-- Written independently of the DataFrame code as a cross-check, in DuckDB SQL.
SELECT 'store' AS table_name, COUNT(*) AS n_rows, 12 AS n_columns FROM store_master
UNION ALL
SELECT 'product' AS table_name, COUNT(*) AS n_rows, 10 AS n_columns FROM product_master
UNION ALL
SELECT 'calendar' AS table_name, COUNT(*) AS n_rows, 11 AS n_columns FROM biz_calendar
