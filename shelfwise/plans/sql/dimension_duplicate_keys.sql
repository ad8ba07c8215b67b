-- Product and store keys with more than one master row.
-- Written independently of the DataFrame code as a cross-check, in DuckDB SQL.
SELECT 'product_master' AS table_name, prod_key AS key_value, COUNT(*) AS n_rows
FROM product_master GROUP BY prod_key HAVING COUNT(*) > 1
UNION ALL
SELECT 'store_master' AS table_name, store_key AS key_value, COUNT(*) AS n_rows
FROM store_master GROUP BY store_key HAVING COUNT(*) > 1
