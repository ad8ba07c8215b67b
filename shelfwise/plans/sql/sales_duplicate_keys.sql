-- Date, product and store keys with several receipt lines.
-- Written independently of the DataFrame code as a cross-check, in DuckDB SQL.
SELECT trans_dt, prod_key, store_key, COUNT(*) AS unique_entries
FROM pos_sales
GROUP BY trans_dt, prod_key, store_key
HAVING COUNT(*) > 1
