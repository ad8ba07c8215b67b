-- Receipt lines that occur more than once with every column equal, with their copy counts.
-- Written independently of the DataFrame code as a cross-check, in DuckDB SQL.
SELECT trans_dt, prod_key, store_key, sales_qty, sales_amt, sales_cost, load_ts, COUNT(*) AS n_copies
FROM pos_sales
GROUP BY trans_dt, prod_key, store_key, sales_qty, sales_amt, sales_cost, load_ts
HAVING COUNT(*) > 1
