-- Lines, money and dates per day count between sale and load (UTC).
-- Written independently of the DataFrame code as a cross-check, in DuckDB SQL.
WITH lines AS (
    SELECT CAST(floor(epoch_us(load_ts) / 86400000000.0) AS BIGINT) - (trans_dt - DATE '1970-01-01') AS days_late,
           sales_amt, trans_dt
    FROM pos_sales
)
SELECT CAST(days_late AS INT) AS days_late, COUNT(*) AS n_lines, CAST(SUM(sales_amt) AS DOUBLE) AS total_sales_amt,
       COUNT(DISTINCT trans_dt) AS n_dates
FROM lines
GROUP BY days_late
