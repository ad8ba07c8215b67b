-- Runs of out-of-stock counts: the difference of two row numbers is constant within a run.
WITH counts AS (
    SELECT prod_key, store_key, cal_dt, COALESCE(BOOL_OR(out_of_stock_flg = 1), FALSE) AS is_out
    FROM inventory_snapshot GROUP BY ALL
), numbered AS (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY prod_key, store_key ORDER BY cal_dt)
            - ROW_NUMBER() OVER (PARTITION BY prod_key, store_key, is_out ORDER BY cal_dt) AS run
    FROM counts
)
SELECT prod_key, store_key, MIN(cal_dt) AS first_dt, MAX(cal_dt) AS last_dt, COUNT(*) AS n_counts
FROM numbered WHERE is_out
GROUP BY prod_key, store_key, run
