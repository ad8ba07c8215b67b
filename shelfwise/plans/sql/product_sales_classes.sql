WITH totals AS (
    SELECT prod_key, sum(sales_amt) AS amount FROM pos_sales WHERE prod_key IS NOT NULL GROUP BY ALL
), ranked AS (
    SELECT *, row_number() OVER w AS sales_rank,
           sum(greatest(amount, 0)) OVER (w ROWS UNBOUNDED PRECEDING) AS reached,
           sum(greatest(amount, 0)) OVER () AS total
    FROM totals WINDOW w AS (ORDER BY amount DESC, prod_key)
)
SELECT prod_key, amount::DOUBLE AS sales_amt, sales_rank,
       CASE WHEN amount > 0 THEN reached::DOUBLE / total::DOUBLE END AS cum_share,
       CASE WHEN amount <= 0 THEN 'C'
            WHEN (reached - amount) * 100 < total * 80 THEN 'A'
            WHEN (reached - amount) * 100 < total * 95 THEN 'B' ELSE 'C' END AS sales_class
FROM ranked
