-- Lists are applied one after another; a contradictory product keeps its state from the list before.
WITH RECURSIVE lists AS (
    SELECT snapshot_dt, row_number() OVER (ORDER BY snapshot_dt) AS n, lead(snapshot_dt) OVER (ORDER BY snapshot_dt) AS next_dt
    FROM (SELECT DISTINCT snapshot_dt FROM product_snapshots)
), listed AS (
    SELECT n, prod_key, {'b': brand_name, 'd': dept_desc, 's': subcategory_desc, 'p': list_price, 'x': discontinued_flg} AS state
    FROM product_snapshots JOIN lists USING (snapshot_dt) GROUP BY ALL
), states AS (
    SELECT n, prod_key, any_value(state) AS state, count(*) > 1 AS differs FROM listed GROUP BY n, prod_key
), held AS (
    SELECT n, prod_key, state FROM states WHERE n = 1 AND NOT differs
    UNION ALL
    SELECT s.n, s.prod_key, CASE WHEN s.differs THEN h.state ELSE s.state END
    FROM (SELECT max(n) + 1 AS n FROM held) t JOIN states s ON s.n = t.n LEFT JOIN held h ON h.prod_key = s.prod_key
    WHERE NOT (s.differs AND h.state IS NULL)
), begun AS (
    SELECT h.*, count(*) FILTER (WHERE p.state IS NULL OR p.state IS DISTINCT FROM h.state)
                OVER (PARTITION BY h.prod_key ORDER BY h.n) AS version
    FROM held h LEFT JOIN held p ON p.prod_key = h.prod_key AND p.n = h.n - 1
), spans AS (
    SELECT prod_key, version, min(n) AS first_n, max(n) AS last_n, any_value(state) AS state FROM begun GROUP BY ALL
)
SELECT prod_key, f.snapshot_dt AS valid_from, l.next_dt AS valid_to, state.b AS brand_name, state.d AS dept_desc,
       state.s AS subcategory_desc, state.p AS list_price, state.x AS discontinued_flg
FROM spans JOIN lists f ON f.n = first_n JOIN lists l ON l.n = last_n
