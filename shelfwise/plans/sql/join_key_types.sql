-- Whether each pair of columns the build joins on has the same type.
-- Written independently of the DataFrame code as a cross-check, in DuckDB SQL.
WITH cols AS (
    SELECT table_name || '.' || column_name AS qualified, CASE
         WHEN data_type = 'BIGINT' THEN 'bigint'
         WHEN data_type = 'INTEGER' THEN 'int'
         WHEN data_type = 'VARCHAR' THEN 'string'
         WHEN data_type = 'DATE' THEN 'date'
         WHEN data_type = 'BOOLEAN' THEN 'boolean'
         WHEN data_type = 'DOUBLE' THEN 'double'
         WHEN data_type LIKE 'TIMESTAMP%' THEN 'timestamp'
         WHEN data_type LIKE 'DECIMAL%' THEN lower(replace(data_type, ' ', ''))
         ELSE lower(data_type) END AS data_type
    FROM information_schema.columns
), pairs(left_key, right_key) AS (
    VALUES ('pos_sales.trans_dt', 'inventory_snapshot.cal_dt'),
           ('pos_sales.prod_key', 'inventory_snapshot.prod_key'),
           ('pos_sales.store_key', 'inventory_snapshot.store_key'),
           ('inventory_snapshot.cal_dt', 'biz_calendar.cal_dt'),
           ('inventory_snapshot.prod_key', 'product_master.prod_key'),
           ('inventory_snapshot.store_key', 'store_master.store_key')
)
SELECT p.left_key, p.right_key, l.data_type AS left_type, r.data_type AS right_type, l.data_type = r.data_type AS types_match
FROM pairs p
JOIN cols l ON l.qualified = p.left_key
JOIN cols r ON r.qualified = p.right_key
