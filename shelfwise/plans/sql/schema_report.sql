-- Name, position and Spark type name of every source column.
-- Written independently of the DataFrame code as a cross-check, in DuckDB SQL.
SELECT table_name, column_name, CAST(ordinal_position AS INT) AS ordinal,
       CASE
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
WHERE table_name IN ('pos_sales', 'inventory_snapshot', 'biz_calendar', 'product_master', 'store_master')
