-- Required files of the newest batch date that have landed.
-- Written independently of the DataFrame code as a cross-check, in DuckDB SQL.
WITH landed AS (
    SELECT DISTINCT regexp_extract(object_key, '^data/([^/]+)', 1) AS file_name
    FROM landing_files
    WHERE size_bytes > 0 AND substr(object_key, 1, 5) = 'data/'
      AND regexp_extract(object_key, '^data/([^/]+)', 1) <> ''
), batch_dates AS (
    SELECT DISTINCT CAST(regexp_extract(object_key,
               '^data/(calendar|inventory|product|sales|store)_([0-9]{4}-[0-9]{2}-[0-9]{2})[.]csv(/.*)?$', 2) AS DATE) AS d
    FROM landing_files
    WHERE regexp_extract(object_key,
               '^data/(calendar|inventory|product|sales|store)_([0-9]{4}-[0-9]{2}-[0-9]{2})[.]csv(/.*)?$', 2) <> ''
), run AS (
    SELECT MAX(d) AS run_date FROM batch_dates
), required AS (
    SELECT t.table_name, t.table_name || '_' || CAST(run.run_date AS VARCHAR) || '.csv' AS file_name
    FROM run, (VALUES ('calendar'), ('inventory'), ('product'), ('sales'), ('store')) AS t(table_name)
)
SELECT r.table_name, r.file_name, 'data/' || r.file_name AS uri
FROM required r
WHERE r.file_name IN (SELECT file_name FROM landed)
