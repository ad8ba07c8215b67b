-- Gate outcome for every day between the first and last batch date.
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
), days AS (
    SELECT CAST(d AS DATE) AS run_date
    FROM range((SELECT MIN(d) FROM batch_dates), (SELECT MAX(d) FROM batch_dates) + INTERVAL 1 DAY, INTERVAL 1 DAY) t(d)
), req AS (
    SELECT days.run_date, t.table_name || '_' || CAST(days.run_date AS VARCHAR) || '.csv' AS file_name
    FROM days, (VALUES ('calendar'), ('inventory'), ('product'), ('sales'), ('store')) AS t(table_name)
), marked AS (
    SELECT req.run_date, req.file_name, l.file_name IS NOT NULL AS is_landed
    FROM req LEFT JOIN landed l ON l.file_name = req.file_name
)
SELECT run_date,
       CAST(COUNT(*) FILTER (WHERE is_landed) AS INT) AS n_landed,
       COUNT(*) FILTER (WHERE is_landed) = 5 AS complete,
       COALESCE(list_sort(list(file_name) FILTER (WHERE NOT is_landed)), []) AS missing_files
FROM marked
GROUP BY run_date
