-- Stock counts dated in 2025, all columns.
-- Written independently of the DataFrame code as a cross-check, in DuckDB SQL.
SELECT * FROM inventory_snapshot WHERE cal_dt BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'
