-- Distinct store state codes, ascending, NULL first.
-- Written independently of the DataFrame code as a cross-check, in DuckDB SQL.
SELECT DISTINCT prov_state_cd FROM store_master ORDER BY prov_state_cd ASC NULLS FIRST
