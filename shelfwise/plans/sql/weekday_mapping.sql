-- Distinct weekday number and name pairs.
-- Written independently of the DataFrame code as a cross-check, in DuckDB SQL.
SELECT DISTINCT day_of_wk_num, day_of_wk_desc FROM biz_calendar
