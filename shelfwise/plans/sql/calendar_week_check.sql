-- Calendar weeks that are not seven days numbered 0 to 6 once each.
-- Written independently of the DataFrame code as a cross-check, in DuckDB SQL.
SELECT yr_wk_num, COUNT(*) AS n_days, COUNT(DISTINCT day_of_wk_num) AS n_weekdays
FROM biz_calendar
GROUP BY yr_wk_num
HAVING NOT (COUNT(*) = 7 AND COUNT(day_of_wk_num) = 7 AND COUNT(DISTINCT day_of_wk_num) = 7
            AND MIN(day_of_wk_num) = 0 AND MAX(day_of_wk_num) = 6)
