-- Both smoothed values written out as weighted sums over the weeks with demand.
WITH weeks AS (
    SELECT yr_wk_num, row_number() OVER (ORDER BY min(cal_dt)) AS week FROM biz_calendar GROUP BY yr_wk_num
), demand AS (
    SELECT prod_key, store_key, week, sum(sales_qty) AS demand
    FROM pos_sales JOIN biz_calendar ON cal_dt = trans_dt JOIN weeks USING (yr_wk_num)
    WHERE prod_key IS NOT NULL GROUP BY ALL HAVING sum(sales_qty) > 0
), placed AS (
    SELECT *, row_number() OVER w AS n, count(*) OVER (PARTITION BY prod_key, store_key) AS of_n, (SELECT max(week) FROM weeks) - week AS weeks_ago
    FROM demand WINDOW w AS (PARTITION BY prod_key, store_key ORDER BY week)
), smoothed AS (
    SELECT prod_key, store_key,
           sum(CASE WHEN n = 1 THEN 1 ELSE 0.1::DOUBLE END * pow(0.9::DOUBLE, of_n - n) * demand) AS demand_size,
           sum(CASE WHEN n = 1 THEN 1 ELSE 0.1::DOUBLE END * pow(0.9::DOUBLE, weeks_ago)) AS demand_chance
    FROM placed GROUP BY ALL
)
SELECT *, demand_size * demand_chance AS forecast_qty FROM smoothed
