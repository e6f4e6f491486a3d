-- Each customer's metrics as seen at the analysis time, and a year before it.
-- uses: purchases
SELECT
    year(analysis_time) AS analysis_year,
    customer_id,
    count(*) AS purchases,
    (sum(total) * 10000)::HUGEINT / (count(total) * 10000) AS average_check,
    max(day) - min(day) AS active_days,
    active_days / count(*) AS frequency,
    round(date_diff('second', max(bought_at), analysis_time) / 864)::BIGINT AS idle_hundredths
FROM purchases
JOIN (VALUES (TIMESTAMP '2021-09-20 12:00:00'), (TIMESTAMP '2022-09-20 12:00:00')) t(analysis_time)
  ON day <= analysis_time::DATE
GROUP BY analysis_time, customer_id
