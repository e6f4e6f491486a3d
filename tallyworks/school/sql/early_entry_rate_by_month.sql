SELECT
    monthname(track_date) AS month_name,
    (round(avg(early) FILTER (month(birthday) = month(track_date))) / 100)::DECIMAL(5, 2) AS early_entries,
    (round(avg(early)) / 100)::DECIMAL(5, 2) AS early_entries_all
FROM (SELECT *, if(time_of_day < 43200, 10000, 0) AS early FROM time_tracking WHERE state = 1)
LEFT JOIN peers ON nickname = peer
GROUP BY month_name
