-- Nairobi is three hours ahead of UTC all year.
WITH entered AS (SELECT (create_date + INTERVAL 3 HOUR)::DATE AS entered FROM sale_order),
days AS (SELECT unnest(generate_series(min(entered), max(entered), INTERVAL 1 DAY))::DATE AS day FROM entered)
SELECT day AS business_date, dayname(day) AS weekday_name, day - if(isodow(day - 1) = 7, 2, 1) AS previous_working_day,
       day + if(isodow(day + 1) = 7, 2, 1) AS next_working_day, day + if(isodow(day) = 7, 1, 0) AS rolled_day,
       count(entered) AS order_count
FROM days LEFT JOIN entered ON entered = day GROUP BY day
