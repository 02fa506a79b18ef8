WITH minutes AS (
    SELECT semester, location, weekday, minute, count(*) AS n, count_if(minute = start_minute) AS n_starts
    FROM (SELECT *, unnest(range(start_minute, end_minute)) AS minute FROM bookings)
    GROUP BY ALL
)
SELECT semester, location, sum(n_starts)::BIGINT AS n_bookings, count(*) AS booked_minutes,
    count(*) FILTER (n > 1) AS clash_minutes,
    count(*) FILTER (contains('MTWRF', weekday) AND minute BETWEEN 480 AND 1319) / 4200 AS open_share
FROM minutes
GROUP BY ALL
