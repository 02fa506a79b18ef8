WITH counts AS (
    SELECT campus, semester, weekday, location, count(time_slot) AS n
    FROM (
        SELECT *, unnest((SELECT list(weekday) FROM week)) AS weekday
        FROM (SELECT *, unnest((SELECT list(semester) FROM semesters)) AS semester FROM rooms)
    )
    LEFT JOIN bookings USING (location, semester, weekday)
    GROUP BY ALL
)
SELECT campus, semester, weekday, count(*) AS n_rooms, count(*) FILTER (n = 0) AS idle_rooms,
    min(n) AS min_bookings, first(location ORDER BY n, location) AS min_room,
    max(n) AS max_bookings, first(location ORDER BY n DESC, location) AS max_room,
    avg(n) AS mean_bookings
FROM counts
GROUP BY ALL
