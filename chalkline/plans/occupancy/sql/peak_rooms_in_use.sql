WITH minutes AS (
    SELECT campus, semester, weekday, minute, count(DISTINCT location) AS in_use
    FROM (SELECT *, unnest(range(start_minute, end_minute)) AS minute FROM bookings)
    JOIN rooms USING (location)
    GROUP BY ALL
)
SELECT campus, semester, weekday, max(in_use) AS peak_rooms,
    first(minute ORDER BY in_use DESC, minute)::INT AS peak_minute,
    (SELECT count(*) FROM rooms WHERE rooms.campus = minutes.campus) AS n_rooms
FROM minutes
GROUP BY campus, semester, weekday
