WITH open_minutes AS (
    SELECT semester, location, weekday, minute, least(sum(headcount), any_value(seats)) AS students
    FROM (
        SELECT *, unnest(range(start_minute, end_minute)) AS minute
        FROM (
            SELECT semester, location, headcount, seats, start_minute, end_minute,
                unnest(weekdays) AS weekday
            FROM meetings JOIN rooms USING (location)
            WHERE is_timed
        )
    )
    WHERE weekday NOT IN ('S', 'U') AND minute >= 8 * 60 AND minute < 22 * 60
    GROUP BY semester, location, weekday, minute
),
room_use AS (
    SELECT semester, location, count(*) AS minutes, sum(students) AS student_minutes
    FROM open_minutes
    GROUP BY ALL
)
SELECT campus, room_type, semester, count(*) AS n_rooms, sum(seats)::BIGINT AS n_seats,
    avg(coalesce(minutes, 0)) / 60 AS hours_per_room,
    sum(student_minutes) / nullif(sum(minutes * seats), 0) AS seat_fill,
    coalesce(sum(student_minutes), 0) / (sum(seats) * 5 * 14 * 60) AS utilization
FROM (SELECT *, unnest((SELECT list(semester) FROM semesters)) AS semester FROM rooms WHERE seats > 0)
LEFT JOIN room_use USING (semester, location)
GROUP BY ALL
