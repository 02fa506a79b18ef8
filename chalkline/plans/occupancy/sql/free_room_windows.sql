WITH taken AS (
    SELECT semester, location, weekday, start_minute, end_minute FROM bookings
    WHERE location IN (SELECT location FROM rooms) AND semester IN (SELECT semester FROM semesters)
    UNION
    SELECT semester, location, weekday, unnest([0, 1320]), unnest([480, 1440])
    FROM (
        SELECT *, unnest((SELECT list(weekday) FROM week)) AS weekday
        FROM (SELECT location, unnest((SELECT list(semester) FROM semesters)) AS semester FROM rooms)
    )
)
SELECT semester, location, weekday, a.end_minute AS start_minute, min(b.start_minute) AS end_minute
FROM taken a JOIN taken b USING (semester, location, weekday)
WHERE contains('MTWRF', weekday) AND b.end_minute > a.end_minute
GROUP BY semester, location, weekday, a.end_minute
HAVING min(b.start_minute) - a.end_minute >= 50
