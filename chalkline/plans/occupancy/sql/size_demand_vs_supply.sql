WITH classes AS (
    SELECT campus, hall, semester, unnest(weekdays) AS weekday, start_minute, end_minute, headcount
    FROM meetings JOIN rooms USING (location) WHERE is_timed
),
moments AS (
    SELECT campus, hall, semester, weekday, minute, min_size, count(*) FILTER (headcount >= min_size) AS n
    FROM (
        SELECT DISTINCT campus, hall, semester, weekday, start_minute AS minute,
            unnest([1, 20, 60, 100, 140, 180, 220]) AS min_size
        FROM classes
    )
    JOIN classes USING (campus, hall, semester, weekday)
    WHERE start_minute <= minute AND minute < end_minute
    GROUP BY ALL
),
peaks AS (
    SELECT campus, hall, semester, min_size, max(n) AS peak_demand,
        (
            SELECT count(*) FROM inventory i
            WHERE i.campus = moments.campus AND i.hall = moments.hall AND i.seats >= min_size
        ) AS supply
    FROM moments
    GROUP BY campus, hall, semester, min_size
)
SELECT *, greatest(peak_demand - supply, 0) AS shortfall FROM peaks
