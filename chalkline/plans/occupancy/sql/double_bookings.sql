SELECT semester, location, weekday, a.time_slot, a.course_name, count(*) - 1 AS n_clashes
FROM bookings a JOIN bookings b USING (semester, location, weekday)
WHERE a.start_minute < b.end_minute AND b.start_minute < a.end_minute
GROUP BY ALL
HAVING count(*) > 1
