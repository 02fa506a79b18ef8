SELECT *,
    CASE
        WHEN dept_enrolled IS NULL THEN 'schedule_only'
        WHEN schedule_enrolled IS NULL THEN 'dept_only'
        ELSE 'enrolled_differs'
    END AS status
FROM (
    SELECT semester, location, days, time_slot, course_num, max(enrolled) AS schedule_enrolled
    FROM schedule WHERE n_fields IN (8, 9) AND enrolled IS NOT NULL GROUP BY ALL
)
FULL JOIN (
    SELECT semester, location, days, time_slot, course_num, max(enrolled) AS dept_enrolled
    FROM dept_schedule WHERE n_fields IN (10, 11) AND enrolled IS NOT NULL GROUP BY ALL
) USING (semester, location, days, time_slot, course_num)
WHERE schedule_enrolled IS DISTINCT FROM dept_enrolled
