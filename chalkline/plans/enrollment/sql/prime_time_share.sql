WITH slots AS (
    SELECT semester, time_slot,
        row_number() OVER (PARTITION BY semester ORDER BY sum(len(weekdays)) DESC, time_slot) <= 5 AS is_prime
    FROM meetings
    WHERE len(weekdays) > 0 AND time_slot <> ''
    GROUP BY semester, time_slot
)
SELECT semester, dept, sum(weight)::BIGINT AS weekly_meetings,
    sum(if(is_prime, weight, 0))::BIGINT AS prime_meetings, prime_meetings / weekly_meetings AS prime_share
FROM (SELECT DISTINCT semester, location, days, time_slot, course_name, dept, len(weekdays) AS weight FROM scheduled)
JOIN slots USING (semester, time_slot)
WHERE dept IS NOT NULL AND weight > 0
GROUP BY semester, dept
