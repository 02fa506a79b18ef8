SELECT semester, location, days, time_slot, course_name, sum(enrolled)::BIGINT AS headcount, seats,
    NOT bool_or(enrolled > seats) AS only_combined
FROM scheduled JOIN rooms USING (location)
WHERE seats > 0 AND enrolled > 0
GROUP BY ALL
HAVING headcount > seats
