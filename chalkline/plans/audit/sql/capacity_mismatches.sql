SELECT location, seats, first(capacity ORDER BY n DESC, capacity) AS usual_capacity,
    sum(n)::BIGINT AS n_sections, max(n) AS n_usual
FROM (SELECT location, capacity, count(*) AS n FROM sections WHERE capacity > 0 GROUP BY ALL)
JOIN rooms USING (location)
GROUP BY location, seats
HAVING seats IS DISTINCT FROM usual_capacity
