SELECT days, count(*) AS n_lines, day_letters,
    CASE
        WHEN day_letters = '' THEN 'lost'
        WHEN len(weekdays) = length(day_letters) THEN 'ok'
        ELSE 'misread'
    END AS verdict
FROM schedule
WHERE n_fields BETWEEN 7 AND 9
GROUP BY ALL
