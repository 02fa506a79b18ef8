WITH calendar AS (
    SELECT semester, row_number() OVER (ORDER BY starts_on, semester) AS position FROM semesters
),
idle AS (
    SELECT *, position - row_number() OVER (PARTITION BY location ORDER BY position) AS spell
    FROM (SELECT location, unnest((SELECT list(semester) FROM semesters)) AS semester FROM rooms)
    JOIN calendar USING (semester)
    ANTI JOIN scheduled USING (location, semester)
)
SELECT location, arg_min(semester, position) AS first_semester,
    arg_max(semester, position) AS last_semester, count(*) AS n_semesters
FROM idle
GROUP BY location, spell
HAVING count(*) >= 2
