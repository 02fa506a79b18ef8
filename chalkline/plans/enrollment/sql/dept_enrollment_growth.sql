WITH totals AS (
    SELECT dept, season, calendar_year, count(*) AS n_sections,
        count(DISTINCT course_num) AS n_courses, sum(enrolled)::BIGINT AS total_enrolled
    FROM sections JOIN semesters USING (semester)
    WHERE dept IS NOT NULL AND enrolled >= 0
    GROUP BY ALL
)
SELECT t.*, p.total_enrolled AS prior_enrolled,
    (t.total_enrolled - p.total_enrolled) / nullif(p.total_enrolled, 0) AS growth
FROM totals t
LEFT JOIN totals p ON p.dept = t.dept AND p.season = t.season AND p.calendar_year = t.calendar_year - 1
