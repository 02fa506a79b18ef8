SELECT course_num, count(*) AS n_sections, max(calendar_year) AS last_year,
    (count(*) * sum(calendar_year::BIGINT * enrolled) - sum(calendar_year) * sum(enrolled))
        / (count(*) * sum(calendar_year * calendar_year) - sum(calendar_year) * sum(calendar_year)) AS slope,
    (sum(enrolled) + slope * (count(*) * (last_year + 1) - sum(calendar_year))) / count(*) AS next_size
FROM sections JOIN semesters USING (semester)
WHERE course_num IS NOT NULL AND enrolled > 0
GROUP BY course_num
HAVING count(DISTINCT calendar_year) >= 3
