SELECT grouping(calendar_year, season, dept)::INT AS rollup_level, calendar_year, season, dept,
    count(*) AS n_sections, count(DISTINCT location) AS n_locations,
    coalesce(sum(enrolled) FILTER (enrolled >= 0), 0)::BIGINT AS total_enrolled,
    avg(enrolled) FILTER (enrolled >= 0) AS mean_enrolled
FROM scheduled JOIN semesters USING (semester)
GROUP BY CUBE (calendar_year, season, dept)
HAVING count(*) > 0
