SELECT semester, location, days, time_slot, course_name, count(DISTINCT course_num) AS n_courses,
    min(course_num) AS first_course, count(DISTINCT dept) AS n_depts, count(*) AS n_sections,
    coalesce(sum(enrolled) FILTER (enrolled > 0), 0)::BIGINT AS headcount
FROM scheduled
GROUP BY ALL
HAVING n_courses >= 2
