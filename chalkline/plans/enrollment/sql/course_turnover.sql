WITH offers AS (
    SELECT DISTINCT dept, course_num, calendar_year AS offered
    FROM sections JOIN semesters USING (semester)
    WHERE dept IS NOT NULL AND course_num IS NOT NULL
),
courses AS (
    SELECT dept, course_num, calendar_year, bool_or(offered = calendar_year) AS now,
        bool_or(offered = calendar_year - 1) AS just_before, bool_or(offered < calendar_year) AS ever_before
    FROM (SELECT *, unnest((SELECT list(DISTINCT calendar_year) FROM semesters)) AS calendar_year FROM offers)
    GROUP BY ALL
)
SELECT dept, calendar_year,
    count(*) FILTER (now AND NOT ever_before) AS n_new,
    count(*) FILTER (now AND just_before) AS n_continued,
    count(*) FILTER (now AND ever_before AND NOT just_before) AS n_returned,
    count(*) FILTER (just_before AND NOT now) AS n_dropped
FROM courses
GROUP BY ALL
