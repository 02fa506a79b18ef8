WITH centered AS (
    SELECT section_id, course_num, enrolled, median(enrolled::DOUBLE) OVER course AS course_median
    FROM sections
    WHERE course_num IS NOT NULL AND enrolled > 0
    WINDOW course AS (PARTITION BY course_num)
    QUALIFY count(*) OVER course >= 10
)
SELECT *, median(abs(enrolled - course_median)) OVER (PARTITION BY course_num) AS course_spread
FROM centered
QUALIFY abs(enrolled - course_median) > 6 * greatest(course_spread, 1)
