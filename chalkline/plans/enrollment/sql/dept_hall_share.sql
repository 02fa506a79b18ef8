SELECT hall, dept, count(*) AS n_sections,
    (count(*) * 100 // sum(count(*)) OVER (PARTITION BY hall))::BIGINT AS pct_of_hall,
    (count(*) * 100 // sum(count(*)) OVER (PARTITION BY dept))::BIGINT AS pct_of_dept,
    row_number() OVER (PARTITION BY hall ORDER BY count(*) DESC, dept) = 1 AS is_main_user
FROM scheduled
WHERE dept IS NOT NULL
GROUP BY hall, dept
