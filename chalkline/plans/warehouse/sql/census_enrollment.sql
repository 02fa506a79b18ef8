WITH states AS (SELECT * FROM sections UNION ALL BY NAME SELECT * FROM changes),
at_census AS (
    SELECT named.semester AS census_of, states.*
    FROM (SELECT DISTINCT section_id, semester, starts_on FROM states JOIN semesters USING (semester)) named
    JOIN states USING (section_id)
    WHERE changed_at IS NULL OR epoch_us(changed_at) < epoch_us(starts_on + INTERVAL 14 DAY)
    QUALIFY row_number() OVER (
        PARTITION BY section_id, census_of ORDER BY changed_at DESC NULLS LAST, change_id DESC
    ) = 1
)
SELECT semester, dept, count(*) AS n_sections,
    coalesce(sum(enrolled) FILTER (enrolled > 0), 0)::BIGINT AS enrolled
FROM at_census
WHERE semester = census_of AND op IS DISTINCT FROM 'delete'
GROUP BY semester, dept
