SELECT semester, location,
    count(*) FILTER (NOT is_after) AS sections_before,
    count(*) FILTER (is_after) AS sections_after,
    coalesce(sum(enrolled) FILTER (enrolled > 0 AND NOT is_after), 0)::BIGINT AS enrolled_before,
    coalesce(sum(enrolled) FILTER (enrolled > 0 AND is_after), 0)::BIGINT AS enrolled_after
FROM (
    SELECT *, false AS is_after FROM sections
    UNION ALL BY NAME
    SELECT *, true AS is_after FROM current_sections
)
WHERE semester IS NOT NULL AND location IS NOT NULL
GROUP BY semester, location
HAVING sections_before <> sections_after OR enrolled_before <> enrolled_after
