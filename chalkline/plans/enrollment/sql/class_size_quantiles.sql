SELECT dept, calendar_year, len(sizes) AS n_sections,
    sizes[(len(sizes) * 25 + 99) // 100] AS p25, sizes[(len(sizes) * 50 + 99) // 100] AS p50,
    sizes[(len(sizes) * 75 + 99) // 100] AS p75, sizes[(len(sizes) * 90 + 99) // 100] AS p90
FROM (
    SELECT dept, calendar_year, list(enrolled ORDER BY enrolled) AS sizes
    FROM scheduled JOIN semesters USING (semester)
    WHERE dept IS NOT NULL AND enrolled >= 0
    GROUP BY ALL
)
