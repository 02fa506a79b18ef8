WITH fields AS (
    SELECT unnest(range(1, 10)) AS position, unnest([
        'semester_id', 'semester', 'location', 'days', 'time_slot', 'course_num', 'course_name', 'enrolled', 'capacity'
    ]) AS field
),
cells AS (
    SELECT *, count(*) OVER (PARTITION BY position, value) AS n
    FROM (
        SELECT generate_subscripts(f, 1) AS position, unnest(f) AS value
        FROM export_fields WHERE origin = 'schedule_lines'
    )
)
SELECT field, (SELECT count(*) FROM schedule_lines) - count(value) AS n_missing,
    count(*) FILTER (value = '') AS n_empty,
    count(*) FILTER (regexp_matches(upper(value), '^[\x00-\x20]*(UNK|ARR|R25)')) AS n_placeholder,
    count(TRY_CAST(regexp_extract(value, '^[+-]?[0-9]+$') AS INT)) AS n_integer,
    count(DISTINCT value) AS n_distinct, max(length(value))::INT AS max_length,
    first(value ORDER BY n DESC, value) AS top_value, coalesce(max(n), 0) AS top_count
FROM fields LEFT JOIN cells USING (position)
GROUP BY field
