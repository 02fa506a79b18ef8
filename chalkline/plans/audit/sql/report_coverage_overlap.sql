SELECT in_rooms, in_slots, in_halls, in_years, count(*) AS n_lines, min(line_id) AS first_line_id
FROM schedule
GROUP BY ALL
