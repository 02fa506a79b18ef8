SELECT origin AS layout, line_id, semester, dept, location, days, time_slot, course_num, course_name,
    enrolled, capacity
FROM described
WHERE (origin = 'schedule_lines' AND n_fields BETWEEN 7 AND 9)
    OR (origin = 'dept_schedule_lines' AND n_fields BETWEEN 10 AND 11)
