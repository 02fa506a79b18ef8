SELECT n_fields, semester_id, semester, course_num, kind, dept, location, days, time_slot,
    course_name, enrolled_text AS enrolled, capacity_text AS capacity
FROM dept_schedule
