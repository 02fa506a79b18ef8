SELECT n_fields, semester_id, semester, location, days, time_slot, course_num, course_name,
    enrolled_text AS enrolled, capacity_text AS capacity
FROM schedule
