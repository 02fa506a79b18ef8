SELECT DISTINCT semester, location, days, time_slot, course_name, in_slots AS is_strict
FROM schedule
WHERE in_rooms
