SELECT semester, location, days, time_slot, course_name FROM schedule WHERE in_rooms
