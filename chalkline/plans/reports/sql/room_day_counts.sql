SELECT semester, day, location, meetings FROM room_days
