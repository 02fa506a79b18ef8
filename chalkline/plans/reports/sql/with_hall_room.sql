SELECT line_id, location, hall, room FROM schedule WHERE in_halls
