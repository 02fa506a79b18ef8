SELECT line_id, location FROM schedule WHERE has_room
