SELECT line_id, enrolled FROM schedule WHERE enrolled >= 0
