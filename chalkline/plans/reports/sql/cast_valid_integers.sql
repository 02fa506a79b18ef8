SELECT line_id, enrolled, capacity FROM schedule WHERE enrolled IS NOT NULL AND capacity IS NOT NULL
