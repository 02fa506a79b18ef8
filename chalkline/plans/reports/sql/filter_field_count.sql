SELECT line_id, n_fields FROM schedule WHERE n_fields BETWEEN 7 AND 9
