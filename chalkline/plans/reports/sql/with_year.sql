SELECT line_id, semester, year_text AS year FROM schedule WHERE year_text IS NOT NULL
