SELECT * FROM current_sections
