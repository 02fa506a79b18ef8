SELECT line_id, semester, season_text AS season FROM schedule
