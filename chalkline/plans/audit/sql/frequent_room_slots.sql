SELECT location, time_slot, count(*) AS n_lines
FROM schedule
WHERE in_slots
GROUP BY location, time_slot
QUALIFY n_lines * 1000 >= sum(n_lines) OVER ()
