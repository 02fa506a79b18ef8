SELECT semester, time_slot, count(*) AS meetings FROM meeting_days WHERE in_slots GROUP BY ALL
