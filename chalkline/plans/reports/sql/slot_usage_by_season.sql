SELECT season,
    min(meetings) AS min_meetings, first(time_slot ORDER BY meetings, time_slot) AS min_slot,
    max(meetings) AS max_meetings, first(time_slot ORDER BY meetings DESC, time_slot) AS max_slot,
    (sum(DISTINCT meetings) // count(DISTINCT meetings))::BIGINT AS avg_meetings
FROM season_slots
GROUP BY season
