SELECT season, time_slot, meetings FROM season_slots
