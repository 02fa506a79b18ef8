SELECT section_id, change_id, changed_at, false AS is_deleted, semester, location, days, time_slot, enrolled
FROM latest_changes WHERE op <> 'delete'
UNION ALL BY NAME
SELECT section_id, change_id, changed_at, true AS is_deleted FROM latest_changes WHERE op = 'delete'
