WITH shifted AS (
    SELECT *, (new_start - start_minute)::INT AS shift_minutes, end_minute + shift_minutes AS new_end
    FROM (SELECT *, unnest(range(480, 1320, 30)) AS new_start FROM requests WHERE is_valid)
    ANTI JOIN fitting_rooms USING (request_id)
)
SELECT request_id,
    printf('%02d:%02d-%02d:%02d', new_start // 60, new_start % 60, new_end // 60, new_end % 60) AS time_slot,
    shift_minutes, r.location
FROM shifted q
JOIN rooms r ON new_end <= 1320 AND r.campus = q.campus AND r.seats >= q.seats_needed
ANTI JOIN bookings b
    ON b.semester = q.semester AND b.location = r.location AND list_contains(q.weekdays, b.weekday)
    AND b.start_minute < new_end AND new_start < b.end_minute
QUALIFY row_number() OVER (
    PARTITION BY request_id ORDER BY abs(shift_minutes), shift_minutes, seats, r.location
) = 1
