SELECT make_timestamp(epoch_us(changed_at))::DATE AS change_date, op, count(*) AS n_changes,
    count(*) FILTER (epoch_us(received_at) - epoch_us(changed_at) > 3600000000) AS n_late,
    max(received_at) AS last_received_at
FROM changes
GROUP BY ALL
