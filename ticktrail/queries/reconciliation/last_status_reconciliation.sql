SELECT last_status, s.status AS logged_status, count(*) AS messages,
    last_status IS NOT DISTINCT FROM s.status AS agrees
FROM $clean_messages m LEFT JOIN $latest_status_overall s ON s.message_uuid = m.uuid
GROUP BY last_status, s.status
