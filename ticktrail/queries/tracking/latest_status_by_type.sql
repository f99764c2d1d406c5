SELECT message_uuid, status, count(*) AS events, max(s.timestamp) AS timestamp,
    last(uuid ORDER BY s.timestamp NULLS LAST, id NULLS FIRST, uuid)
        FILTER (uuid IS NOT NULL) AS status_uuid,
    last(id ORDER BY s.timestamp NULLS LAST, id) FILTER (id IS NOT NULL) AS status_id
FROM $filter_known_statuses s
GROUP BY message_uuid, status
