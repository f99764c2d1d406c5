SELECT message_uuid,
    min(timestamp) FILTER (status = 'sent') AS sent_at,
    min(timestamp) FILTER (status = 'delivered') AS delivered_at,
    min(timestamp) FILTER (status = 'read') AS read_at,
    min(timestamp) FILTER (status = 'failed') AS failed_at,
    min(timestamp) FILTER (status = 'deleted') AS deleted_at
FROM $dated_statuses
GROUP BY message_uuid
