SELECT message_uuid,
    count(*) FILTER (status = 'sent') AS sent,
    count(*) FILTER (status = 'delivered') AS delivered,
    count(*) FILTER (status = 'read') AS read,
    count(*) FILTER (status = 'failed') AS failed,
    count(*) FILTER (status = 'deleted') AS deleted
FROM $filter_keyed_statuses
GROUP BY message_uuid
