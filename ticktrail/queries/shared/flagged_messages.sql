-- Cleaned messages with their user and the statuses that they have.
WITH seen AS (SELECT message_uuid, list(DISTINCT status) AS had FROM $clean_statuses GROUP BY ALL)
SELECT m.*,
    CASE direction WHEN 'inbound' THEN masked_from_addr
                   WHEN 'outbound' THEN masked_addressees END AS user_addr,
    list_contains(had, 'sent') IS TRUE AS was_sent,
    list_contains(had, 'delivered') IS TRUE AS was_delivered,
    list_contains(had, 'read') IS TRUE AS was_read,
    list_contains(had, 'failed') IS TRUE AS was_failed,
    was_delivered OR was_read AS arrived
FROM $clean_messages m LEFT JOIN seen ON seen.message_uuid = m.uuid
