PIVOT $filter_known_statuses
ON status IN ('sent', 'delivered', 'read', 'failed', 'deleted')
USING count(*)
GROUP BY message_uuid
