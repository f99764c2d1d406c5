WITH wide AS (
    PIVOT $latest_status_by_type
    ON status IN ('sent', 'delivered', 'read', 'failed', 'deleted')
    USING max(timestamp) AS timestamp, max(status_uuid) AS status_uuid, max(status_id) AS status_id
    GROUP BY message_uuid
)
SELECT * FROM $status_counts_pivot JOIN wide USING (message_uuid)
