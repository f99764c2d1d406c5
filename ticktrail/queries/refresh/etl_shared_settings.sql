WITH needed AS (
    SELECT 'messages' AS tab, inserted_at AS written, [id::VARCHAR, inserted_at] AS cells
    FROM $extract_messages
    UNION ALL
    SELECT 'statuses', timestamp, [message_uuid, status, timestamp] FROM $extract_statuses
), cleaned AS (
    SELECT tab, coalesce($readable_time(written), CASE
        WHEN regexp_full_match(written, '\d\d?/\d\d?/\d{4} \d\d?:\d\d') AND written NOT LIKE '%/0000 %'
        THEN try_strptime(written, '%d/%m/%Y %H:%M') END) AS moment
    FROM needed
    WHERE list_count(cells) = len(cells)
        AND NOT list_has_any(cells, ['#VALUE!', 'not-a-date', '0000-00-00 00:00:00'])
)
SELECT route, tab, moment::DATE AS day, count(*) AS row_count,
    min(moment) AS first_time, max(moment) AS last_time
FROM (SELECT *, unnest(['refresh', 'load', 'stream']) AS route FROM cleaned)
GROUP BY ALL
