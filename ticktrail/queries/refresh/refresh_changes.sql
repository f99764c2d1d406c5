WITH earlier AS $counted_messages, later AS (
    WITH later_messages AS $all_messages, later_statuses AS $all_statuses,
        messages_raw AS (FROM later_messages), statuses_raw AS (FROM later_statuses)
    SELECT * FROM $counted_messages
), marked AS (
    SELECT message_uuid, 'old' AS mark FROM earlier
    UNION ALL SELECT message_uuid, 'new' FROM later
    UNION ALL SELECT message_uuid, 'removed' FROM (FROM earlier EXCEPT ALL FROM later)
    UNION ALL SELECT message_uuid, 'added' FROM (FROM later EXCEPT ALL FROM earlier)
), counted AS (
    SELECT message_uuid,
        count(*) FILTER (mark = 'old') AS old_rows, count(*) FILTER (mark = 'new') AS new_rows,
        count(*) FILTER (mark = 'removed') AS rows_removed,
        count(*) FILTER (mark = 'added') AS rows_added
    FROM marked
    GROUP BY message_uuid
)
SELECT message_uuid,
    CASE WHEN old_rows = 0 THEN 'added' WHEN new_rows = 0 THEN 'removed' ELSE 'changed' END AS change,
    * EXCLUDE (message_uuid)
FROM counted
WHERE rows_removed + rows_added > 0
