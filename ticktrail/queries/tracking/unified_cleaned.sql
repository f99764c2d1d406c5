WITH flat AS $status_flat_cleaned, joined AS (
    SELECT *, CASE WHEN NOT EXISTS (FROM flat) THEN 0 END AS filler
    FROM $cleaned_message_base LEFT JOIN flat USING (message_uuid)
)
SELECT * EXCLUDE (filler) REPLACE (
    coalesce(sent, filler) AS sent, coalesce(delivered, filler) AS delivered,
    coalesce(read, filler) AS read, coalesce(failed, filler) AS failed,
    coalesce(deleted, filler) AS deleted)
FROM joined
