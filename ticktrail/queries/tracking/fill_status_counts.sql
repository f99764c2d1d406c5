SELECT * REPLACE (
    coalesce(sent, 0) AS sent, coalesce(delivered, 0) AS delivered, coalesce(read, 0) AS read,
    coalesce(failed, 0) AS failed, coalesce(deleted, 0) AS deleted)
FROM $unified_cleaned
