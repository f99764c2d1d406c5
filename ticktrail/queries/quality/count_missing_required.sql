SELECT count(*) AS missing_required_fields
FROM $clean_messages
WHERE uuid IS NULL OR inserted_at IS NULL
