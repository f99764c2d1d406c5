SELECT id, uuid,
    p.inserted_at,
    CASE WHEN p.inserted_at IS NULL THEN m.inserted_at END AS inserted_at_unparsed,
    p.updated_at,
    CASE WHEN p.updated_at IS NULL THEN m.updated_at END AS updated_at_unparsed,
    p.external_timestamp,
    CASE WHEN p.external_timestamp IS NULL THEN m.external_timestamp END
        AS external_timestamp_unparsed,
    p.last_status_timestamp,
    CASE WHEN p.last_status_timestamp IS NULL THEN m.last_status_timestamp END
        AS last_status_timestamp_unparsed
FROM (
    SELECT *, {
        'inserted_at': $iso_time(inserted_at),
        'updated_at': $iso_time(updated_at),
        'external_timestamp': $iso_time(external_timestamp),
        'last_status_timestamp': $iso_time(last_status_timestamp)} AS p
    FROM messages_raw
) m
