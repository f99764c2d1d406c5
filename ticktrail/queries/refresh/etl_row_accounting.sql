WITH messages_raw AS MATERIALIZED $extract_messages, statuses_raw AS MATERIALIZED $extract_statuses,
known AS (SELECT * FROM $clean_statuses WHERE $is_known(status)),
sizes AS (
    SELECT (SELECT count(*) FROM messages_raw) AS messages,
        (SELECT count(*) FROM $clean_messages) AS kept_messages,
        (SELECT count(*) FROM statuses_raw) AS statuses,
        (SELECT count(*) FROM $clean_statuses) AS kept_statuses,
        (SELECT count(*) FROM known) AS known_events,
        (SELECT count(*) FROM known WHERE message_uuid IN (SELECT uuid FROM $clean_messages)) AS owned,
        (SELECT count(*) FROM $duplicate_candidates) AS candidates,
        (SELECT count(*) FROM $detect_duplicates) AS accepted
)
SELECT stage, rows_in, rows_out, rows_in - rows_out AS rows_dropped
FROM sizes, LATERAL (VALUES
    ('clean_messages', messages, kept_messages),
    ('clean_statuses', statuses, kept_statuses),
    ('known_statuses', kept_statuses, known_events),
    ('matched_statuses', known_events, owned),
    ('unified_messages', kept_messages, kept_messages),
    ('duplicate_candidates', kept_messages, candidates),
    ('duplicates', candidates, accepted)) stages (stage, rows_in, rows_out)
