SELECT id, nullif(regexp_replace(
    COLUMNS(* EXCLUDE (id)),
    '^[\x09-\x0D\x1C-\x1F\x85\pZ]+|[\x09-\x0D\x1C-\x1F\x85\pZ]+$', '', 'g'), '')
FROM messages_raw
