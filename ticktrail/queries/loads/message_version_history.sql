WITH observed AS (
    SELECT uuid, content, is_deleted, last_status, load_date,
        $readable_time(updated_at) AS valid_from
    FROM $all_messages
    WHERE uuid IS NOT NULL
), states AS (
    SELECT *, [content, is_deleted, last_status] AS state
    FROM observed
    WHERE valid_from IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY uuid, valid_from
        ORDER BY load_date DESC NULLS LAST, content DESC NULLS LAST, is_deleted DESC NULLS LAST,
            last_status DESC NULLS LAST) = 1
), changes AS (
    SELECT * FROM states
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY uuid ORDER BY valid_from)
)
SELECT uuid, (row_number() OVER history)::INTEGER AS version, content, is_deleted, last_status,
    valid_from, lead(valid_from) OVER history AS valid_to
FROM changes
WINDOW history AS (PARTITION BY uuid ORDER BY valid_from)
