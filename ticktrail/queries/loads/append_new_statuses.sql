SELECT * FROM $all_statuses
QUALIFY load_date IS NULL OR id IS NOT NULL AND row_number() OVER (
    PARTITION BY id
    ORDER BY load_date NULLS FIRST, status DESC NULLS LAST, timestamp DESC NULLS LAST,
        uuid DESC NULLS LAST, message_uuid DESC NULLS LAST, message_id DESC NULLS LAST,
        number_id DESC NULLS LAST, inserted_at DESC NULLS LAST, updated_at DESC NULLS LAST) = 1
