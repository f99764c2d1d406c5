SELECT * FROM $filter_known_statuses
QUALIFY row_number() OVER (
    PARTITION BY message_uuid
    ORDER BY timestamp DESC NULLS LAST, id DESC NULLS LAST, status DESC, uuid DESC NULLS LAST,
        message_id DESC NULLS LAST, number_id DESC NULLS LAST, inserted_at DESC NULLS LAST,
        updated_at DESC NULLS LAST) = 1
