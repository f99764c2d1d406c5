-- DuckDB sorts nulls last in both directions, so here they rank lowest.
SELECT * FROM $all_messages
WHERE uuid IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY uuid
    ORDER BY $readable_time(updated_at) DESC, load_date DESC, id DESC, message_type DESC,
        masked_addressees DESC, masked_author DESC, content DESC, author_type DESC, direction DESC,
        external_id DESC, external_timestamp DESC, masked_from_addr DESC, is_deleted DESC,
        last_status DESC, last_status_timestamp DESC, rendered_content DESC, source_type DESC,
        inserted_at DESC, updated_at DESC) = 1
