SELECT * REPLACE (
        $text_integer(s.id) AS id,
        $float_integer(s.message_id) AS message_id,
        $float_integer(s.number_id) AS number_id),
    nullif(concat_ws(',',
        CASE WHEN s.id IS NOT NULL AND $text_integer(s.id) IS NULL THEN 'id' END,
        CASE WHEN NOT isnan(s.message_id) AND $float_integer(s.message_id) IS NULL
            THEN 'message_id' END,
        CASE WHEN NOT isnan(s.number_id) AND $float_integer(s.number_id) IS NULL
            THEN 'number_id' END), '') AS invalid_columns
FROM statuses_staged s
