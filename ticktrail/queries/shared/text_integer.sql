CASE WHEN regexp_full_match($1, ' *[+-]?[0-9]+(\.0+)? *')
THEN try_cast(split_part(trim($1), '.', 1) AS BIGINT)
END
