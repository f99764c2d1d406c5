-- The first type that fits all of a group's cells, which have no spaces around them.
CASE
    WHEN count($1) = 0 THEN 'string'
    WHEN bool_and(regexp_full_match($1, '[+-]?\d+')) AND count(try_cast($1 AS BIGINT)) = count($1)
        THEN 'bigint'
    WHEN bool_and(regexp_full_match($1, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')) THEN 'double'
    WHEN bool_and(lower($1) IN ('true', 'false')) THEN 'boolean'
    ELSE 'string'
END
