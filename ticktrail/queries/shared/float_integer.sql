CASE WHEN isfinite($1) AND $1 = floor($1) THEN try_cast($1 AS BIGINT) END
