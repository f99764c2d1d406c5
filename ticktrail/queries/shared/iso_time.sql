-- The UTC instant that ISO 8601 text names, or null.
CASE WHEN $1 NOT LIKE '0000%' AND regexp_full_match(
    $1, '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d{1,6})?)?(Z|[+-]\d\d:[0-5]\d)?)?')
THEN try_cast(regexp_extract($1, '^.{10}([ T][\d:.]+)?') AS TIMESTAMP)
    - coalesce(try_cast(ltrim(regexp_extract($1, '[+-]\d\d:\d\d$'), '+') || ':00' AS INTERVAL),
               INTERVAL 0 SECOND)
END
