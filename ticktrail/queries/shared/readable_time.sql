-- The UTC instant that ISO 8601 or slashed text names, or null.
CASE WHEN $1 NOT LIKE '%/0000 %'
    AND regexp_full_match($1, '\d\d?/\d\d?/\d{4} ([01]?\d|2[0-3]):[0-5]\d(:[0-5]\d)?')
THEN try_strptime($1, ['%m/%d/%Y %H:%M:%S', '%m/%d/%Y %H:%M'])
ELSE $iso_time($1)
END
