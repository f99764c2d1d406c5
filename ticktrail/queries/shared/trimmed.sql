-- Text without Unicode white space at its ends, or null if nothing is left.
nullif(regexp_replace(
    $1, '^[\x09-\x0D\x1C-\x1F\x85\pZ]+|[\x09-\x0D\x1C-\x1F\x85\pZ]+$', '', 'g'), '')
