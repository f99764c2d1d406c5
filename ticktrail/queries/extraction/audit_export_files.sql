WITH compared AS (
    SELECT *,
        [name FOR name IN expected IF NOT list_contains(header, name)] AS absent,
        [name FOR name IN header IF NOT list_contains(expected, name)] AS extra
    FROM $export_files
)
SELECT export_id, tab, usable,
    CASE WHEN usable THEN len(records) ELSE 0 END AS record_count,
    CASE WHEN len(absent) > 0 THEN array_to_string(absent, ',') END AS missing_columns,
    CASE WHEN usable AND len(extra) > 0 THEN array_to_string(extra, ',') END AS extra_columns
FROM compared
