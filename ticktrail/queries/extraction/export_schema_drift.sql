WITH per_file AS (
    SELECT tab, file_name, typed.* FROM $infer_export_schema typed JOIN sheet_exports USING (export_id)
), tallies AS (
    SELECT tab, column_name, inferred_type, count(*) FILTER (filled_cells > 0) AS files
    FROM per_file
    GROUP BY ALL
), types AS (
    SELECT tab, column_name,
        first(inferred_type) OVER (
            PARTITION BY tab, column_name
            ORDER BY files DESC,
                list_position(['bigint', 'double', 'boolean', 'string'], inferred_type)
        ) AS usual_type,
        inferred_type, files
    FROM tallies
)
SELECT *, NULL::BIGINT AS export_id, NULL::VARCHAR AS file_name
FROM types
WHERE inferred_type = usual_type
UNION ALL
SELECT types.*, export_id, file_name
FROM types JOIN per_file USING (tab, column_name, inferred_type)
WHERE inferred_type <> usual_type AND filled_cells > 0
