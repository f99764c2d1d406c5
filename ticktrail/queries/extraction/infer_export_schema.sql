WITH headers AS (
    SELECT export_id, generate_subscripts(header, 1) AS position, unnest(header) AS column_name
    FROM $export_files
    WHERE usable
), cells AS (
    SELECT export_id, position, trim(cell, ' ') AS cell FROM $export_cells WHERE cell IS NOT NULL
)
SELECT export_id, position::INTEGER AS position, column_name,
    $narrowest_type(cell) AS inferred_type,
    count(cell) AS filled_cells
FROM headers LEFT JOIN cells USING (export_id, position)
GROUP BY export_id, position, column_name
