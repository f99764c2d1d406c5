WITH files AS (SELECT * FROM $export_files WHERE usable), cells AS (
    SELECT tab, column_name, cell FROM $export_cells
    UNION ALL SELECT tab, unnest(header), NULL FROM files
), judged AS (
    SELECT tab, column_name, $narrowest_type(bare) AS stored_type, count(cell) AS filled_cells,
        count(DISTINCT try_cast(bare AS BIGINT)) AS integers,
        count(DISTINCT try_cast(bare AS DOUBLE)) AS decimals,
        count(DISTINCT lower(bare)) AS flags,
        count(DISTINCT cell) AS texts
    FROM (SELECT *, trim(cell, ' ') AS bare FROM cells)
    GROUP BY tab, column_name
), sizes AS (
    SELECT tab, sum(len(records))::BIGINT AS row_count FROM files GROUP BY tab
)
SELECT tab, column_name, stored_type, row_count, filled_cells,
    CASE stored_type WHEN 'bigint' THEN integers WHEN 'double' THEN decimals
        WHEN 'boolean' THEN flags ELSE texts END AS distinct_values
FROM judged JOIN sizes USING (tab)
