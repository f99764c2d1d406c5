-- One row per record and header column of the usable downloads.
WITH records AS (
    SELECT export_id, tab, header, generate_subscripts(records, 1) AS record,
        unnest(records) AS cells
    FROM $export_files
    WHERE usable
), cells AS (
    SELECT export_id, tab, record, generate_subscripts(header, 1) AS position,
        unnest(header) AS column_name, unnest(cells[:len(header)]) AS cell
    FROM records
)
SELECT * REPLACE ($cell_value(cell) AS cell) FROM cells
