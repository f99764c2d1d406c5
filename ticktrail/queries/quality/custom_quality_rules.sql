WITH tested AS (
    SELECT check_name, count(c.column_name) AS total, count(*) FILTER (CASE test_kind
        WHEN 'is_null' THEN c.column_name IS NOT NULL AND cell IS NULL
        WHEN 'is_blank' THEN cell IS NOT NULL AND $trimmed(cell) IS NULL
        WHEN 'not_in' THEN cell IS NOT NULL AND NOT list_contains(allowed_values, cell)
        ELSE length(cell) > max_length
    END) AS violations
    FROM quality_rules r
    JOIN $raw_columns k ON k.table_name = r.source_table AND k.column_name = r.column_name
    LEFT JOIN $raw_cells c ON c.table_name = k.table_name AND c.column_name = k.column_name
    WHERE test_kind IN ('is_null', 'is_blank')
        OR test_kind = 'not_in' AND allowed_values IS NOT NULL
        OR test_kind = 'longer_than' AND max_length IS NOT NULL
    GROUP BY check_name
)
SELECT check_name, check_type,
    CASE
        WHEN check_type = 'count' THEN violations
        WHEN check_type = 'percentage' THEN 100 * violations // greatest(total, 1)
        WHEN check_type IN ('flag', 'boolean') THEN (violations > 0)::BIGINT
    END AS value,
    description,
    CASE WHEN value = 0 THEN 'info' ELSE r.severity END AS severity
FROM quality_rules r LEFT JOIN tested USING (check_name)
