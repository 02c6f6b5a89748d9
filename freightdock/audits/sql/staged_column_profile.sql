-- uses: staged_cells
WITH staged_columns AS (
    SELECT 'staged_waybills' AS table_name, column_name FROM (DESCRIBE staged_waybills)
    UNION ALL
    SELECT 'staged_statements', column_name FROM (DESCRIBE staged_statements)
)
SELECT table_name, column_name,
    count(line_id) - count(cell) AS null_cells,
    count(cell) FILTER (is_blank) AS empty_cells,
    count(cell) FILTER (is_bad) AS bad_cells,
    count(cell) FILTER (NOT is_blank AND NOT is_bad) AS good_cells,
    count(DISTINCT cell) AS distinct_cells,
    max(length(cell))::INTEGER AS max_length
FROM staged_columns LEFT JOIN staged_cells USING (table_name, column_name)
WHERE column_name NOT IN ('line_id', 'batch_id', 'staged_at')
GROUP BY table_name, column_name
