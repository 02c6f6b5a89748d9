-- Typed staged statement rows, all of them one report.
-- uses: staged_cells
WITH typed AS (
    SELECT line_id,
        max(as_bigint) FILTER (column_name = 'doc_num') AS doc_num,
        max(as_time) FILTER (column_name = 'issued_at') AS issued_at,
        max(cell) FILTER (column_name = 'doc_state') AS state_cell,
        bool_or(is_bad) AS has_bad_cell
    FROM staged_cells
    WHERE table_name = 'staged_statements'
    GROUP BY line_id
)
SELECT *,
    doc_num IS NOT NULL AND NOT has_bad_cell AS is_sound,
    rtrim(state_cell, ' ') IS NOT DISTINCT FROM 'Испорчена' AS is_void,
    doc_num IS NOT NULL
        AND issued_at IS NOT DISTINCT FROM max(issued_at) OVER (PARTITION BY doc_num) AS is_latest
FROM typed
