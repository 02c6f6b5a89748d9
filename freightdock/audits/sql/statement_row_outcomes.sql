-- uses: statement_rows
WITH judged AS (
    SELECT line_id, doc_num, CASE
        WHEN NOT is_sound THEN 'rejected'
        WHEN NOT is_latest THEN 'replaced'
        WHEN state_cell IS NULL THEN 'no_state'
        WHEN is_void THEN 'void'
        WHEN doc_num IN (SELECT doc_num FROM statements) THEN 'stored' END AS skipped
    FROM statement_rows
)
SELECT line_id, doc_num, coalesce(skipped,
    if(line_id < max(line_id) OVER (PARTITION BY doc_num, skipped), 'repeated', 'inserted')
) AS outcome
FROM judged
