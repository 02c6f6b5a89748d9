-- The first stored statement of each number, unless it is void.
SELECT * FROM statements
QUALIFY (doc_num IS NULL OR statement_id = min(statement_id) OVER (PARTITION BY doc_num))
    AND rtrim(doc_state, ' ') IS DISTINCT FROM 'Испорчена'
