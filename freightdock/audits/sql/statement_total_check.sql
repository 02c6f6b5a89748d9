SELECT statement_id, doc_num, total, count(amount) AS charge_count,
    coalesce(sum(amount), 0) AS charge_sum,
    CASE WHEN total IS NULL THEN 'no_total' WHEN abs(total - charge_sum) <= 0.005 THEN 'ok'
        WHEN charge_count = 0 THEN 'no_charges' ELSE 'mismatch' END AS outcome
FROM statements LEFT JOIN statement_charges USING (statement_id)
GROUP BY statement_id, doc_num, total
