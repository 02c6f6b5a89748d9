-- uses: statements_in_force
SELECT date_trunc('month', issued_at)::DATE AS month_start, charge_type_id, charge_name,
    count(*) AS charge_count, count(DISTINCT statement_id) AS statement_count, sum(amount) AS amount
FROM statements_in_force
JOIN statement_charges USING (statement_id)
LEFT JOIN charge_types USING (charge_type_id)
WHERE amount IS NOT NULL
GROUP BY ALL
