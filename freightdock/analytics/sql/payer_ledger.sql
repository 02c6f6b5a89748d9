-- uses: waybills_in_force, statements_in_force
WITH entries (payer_code, issued_at, tariff, vat, statement_total, card_total) AS (
    SELECT consignor_code, issued_at, dep_tariff, dep_vat, 0, 0 FROM waybills_in_force
    UNION ALL
    SELECT consignee_code, issued_at, dest_tariff, dest_vat, 0, 0 FROM waybills_in_force
    UNION ALL
    SELECT payer_code, issued_at, 0, 0, total, 0 FROM statements_in_force
    UNION ALL
    SELECT payer_code, issued_at, 0, 0, 0, total FROM charge_cards
    QUALIFY (doc_num IS NULL OR card_id = min(card_id) OVER (PARTITION BY doc_num))
        AND rtrim(doc_state, ' ') IS DISTINCT FROM 'Испорчена'
)
SELECT payer_code, date_trunc('month', issued_at)::DATE AS month_start, count(*) AS entry_count,
    coalesce(sum(tariff), 0) AS tariff, coalesce(sum(vat), 0) AS vat,
    coalesce(sum(statement_total), 0) AS statement_total, coalesce(sum(card_total), 0) AS card_total
FROM entries
GROUP BY ALL
