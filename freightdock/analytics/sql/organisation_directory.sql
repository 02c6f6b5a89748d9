WITH mentions (org_code, written) AS (
    SELECT consignor_code, consignor FROM waybills
    UNION ALL SELECT consignee_code, consignee FROM waybills
    UNION ALL SELECT owner_code, owner_name FROM waybills
    UNION ALL SELECT owner_code, owner_name FROM wagons
), spellings AS (
    SELECT org_code, nullif(trim(regexp_replace(written, ' +', ' ', 'g'), ' '), '') AS tidy,
        count(*) AS n
    FROM mentions
    WHERE org_code IS NOT NULL
    GROUP BY ALL
)
SELECT org_code, first(tidy ORDER BY tidy IS NULL, n DESC, tidy) AS org_name,
    sum(n)::BIGINT AS mention_count, count(tidy) AS spelling_count
FROM spellings
GROUP BY org_code
