-- The 100 contracts with the most kept claim rows and their share of the load.
WITH kept AS (
    SELECT * FROM claim_records WHERE CONTRAT_ID IN (SELECT CONTRACT_ID FROM contract_records)
),
per AS (
    SELECT CONTRAT_ID, count(*) AS ROW_COUNT, count(DISTINCT CLAIM_ID) AS DISTINCT_CLAIMS FROM kept GROUP BY CONTRAT_ID
)
SELECT CAST(row_number() OVER (ORDER BY ROW_COUNT DESC, CONTRAT_ID) AS INTEGER) AS RANK,
       CONTRAT_ID, ROW_COUNT, DISTINCT_CLAIMS, ROW_COUNT / (SELECT count(*) FROM kept) AS SHARE
FROM per
ORDER BY ROW_COUNT DESC, CONTRAT_ID
LIMIT 100
