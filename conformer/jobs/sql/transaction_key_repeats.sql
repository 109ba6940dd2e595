-- Transaction keys that repeat or are incomplete, with the number of distinct full rows.
WITH RECURSIVE
{{claim_key_ctes}},
tx AS (
    SELECT {{transaction_columns}},
           TIMESTAMP '2023-04-15 00:14:37.157' AS SYSTEM_TIMESTAMP,
           k.NSE_ID
    FROM claim_records c
    JOIN claim_keys k ON k.CLAIM_ID = c.CLAIM_ID
    WHERE c.CONTRAT_ID IN (SELECT CONTRACT_ID FROM contract_records)
),
rows_ AS (SELECT *, count(*) AS copies FROM tx GROUP BY ALL)
SELECT CONTRACT_SOURCE_SYSTEM, CONTRACT_SOURCE_SYSTEM_ID, NSE_ID, sum(copies)::BIGINT AS ROW_COUNT, count(*) AS DISTINCT_ROWS
FROM rows_
GROUP BY CONTRACT_SOURCE_SYSTEM, CONTRACT_SOURCE_SYSTEM_ID, NSE_ID
HAVING sum(copies) > 1 OR CONTRACT_SOURCE_SYSTEM IS NULL OR CONTRACT_SOURCE_SYSTEM_ID IS NULL OR NSE_ID IS NULL
