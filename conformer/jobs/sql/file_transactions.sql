-- Transactions of the valid claim lines in the newest file versions whose contract id is known
-- from decoded contract lines or the contract feed.
WITH RECURSIVE
{{feed_decoding_ctes}},
newest AS (
    SELECT FILE_NAME, max(timezone('UTC', MODIFIED_AT)) AS MODIFIED_AT FROM feed_lines GROUP BY FILE_NAME
),
file_claims AS (
    SELECT l.v1 AS SOURCE_SYSTEM, l.v2 AS CLAIM_ID, l.v3 AS CONTRACT_SOURCE_SYSTEM, CAST(l.v4 AS BIGINT) AS CONTRAT_ID,
           CAST(l.v5 AS INTEGER) AS CLAIM_TYPE, l.v6 AS DATE_OF_LOSS, CAST(l.v7 AS DOUBLE) AS AMOUNT, l.v8 AS CREATION_DATE
    FROM claim_lines l JOIN newest n ON n.FILE_NAME = l.FILE_NAME AND n.MODIFIED_AT = l.MODIFIED_AT
    WHERE l.REASON IS NULL
),
known AS (
    SELECT CAST(l.inner_f[2] AS BIGINT) AS CONTRACT_ID
    FROM contract_lines l JOIN newest n ON n.FILE_NAME = l.FILE_NAME AND n.MODIFIED_AT = l.MODIFIED_AT
    WHERE l.REASON IS NULL
    UNION ALL SELECT CONTRACT_ID FROM contract_records
),
key_source AS (SELECT DISTINCT CLAIM_ID FROM file_claims WHERE CLAIM_ID IS NOT NULL),
{{file_claim_key_ctes}}
SELECT {{transaction_columns}},
       TIMESTAMP '2023-04-15 00:14:37.157' AS SYSTEM_TIMESTAMP,
       k.NSE_ID
FROM file_claims c
JOIN claim_keys k ON k.CLAIM_ID = c.CLAIM_ID
WHERE c.CONTRAT_ID IN (SELECT CONTRACT_ID FROM known)
