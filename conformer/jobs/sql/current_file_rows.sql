-- Transactions of the valid lines in each claim file's newest version, once a contract with their id has been delivered.
WITH RECURSIVE
{{feed_decoding_ctes}},
newest AS (
    SELECT FILE_NAME, max(timezone('UTC', MODIFIED_AT)) AS MODIFIED_AT FROM feed_lines GROUP BY FILE_NAME
),
file_claims AS (
    SELECT l.FILE_NAME, l.LINE_NO, l.MODIFIED_AT, l.v2 AS CLAIM_ID, CAST(l.v4 AS BIGINT) AS CONTRAT_ID,
           CAST(l.v5 AS INTEGER) AS CLAIM_TYPE, l.v6 AS DATE_OF_LOSS, CAST(l.v7 AS DOUBLE) AS AMOUNT, l.v8 AS CREATION_DATE
    FROM claim_lines l JOIN newest n ON n.FILE_NAME = l.FILE_NAME AND n.MODIFIED_AT = l.MODIFIED_AT
    WHERE l.REASON IS NULL AND l.v2 IS NOT NULL
),
delivered AS (
    SELECT CONTRACT_ID, min(delivered_at) AS delivered_at FROM (
        SELECT CAST(inner_f[2] AS BIGINT) AS CONTRACT_ID, MODIFIED_AT AS delivered_at FROM contract_lines WHERE REASON IS NULL
        UNION ALL SELECT CONTRACT_ID, timezone('UTC', ARRIVED_AT) FROM contract_records
    ) GROUP BY CONTRACT_ID
),
key_source AS (SELECT DISTINCT CLAIM_ID FROM file_claims),
{{file_claim_key_ctes}}
SELECT c.FILE_NAME, c.LINE_NO, {{transaction_columns}},
       date_trunc('day', greatest(c.MODIFIED_AT, d.delivered_at)) + INTERVAL 1 DAY AS SYSTEM_TIMESTAMP,
       k.NSE_ID
FROM file_claims c
JOIN delivered d ON d.CONTRACT_ID = c.CONTRAT_ID
JOIN claim_keys k ON k.CLAIM_ID = c.CLAIM_ID
