-- Transactions with the terms of the claim's own contract, in the latest version created at or before the claim.
WITH RECURSIVE
{{claim_key_ctes}},
terms AS (
    SELECT c.SOURCE_SYSTEM, c.CONTRACT_ID, c.CONTRACT_TYPE, c.FEED_FILE, c.ARRIVED_AT,
           c.INSURED_PERIOD_FROM, c.INSURED_PERIOD_TO, {{creation_time_expr}} AS created
    FROM contract_records c
),
kept AS (
    SELECT c.*, row_number() OVER () AS row_id, {{creation_time_expr}} AS claim_created
    FROM claim_records c WHERE c.CONTRAT_ID IN (SELECT CONTRACT_ID FROM contract_records)
),
chosen AS (
    SELECT k.row_id, t.*, row_number() OVER (
               PARTITION BY k.row_id
               ORDER BY t.created DESC NULLS LAST, t.ARRIVED_AT DESC NULLS LAST, t.FEED_FILE DESC NULLS LAST, t.CONTRACT_TYPE DESC NULLS LAST,
                        t.INSURED_PERIOD_FROM DESC NULLS LAST, t.INSURED_PERIOD_TO DESC NULLS LAST) AS rn
    FROM kept k JOIN terms t ON t.SOURCE_SYSTEM = k.CONTRACT_SOURCE_SYSTEM AND t.CONTRACT_ID = k.CONTRAT_ID
    WHERE k.claim_created IS NOT NULL AND (t.created IS NULL OR t.created <= k.claim_created)
)
SELECT {{transaction_columns}},
       TIMESTAMP '2023-04-15 00:14:37.157' AS SYSTEM_TIMESTAMP, k.NSE_ID, t.CONTRACT_TYPE,
       CASE WHEN regexp_matches(t.INSURED_PERIOD_FROM, '^[0-9]{2}\.[0-9]{2}\.[0-9]{4}$')
            THEN CAST(try_strptime(t.INSURED_PERIOD_FROM, '%d.%m.%Y') AS DATE) END AS INSURED_PERIOD_FROM,
       CASE WHEN regexp_matches(t.INSURED_PERIOD_TO, '^[0-9]{2}\.[0-9]{2}\.[0-9]{4}$')
            THEN CAST(try_strptime(t.INSURED_PERIOD_TO, '%d.%m.%Y') AS DATE) END AS INSURED_PERIOD_TO,
       t.created AS CONTRACT_CREATED
FROM kept c
JOIN claim_keys k ON k.CLAIM_ID = c.CLAIM_ID
LEFT JOIN chosen t ON t.row_id = c.row_id AND t.rn = 1
