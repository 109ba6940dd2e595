-- One transaction per key: the kept claim row with the latest creation time, then arrival
-- (ties broken by row content, greatest first).
WITH RECURSIVE
{{claim_key_ctes}},
ranked AS (
    SELECT c.*, row_number() OVER (
               PARTITION BY c.CLAIM_ID
               ORDER BY ({{creation_time_expr}}) DESC NULLS LAST, c.ARRIVED_AT DESC,
                        c.SOURCE_SYSTEM DESC NULLS LAST, c.CLAIM_ID DESC NULLS LAST, c.CONTRACT_SOURCE_SYSTEM DESC NULLS LAST, c.CONTRAT_ID DESC NULLS LAST, c.CLAIM_TYPE DESC NULLS LAST, c.DATE_OF_LOSS DESC NULLS LAST, c.AMOUNT DESC NULLS LAST, c.CREATION_DATE DESC NULLS LAST, c.FEED_FILE DESC NULLS LAST, c.ARRIVED_AT DESC NULLS LAST) AS rn
    FROM claim_records c
    WHERE c.CONTRAT_ID IN (SELECT CONTRACT_ID FROM contract_records)
)
SELECT {{transaction_columns}},
       date_trunc('day', timezone('UTC', c.ARRIVED_AT)) + INTERVAL 1 DAY AS SYSTEM_TIMESTAMP,
       k.NSE_ID
FROM ranked c JOIN claim_keys k ON k.CLAIM_ID = c.CLAIM_ID
WHERE c.rn = 1
