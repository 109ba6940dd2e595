-- Each claim written in the first daily run after both it and a contract with its id arrived.
WITH RECURSIVE
{{claim_key_ctes}},
{{batch_ctes}},
ready AS (
    SELECT *, date_trunc('day', greatest(ARRIVED_AT, first_contract)) + INTERVAL 1 DAY AS retry_run
    FROM batched_claims WHERE first_contract IS NOT NULL
)
SELECT {{transaction_columns}},
       c.retry_run AS SYSTEM_TIMESTAMP, k.NSE_ID,
       strftime(c.retry_run, '%Y%m%d%H%M%S') || '000' AS BATCH_ID
FROM ready c JOIN claim_keys k ON k.CLAIM_ID = c.CLAIM_ID
