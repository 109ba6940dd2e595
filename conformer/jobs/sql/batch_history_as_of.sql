-- The batch history as it stood after the batch run at 2022-01-01 00:00 UTC.
WITH RECURSIVE
{{claim_key_ctes}},
{{batch_ctes}}
SELECT {{transaction_columns}},
       c.run_time AS SYSTEM_TIMESTAMP, k.NSE_ID, c.batch_id AS BATCH_ID
FROM batched_claims c JOIN claim_keys k ON k.CLAIM_ID = c.CLAIM_ID
WHERE c.first_contract < c.run_time AND c.batch_id <= '20220101000000000'
