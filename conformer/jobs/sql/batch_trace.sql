-- Every history row traced to its batch, claim id, delivery file and arrival.
WITH RECURSIVE
{{claim_key_ctes}},
{{batch_ctes}}
SELECT k.NSE_ID, c.batch_id AS BATCH_ID, c.CLAIM_ID, c.FEED_FILE, c.ARRIVED_AT
FROM batched_claims c JOIN claim_keys k ON k.CLAIM_ID = c.CLAIM_ID
WHERE c.first_contract < c.run_time
