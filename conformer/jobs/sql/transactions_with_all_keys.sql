-- Transactions keyed by the recorded digest of their claim id, or else by the MD4 digest that the service returns.
WITH RECURSIVE
{{claim_key_ctes}},
{{reply_outcomes_ctes}}
SELECT {{transaction_columns}},
       TIMESTAMP '2023-04-15 00:14:37.157' AS SYSTEM_TIMESTAMP,
       coalesce(d.digest, k.NSE_ID) AS NSE_ID
FROM claim_records c
JOIN claim_keys k ON k.CLAIM_ID = c.CLAIM_ID
LEFT JOIN chosen_digests d ON d.REQUEST_VALUE = c.CLAIM_ID
WHERE c.CONTRAT_ID IN (SELECT CONTRACT_ID FROM contract_records)
