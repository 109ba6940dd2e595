-- Transactions keyed by the digests of the recorded lookup replies; claims without one are left out.
WITH
{{reply_outcomes_ctes}}
SELECT {{transaction_columns}},
       TIMESTAMP '2023-04-15 00:14:37.157' AS SYSTEM_TIMESTAMP,
       d.digest AS NSE_ID
FROM claim_records c
JOIN chosen_digests d ON d.REQUEST_VALUE = c.CLAIM_ID
WHERE c.CONTRAT_ID IN (SELECT CONTRACT_ID FROM contract_records)
