-- Transactions of every claim whose contract id exists, SYSTEM_TIMESTAMP fixed to the default run time.
WITH RECURSIVE
{{claim_key_ctes}}
SELECT {{transaction_columns}},
       TIMESTAMP '2023-04-15 00:14:37.157' AS SYSTEM_TIMESTAMP,
       k.NSE_ID
FROM claim_records c
JOIN claim_keys k ON k.CLAIM_ID = c.CLAIM_ID
WHERE c.CONTRAT_ID IN (SELECT CONTRACT_ID FROM contract_records)
