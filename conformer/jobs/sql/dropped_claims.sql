-- Claim rows with a NULL contract id or one no contract carries.
SELECT c.* REPLACE (timezone('UTC', c.ARRIVED_AT) AS ARRIVED_AT)
FROM claim_records c
WHERE c.CONTRAT_ID IS NULL
   OR NOT EXISTS (SELECT 1 FROM contract_records k WHERE k.CONTRACT_ID = c.CONTRAT_ID)
