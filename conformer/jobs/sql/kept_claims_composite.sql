-- Claim rows matching a contract on both source system and id.
SELECT c.* REPLACE (timezone('UTC', c.ARRIVED_AT) AS ARRIVED_AT)
FROM claim_records c
WHERE EXISTS (SELECT 1 FROM contract_records k
              WHERE k.SOURCE_SYSTEM = c.CONTRACT_SOURCE_SYSTEM AND k.CONTRACT_ID = c.CONTRAT_ID)
