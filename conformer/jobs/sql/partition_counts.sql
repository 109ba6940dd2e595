-- Transactions per (contract source system, contract id) partition.
SELECT 'Europe 3' AS CONTRACT_SOURCE_SYSTEM, CONTRAT_ID AS CONTRACT_SOURCE_SYSTEM_ID, count(*) AS ROW_COUNT
FROM claim_records
WHERE CONTRAT_ID IN (SELECT CONTRACT_ID FROM contract_records)
GROUP BY CONTRAT_ID
