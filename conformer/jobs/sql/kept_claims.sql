-- Claim rows whose contract id exists among the contracts, source systems ignored.
SELECT c.* REPLACE (timezone('UTC', c.ARRIVED_AT) AS ARRIVED_AT)
FROM claim_records c
WHERE c.CONTRAT_ID IN (SELECT CONTRACT_ID FROM contract_records)
