-- Each claim row's contract id as a 64-bit integer.
SELECT CLAIM_ID, CAST(CONTRAT_ID AS BIGINT) AS CONTRACT_SOURCE_SYSTEM_ID FROM claim_records
