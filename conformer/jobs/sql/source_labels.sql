-- The constant contract source system label of every claim row.
SELECT CLAIM_ID, 'Europe 3' AS CONTRACT_SOURCE_SYSTEM FROM claim_records
