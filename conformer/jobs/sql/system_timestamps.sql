-- The default run time on every claim row.
SELECT CLAIM_ID, TIMESTAMP '2023-04-15 00:14:37.157' AS SYSTEM_TIMESTAMP FROM claim_records
