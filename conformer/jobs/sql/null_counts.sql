-- NULLs per column of the claim and contract feeds.
SELECT 'claim_records' AS TABLE_NAME, 'SOURCE_SYSTEM' AS COLUMN_NAME, count(*) AS ROW_COUNT, count(*) - count(SOURCE_SYSTEM) AS NULL_COUNT FROM claim_records
UNION ALL SELECT 'claim_records', 'CLAIM_ID', count(*), count(*) - count(CLAIM_ID) FROM claim_records
UNION ALL SELECT 'claim_records', 'CONTRACT_SOURCE_SYSTEM', count(*), count(*) - count(CONTRACT_SOURCE_SYSTEM) FROM claim_records
UNION ALL SELECT 'claim_records', 'CONTRAT_ID', count(*), count(*) - count(CONTRAT_ID) FROM claim_records
UNION ALL SELECT 'claim_records', 'CLAIM_TYPE', count(*), count(*) - count(CLAIM_TYPE) FROM claim_records
UNION ALL SELECT 'claim_records', 'DATE_OF_LOSS', count(*), count(*) - count(DATE_OF_LOSS) FROM claim_records
UNION ALL SELECT 'claim_records', 'AMOUNT', count(*), count(*) - count(AMOUNT) FROM claim_records
UNION ALL SELECT 'claim_records', 'CREATION_DATE', count(*), count(*) - count(CREATION_DATE) FROM claim_records
UNION ALL SELECT 'claim_records', 'FEED_FILE', count(*), count(*) - count(FEED_FILE) FROM claim_records
UNION ALL SELECT 'claim_records', 'ARRIVED_AT', count(*), count(*) - count(ARRIVED_AT) FROM claim_records
UNION ALL SELECT 'contract_records', 'SOURCE_SYSTEM', count(*), count(*) - count(SOURCE_SYSTEM) FROM contract_records
UNION ALL SELECT 'contract_records', 'CONTRACT_ID', count(*), count(*) - count(CONTRACT_ID) FROM contract_records
UNION ALL SELECT 'contract_records', 'CONTRACT_TYPE', count(*), count(*) - count(CONTRACT_TYPE) FROM contract_records
UNION ALL SELECT 'contract_records', 'INSURED_PERIOD_FROM', count(*), count(*) - count(INSURED_PERIOD_FROM) FROM contract_records
UNION ALL SELECT 'contract_records', 'INSURED_PERIOD_TO', count(*), count(*) - count(INSURED_PERIOD_TO) FROM contract_records
UNION ALL SELECT 'contract_records', 'CREATION_DATE', count(*), count(*) - count(CREATION_DATE) FROM contract_records
UNION ALL SELECT 'contract_records', 'FEED_FILE', count(*), count(*) - count(FEED_FILE) FROM contract_records
UNION ALL SELECT 'contract_records', 'ARRIVED_AT', count(*), count(*) - count(ARRIVED_AT) FROM contract_records
