-- Values of the feeds' code and system columns with their row counts.
SELECT 'claim_records' AS TABLE_NAME, 'SOURCE_SYSTEM' AS COLUMN_NAME, SOURCE_SYSTEM AS VALUE, count(*) AS ROW_COUNT
FROM claim_records GROUP BY SOURCE_SYSTEM
UNION ALL
SELECT 'claim_records', 'CONTRACT_SOURCE_SYSTEM', CONTRACT_SOURCE_SYSTEM, count(*) FROM claim_records GROUP BY CONTRACT_SOURCE_SYSTEM
UNION ALL
SELECT 'claim_records', 'CLAIM_TYPE', CAST(CLAIM_TYPE AS VARCHAR), count(*) FROM claim_records GROUP BY CLAIM_TYPE
UNION ALL
SELECT 'contract_records', 'SOURCE_SYSTEM', SOURCE_SYSTEM, count(*) FROM contract_records GROUP BY SOURCE_SYSTEM
UNION ALL
SELECT 'contract_records', 'CONTRACT_TYPE', CONTRACT_TYPE, count(*) FROM contract_records GROUP BY CONTRACT_TYPE
