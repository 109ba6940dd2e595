-- Declared feed keys that repeat or have a NULL part.
SELECT 'claim_records' AS TABLE_NAME,
       [SOURCE_SYSTEM, CLAIM_ID, CONTRACT_SOURCE_SYSTEM, CAST(CONTRAT_ID AS VARCHAR)] AS KEY_VALUE,
       count(*) AS ROW_COUNT,
       (SOURCE_SYSTEM IS NULL OR CLAIM_ID IS NULL OR CONTRACT_SOURCE_SYSTEM IS NULL OR CONTRAT_ID IS NULL) AS HAS_NULL
FROM claim_records
GROUP BY SOURCE_SYSTEM, CLAIM_ID, CONTRACT_SOURCE_SYSTEM, CONTRAT_ID
HAVING count(*) > 1 OR HAS_NULL
UNION ALL
SELECT 'contract_records', [SOURCE_SYSTEM, CAST(CONTRACT_ID AS VARCHAR)], count(*),
       (SOURCE_SYSTEM IS NULL OR CONTRACT_ID IS NULL)
FROM contract_records
GROUP BY SOURCE_SYSTEM, CONTRACT_ID
HAVING count(*) > 1 OR (SOURCE_SYSTEM IS NULL OR CONTRACT_ID IS NULL)
