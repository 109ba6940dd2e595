-- The transactions as CSV lines: the header, then one line per transaction (UTC ISO timestamps).
WITH RECURSIVE
{{claim_key_ctes}},
tx AS (
    SELECT {{transaction_columns}},
           TIMESTAMP '2023-04-15 00:14:37.157' AS SYSTEM_TIMESTAMP,
           k.NSE_ID
    FROM claim_records c
    JOIN claim_keys k ON k.CLAIM_ID = c.CLAIM_ID
    WHERE c.CONTRAT_ID IN (SELECT CONTRACT_ID FROM contract_records)
)
SELECT true AS IS_HEADER,
       'CONTRACT_SOURCE_SYSTEM,CONTRACT_SOURCE_SYSTEM_ID,SOURCE_SYSTEM_ID,TRANSACTION_TYPE,TRANSACTION_DIRECTION,CONFORMED_VALUE,BUSINESS_DATE,CREATION_DATE,SYSTEM_TIMESTAMP,NSE_ID' AS LINE
UNION ALL
SELECT false,
       concat_ws(',',
           coalesce(CONTRACT_SOURCE_SYSTEM, ''), coalesce(CAST(CONTRACT_SOURCE_SYSTEM_ID AS VARCHAR), ''),
           coalesce(CAST(SOURCE_SYSTEM_ID AS VARCHAR), ''), coalesce(TRANSACTION_TYPE, ''),
           coalesce(TRANSACTION_DIRECTION, ''), coalesce(CAST(CONFORMED_VALUE AS VARCHAR), ''),
           coalesce(strftime(BUSINESS_DATE, '%Y-%m-%d'), ''),
           coalesce(strftime(CREATION_DATE, '%Y-%m-%dT%H:%M:%S.%g+0000'), ''),
           coalesce(strftime(SYSTEM_TIMESTAMP, '%Y-%m-%dT%H:%M:%S.%g+0000'), ''),
           coalesce(NSE_ID, ''))
FROM tx
