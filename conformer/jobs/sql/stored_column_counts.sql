-- Rows and NULLs of each column of the transactions table.
WITH counts AS (
    SELECT count(*) AS stored, list_transform([count(CONTRACT_SOURCE_SYSTEM), count(CONTRACT_SOURCE_SYSTEM_ID), count(SOURCE_SYSTEM_ID),
           count(TRANSACTION_TYPE), count(TRANSACTION_DIRECTION), count(CONFORMED_VALUE), count(BUSINESS_DATE), count(CREATION_DATE),
           count(SYSTEM_TIMESTAMP), count(NSE_ID)], lambda n: count(*) - n) AS missing
    FROM (
{{transactions}}
    )
)
SELECT unnest(['CONTRACT_SOURCE_SYSTEM', 'CONTRACT_SOURCE_SYSTEM_ID', 'SOURCE_SYSTEM_ID', 'TRANSACTION_TYPE', 'TRANSACTION_DIRECTION',
               'CONFORMED_VALUE', 'BUSINESS_DATE', 'CREATION_DATE', 'SYSTEM_TIMESTAMP', 'NSE_ID']) AS COLUMN_NAME,
       stored AS ROWS_STORED, unnest(missing) AS NULLS
FROM counts
