-- Contract keys delivered more than once: rows, distinct versions, and whether the id exists under another system.
WITH versions AS (
    SELECT SOURCE_SYSTEM, CONTRACT_ID, CONTRACT_TYPE, INSURED_PERIOD_FROM, INSURED_PERIOD_TO, CREATION_DATE, count(*) AS n
    FROM contract_records
    GROUP BY ALL
)
SELECT v.SOURCE_SYSTEM, v.CONTRACT_ID, sum(n)::BIGINT AS N_ROWS, count(*) AS N_VERSIONS,
       EXISTS (SELECT 1 FROM contract_records o WHERE o.CONTRACT_ID = v.CONTRACT_ID AND o.SOURCE_SYSTEM <> v.SOURCE_SYSTEM) AS OTHER_SYSTEM
FROM versions v
GROUP BY v.SOURCE_SYSTEM, v.CONTRACT_ID
HAVING sum(n) > 1
