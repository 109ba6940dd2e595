-- Losses of each contract in events of three days, each opened by the earliest loss not in one yet.
WITH RECURSIVE
{{transaction_version_ctes}},
losses AS MATERIALIZED (
    SELECT CONTRACT_SOURCE_SYSTEM_ID AS id, BUSINESS_DATE AS lost, count(*) AS claims, coalesce(sum(CONFORMED_VALUE), 0) AS incurred
    FROM transaction_versions WHERE VALID_TO IS NULL AND BUSINESS_DATE IS NOT NULL GROUP BY ALL
),
events AS (
    SELECT id, 1 AS no, min(lost) AS opens FROM losses GROUP BY id
    UNION ALL
    SELECT e.id, e.no + 1, min(l.lost) FROM events e JOIN losses l ON l.id = e.id AND l.lost >= e.opens + 3 GROUP BY e.id, e.no
)
SELECT e.id AS CONTRACT_SOURCE_SYSTEM_ID, e.no AS EVENT_NO, min(l.lost) AS FIRST_LOSS, max(l.lost) AS LAST_LOSS,
       CAST(sum(l.claims) AS BIGINT) AS CLAIMS, CAST(sum(l.incurred) AS DECIMAL(26, 5)) AS INCURRED
FROM events e JOIN losses l ON l.id = e.id AND l.lost BETWEEN e.opens AND e.opens + 2
GROUP BY e.id, e.no
