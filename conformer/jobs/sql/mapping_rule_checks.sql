-- Rows meeting each labelling rule over the load, and those whose label differs.
WITH t AS (
    SELECT c.CLAIM_ID, c.CLAIM_TYPE, {{transaction_type_expr}} AS TRANSACTION_TYPE,
           {{direction_expr}} AS TRANSACTION_DIRECTION, 'Europe 3' AS CONTRACT_SOURCE_SYSTEM
    FROM claim_records c
    WHERE c.CONTRAT_ID IN (SELECT CONTRACT_ID FROM contract_records)
),
r AS (
    SELECT CLAIM_TYPE = 2 AS type_2, CLAIM_TYPE = 1 AS type_1, CLAIM_TYPE IS NULL OR CLAIM_TYPE NOT IN (1, 2) AS type_other,
           starts_with(CLAIM_ID, 'CL') AS cl, starts_with(CLAIM_ID, 'RX') AS rx, *
    FROM t
)
SELECT 'type_2_corporate' AS RULE, count(*) FILTER (WHERE type_2) AS CHECKED,
       count(*) FILTER (WHERE type_2 AND TRANSACTION_TYPE IS DISTINCT FROM 'Corporate') AS VIOLATIONS FROM r
UNION ALL SELECT 'type_1_private', count(*) FILTER (WHERE type_1),
       count(*) FILTER (WHERE type_1 AND TRANSACTION_TYPE IS DISTINCT FROM 'Private') FROM r
UNION ALL SELECT 'type_other_unknown', count(*) FILTER (WHERE type_other),
       count(*) FILTER (WHERE type_other AND TRANSACTION_TYPE IS DISTINCT FROM 'Unknown') FROM r
UNION ALL SELECT 'prefix_cl_coinsurance', count(*) FILTER (WHERE cl),
       count(*) FILTER (WHERE cl AND TRANSACTION_DIRECTION IS DISTINCT FROM 'COINSURANCE') FROM r
UNION ALL SELECT 'prefix_rx_reinsurance', count(*) FILTER (WHERE rx),
       count(*) FILTER (WHERE rx AND TRANSACTION_DIRECTION IS DISTINCT FROM 'REINSURANCE') FROM r
UNION ALL SELECT 'prefix_other_empty', count(*) FILTER (WHERE NOT cl AND NOT rx),
       count(*) FILTER (WHERE NOT cl AND NOT rx AND TRANSACTION_DIRECTION IS DISTINCT FROM '') FROM r
UNION ALL SELECT 'source_europe_3', count(*),
       count(*) FILTER (WHERE CONTRACT_SOURCE_SYSTEM IS DISTINCT FROM 'Europe 3') FROM r
