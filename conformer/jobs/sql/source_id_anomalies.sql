-- Claim ids whose integer id is lost or cut short by the ten-character rule.
WITH s AS (
    SELECT c.CLAIM_ID, regexp_replace(c.CLAIM_ID, '[A-Z]+_', '', 'g') AS stripped, {{source_system_id_expr}} AS sid
    FROM (SELECT DISTINCT CLAIM_ID FROM claim_records WHERE CLAIM_ID IS NOT NULL) c
),
r AS (
    SELECT CLAIM_ID, sid,
           CASE WHEN NOT regexp_matches(substring(stripped, 1, 10), '^ *[+-]?[0-9]+ *$') THEN 'not_numeric'
                WHEN sid IS NULL THEN 'overflow'
                WHEN length(trim(substring(stripped, 11))) > 0 THEN 'truncated' END AS REASON
    FROM s
)
SELECT CLAIM_ID, REASON, sid AS SOURCE_SYSTEM_ID FROM r WHERE REASON IS NOT NULL
